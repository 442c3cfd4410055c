"""Data quality and freshness reports for the source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwater.queries.replay import TODAY, build_silver_view
from tillwater.reports import arrivals, errors, feeds
from tillwater.sources.dataset import Dataset


def quality_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that fail each data quality rule, per source."""
    return feeds.rule_scorecard(Dataset(spark, folder).feeds(), TODAY)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each source's Bronze rows with rejected, superseded, orphaned and Silver rows."""
    return feeds.reconcile_layers(build_silver_view(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows and conflicting versions for each source."""
    return feeds.count_duplicate_keys(Dataset(spark, folder).feeds())


def join_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent values of each join key."""
    return feeds.find_hot_join_keys(Dataset(spark, folder).feeds())


def watermark_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving rows that a watermark-based extract would have skipped."""
    return arrivals.find_rows_behind_watermark(Dataset(spark, folder).feeds())


def source_freshness_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return load volume and data freshness per source and calendar day."""
    return arrivals.daily_freshness(Dataset(spark, folder).feeds())


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every source column."""
    return feeds.profile_columns(Dataset(spark, folder).feeds())


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate ingestion lag percentiles per source and month."""
    return arrivals.ingest_lag(Dataset(spark, folder).feeds())


def extract_lookback_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late-arriving rows an extract would capture with each watermark lookback window."""
    return arrivals.lookback_coverage(Dataset(spark, folder).feeds())


def source_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a source's volume was zero, or unusually high or low."""
    return arrivals.volume_alerts(Dataset(spark, folder).feeds(), TODAY)


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map variants of statuses, locations, categories and carriers to their canonical spelling."""
    return feeds.find_spelling_variants(Dataset(spark, folder).feeds())


def orphan_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each orphan's parent is an orphan too, was rejected, is misspelled or never came."""
    return errors.orphan_causes(build_silver_view(spark, folder))


def orphan_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by parent arrival delay (a day, a week or longer), per source and parent."""
    return errors.parent_waits(build_silver_view(spark, folder))


def source_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid and duplicate rows per source file, to trace bad data back to its origin."""
    return feeds.file_quality(Dataset(spark, folder).feeds(), TODAY)
