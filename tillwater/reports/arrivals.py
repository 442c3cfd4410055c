"""Ingestion reports for each source: late-arriving data, freshness and volume anomalies."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.times import truncate_to_month, seconds_between
from tillwater.model import Entity
from tillwater.operators.joins import skew_safe_join
from tillwater.operators.ordered import group_and_sort
from tillwater.reports.feeds import union_source_reports
from tillwater.runtime import materialize_if_expensive
from tillwater.sources.dataset import Feeds

# Accuracy for percentile_approx. The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# Lookback windows to compare: none, 1 hour, 1 day, 3 days, 7 days and 30 days.
LOOKBACK_HOURS = (0, 1, 24, 72, 168, 720)


def find_rows_behind_watermark(feeds: Feeds) -> DataFrame:
    """Return the late rows that a strict "newer than the watermark" filter would have skipped."""
    return union_source_reports(feeds, _filter_behind_watermark)


def lookback_coverage(feeds: Feeds, hours: Sequence[int] = LOOKBACK_HOURS) -> DataFrame:
    """Count the late rows per source that an extract would capture with each lookback window."""

    def compute_coverage(entity: Entity, feed: DataFrame) -> DataFrame:
        metrics_sql = ", ".join(
            f"""struct({lookback} AS lookback_hours, count(*) AS late_rows,
                       count_if(watermark_before - version_ts < INTERVAL {lookback} HOURS)
                           AS caught_rows)""" for lookback in hours
        )
        return _filter_behind_watermark(entity, feed).selectExpr(
            f"inline(array({metrics_sql}))"
        )

    return union_source_reports(feeds, compute_coverage)


def daily_freshness(feeds: Feeds) -> DataFrame:
    """Return daily load volume and the age of the latest data, including days without a load."""

    def aggregate_daily_loads(entity: Entity, feed: DataFrame) -> DataFrame:
        return feed.groupBy(F.expr("CAST(_ingested_at AS date) AS day")).agg(
            F.expr("count(*) AS loaded"),
            F.expr(f"{_max_valid_version_ts_sql(entity)} AS newest"),
        )

    window_sql = "OVER (PARTITION BY source_name ORDER BY day)"
    load_intervals = union_source_reports(feeds, aggregate_daily_loads).selectExpr(
        "*",
        f"max(newest) {window_sql} AS newest_version_ts",
        f"coalesce(date_sub(lead(day) {window_sql}, 1), day) AS last_day",
    )
    age_sql = seconds_between(
        "newest_version_ts", "CAST(date_add(ingest_date, 1) AS timestamp_ntz)"
    )
    return load_intervals.selectExpr(
        "*", "explode(sequence(day, last_day)) AS ingest_date"
    ).selectExpr(
        "source_name",
        "ingest_date",
        "if(ingest_date = day, loaded, 0) AS rows_ingested",
        "newest_version_ts",
        f"CAST(floor({age_sql}) AS bigint) AS age_seconds",
    )


def volume_alerts(
    feeds: Feeds, today: date, factor: int = 2, history_days: int = 28
) -> DataFrame:
    """Flag days when a source loaded nothing or was over ``factor`` times above or below baseline.

    Checks every day from the first load of any source through yesterday. The baseline is the median
    of the previous ``history_days`` days with a load, excluding the initial full load.
    """

    def count_daily_rows(entity: Entity, feed: DataFrame) -> DataFrame:
        return feed.groupBy(F.expr("CAST(_ingested_at AS date) AS ingest_date")).count()

    window_sql = "PARTITION BY source_name ORDER BY ingest_date"
    daily_counts = materialize_if_expensive(
        union_source_reports(feeds, count_daily_rows)
    )
    baselines = daily_counts.selectExpr(
        "*", f"if(row_number() OVER ({window_sql}) > 1, count, NULL) AS regular"
    )
    baselines = baselines.selectExpr(
        "*",
        f"percentile(regular, 0.5) OVER ({window_sql} ROWS {history_days - 1} PRECEDING) AS median",
    )
    end_date_sql = f"greatest(max(ingest_date), date_sub(DATE '{today}', 1))"
    date_spine = daily_counts.selectExpr(
        f"explode(sequence(min(ingest_date), {end_date_sql})) AS ingest_date"
    )
    date_spine = date_spine.withColumn(
        "source_name", F.explode(F.lit([e.name for e in feeds]))
    )
    daily_volumes = date_spine.join(
        baselines, ["source_name", "ingest_date"], "left"
    ).selectExpr(
        "source_name",
        "ingest_date",
        "coalesce(count, 0) AS rows_ingested",
        f"lag(median) IGNORE NULLS OVER ({window_sql}) AS usual_rows",
    )
    flagged = daily_volumes.selectExpr(
        "*",
        f"""CASE WHEN rows_ingested = 0 THEN 'no load'
                 WHEN {factor} * rows_ingested < usual_rows THEN 'low volume'
                 WHEN rows_ingested > {factor} * usual_rows THEN 'high volume' END AS alert""",
    )
    return flagged.where("alert IS NOT NULL")


def ingest_lag(feeds: Feeds) -> DataFrame:
    """Return approximate monthly percentiles of change-to-ingestion lag, in whole seconds."""

    def compute_lag(entity: Entity, feed: DataFrame) -> DataFrame:
        return feed.where(f"{entity.version} IS NOT NULL").selectExpr(
            f"{truncate_to_month('_ingested_at')} AS ingest_month",
            f"CAST(floor({seconds_between(entity.version, '_ingested_at')}) AS bigint) AS lag",
        )

    by_month = union_source_reports(feeds, compute_lag).groupBy(
        "source_name", "ingest_month"
    )
    percentiles_sql = (
        f"percentile_approx(lag, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    return by_month.agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"{percentiles_sql}[0] AS p50_seconds"),
        F.expr(f"{percentiles_sql}[1] AS p90_seconds"),
        F.expr(f"{percentiles_sql}[2] AS p99_seconds"),
        F.expr("max(lag) AS max_seconds"),
    )


def _filter_behind_watermark(entity: Entity, feed: DataFrame) -> DataFrame:
    batches = feed.groupBy("_ingested_at").agg(
        F.expr(f"{_max_valid_version_ts_sql(entity)} AS newest")
    )
    ordered_batches = group_and_sort(
        materialize_if_expensive(batches).selectExpr("*", "0 AS feed"),
        ["feed"],
        ["_ingested_at"],
    )
    watermarks = ordered_batches.greatest_before("newest", "watermark_before").rows()
    joined = skew_safe_join(feed, watermarks, "_ingested_at", "inner")
    return joined.where(f"{entity.version} <= watermark_before").selectExpr(
        f"CAST({entity.key} AS string) AS business_key",
        f"{entity.version} AS version_ts",
        "_ingested_at",
        "watermark_before",
    )


def _max_valid_version_ts_sql(entity: Entity) -> str:
    """Return SQL for the latest version timestamp, ignoring any after its row's ingestion time."""
    return f"max({entity.version}) FILTER (WHERE {entity.version} <= _ingested_at)"
