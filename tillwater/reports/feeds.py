"""Data quality reports for raw feeds: rule failures, duplicates, skew and spelling variants."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.compare import as_struct, normalize_text
from tillwater.functions.literals import quoted
from tillwater.model import Entity
from tillwater.operators.joins import skew_safe_join
from tillwater.operators.parents import IS_ORPHAN
from tillwater.operators.quality import build_pass_condition
from tillwater.plans.view import SilverView
from tillwater.runtime import materialize_if_expensive, union_all
from tillwater.sources.dataset import Feeds

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14
# Categorical columns that reports group by, where inconsistent spelling would split a group.
LABEL_COLUMNS = {
    "customers": ("city", "state", "country"),
    "products": ("category", "currency"),
    "orders": ("order_status",),
    "payments": ("payment_mode", "payment_status"),
    "shipments": ("status", "carrier"),
}


def rule_scorecard(feeds: Feeds, today: date) -> DataFrame:
    """Count the rows that fail each rule and those that fail only that rule. One scan per feed."""

    def count_rule_failures(entity: Entity, feed: DataFrame) -> DataFrame:
        rules_by_bit = {1 << index: rule for index, rule in enumerate(entity.rules)}
        failure_mask_sql = " + ".join(
            f"if({rule.holds(today)}, 0, {bit})" for bit, rule in rules_by_bit.items()
        )
        metrics_sql = ", ".join(
            f"""struct({quoted(rule.reason)} AS rule_name, count(*) AS total_rows,
                       count_if(broken & {bit} != 0) AS failed_rows,
                       count_if(broken = {bit}) AS sole_failures)"""
            for bit, rule in rules_by_bit.items()
        )
        return feed.selectExpr(f"{failure_mask_sql} AS broken").selectExpr(
            f"inline(array({metrics_sql}))"
        )

    return union_source_reports(feeds, count_rule_failures)


def reconcile_layers(view: SilverView) -> DataFrame:
    """Reconcile Bronze row counts with rejected, superseded, orphaned and Silver row counts."""

    def count_layer_rows(entity: Entity, feed: DataFrame) -> DataFrame:
        valid_count_sql = f"count_if({build_pass_condition(entity.rules, view.today)})"
        if entity.keeps_history:
            return feed.selectExpr(
                "count(*) AS bronze",
                f"{valid_count_sql} AS valid",
                f"{valid_count_sql} AS latest",
            )
        latest_counts = view.flagged(entity).selectExpr(
            "count(*) AS latest", f"count_if({IS_ORPHAN}) AS orphans"
        )
        return union_all(
            [
                feed.selectExpr("count(*) AS bronze", f"{valid_count_sql} AS valid"),
                latest_counts,
            ]
        )

    by_source = union_source_reports(view.feeds, count_layer_rows).groupBy(
        "source_name"
    )
    return by_source.agg(
        F.expr("sum(bronze) AS bronze_rows"),
        F.expr("sum(bronze) - sum(valid) AS rejected_rows"),
        F.expr("sum(valid) - sum(latest) AS superseded_rows"),
        F.expr("coalesce(sum(orphans), 0) AS orphan_rows"),
        F.expr("sum(latest) - coalesce(sum(orphans), 0) AS silver_rows"),
    )


def count_duplicate_keys(feeds: Feeds) -> DataFrame:
    """Count exact duplicates separately from conflicting rows with the same key and version."""

    def count_duplicates(entity: Entity, feed: DataFrame) -> DataFrame:
        key, version_col = entity.key, entity.version
        row_counts = feed.groupBy(*entity.columns).count()
        version_counts = row_counts.groupBy(key, version_col).agg(
            F.expr("sum(count) AS copies"), F.expr("count(*) AS contents")
        )
        key_counts = version_counts.groupBy(key).agg(
            F.expr("sum(copies) AS copies"),
            F.expr("sum(contents) AS contents"),
            F.expr(
                f"count_if(contents > 1 AND {version_col} IS NOT NULL) AS conflicts"
            ),
        )
        return key_counts.selectExpr(
            "sum(copies) AS total_rows",
            f"sum(copies) FILTER (WHERE {key} IS NULL) AS null_key_rows",
            f"count({key}) AS distinct_keys",
            "sum(copies - contents) AS redelivered_rows",
            f"sum(conflicts) FILTER (WHERE {key} IS NOT NULL) AS conflicting_versions",
        )

    return union_source_reports(feeds, count_duplicates).fillna(0)


def file_quality(feeds: Feeds, today: date) -> DataFrame:
    """Count each source file's total rows, invalid rows and duplicates of earlier rows."""

    def build_quality_flags(entity: Entity, feed: DataFrame) -> DataFrame:
        first_file = F.expr(
            "min(struct(_ingested_at, _source_file))._source_file AS _source_file"
        )
        first_occurrences = (
            feed.groupBy(*entity.columns)
            .agg(first_file)
            .selectExpr("_source_file", "1 AS is_new")
        )
        is_valid_sql = f"{build_pass_condition(entity.rules, today)} AS is_valid"
        return union_all(
            [
                feed.selectExpr("_source_file", "_ingested_at", is_valid_sql),
                first_occurrences,
            ]
        )

    by_file = union_source_reports(feeds, build_quality_flags).groupBy(
        "source_name", "_source_file"
    )
    return by_file.agg(
        F.expr("min(_ingested_at) AS first_ingested_at"),
        F.expr("count(is_valid) AS total_rows"),
        F.expr("count_if(NOT is_valid) AS invalid_rows"),
        F.expr("count(is_valid) - count(is_new) AS repeated_rows"),
    )


def find_hot_join_keys(feeds: Feeds, top: int = 10) -> DataFrame:
    """Return the most frequent values of each foreign key column."""

    def rank_key_values(entity: Entity, key: str) -> DataFrame:
        feed = feeds[entity]
        counts = feed.where(f"{key} IS NOT NULL").groupBy(key).count()
        key_counts = counts.selectExpr(
            f"CAST({key} AS string) AS key_value", "count AS key_rows"
        )
        hot_keys = key_counts.orderBy(F.desc("key_rows"), "key_value").limit(top)
        return hot_keys.selectExpr(
            f"'{entity.name}.{key}' AS join_key",
            "row_number() OVER (ORDER BY key_rows DESC, key_value) AS key_rank",
            "*",
        ).withColumn(
            "row_share", F.col("key_rows") / feed.select(F.count("*")).scalar()
        )

    return union_all(
        rank_key_values(entity, p.entity.key)
        for entity in feeds
        for p in entity.parents
    )


def profile_columns(feeds: Feeds) -> DataFrame:
    """Return exact null counts and approximate distinct counts per column. One scan per feed."""

    def profile_feed(entity: Entity, feed: DataFrame) -> DataFrame:
        metrics_sql = ", ".join(
            f"""struct('{name}' AS column_name, count(*) AS total_rows,
                       count(*) - count({name}) AS null_rows,
                       hll_sketch_estimate(hll_sketch_agg({name}, {SKETCH_BITS}))
                           AS distinct_values)""" for name in entity.columns
        )
        # Hashing gives the sketch a single input type and keeps it from ignoring empty strings.
        hash_exprs = (
            f"if({name} IS NULL, NULL, xxhash64({name})) {name}"
            for name in entity.columns
        )
        return feed.selectExpr(*hash_exprs).selectExpr(f"inline(array({metrics_sql}))")

    return union_source_reports(feeds, profile_feed)


def find_spelling_variants(feeds: Feeds) -> DataFrame:
    """Return labels that differ from a more frequent one only in case or surrounding spaces."""

    def count_variants(entity: Entity, feed: DataFrame) -> DataFrame:
        labels = feed.unpivot(
            [], list(LABEL_COLUMNS[entity.name]), "column_name", "variant"
        )
        return (
            labels.dropna()
            .groupBy(labels.columns)
            .agg(F.expr("count(*) AS variant_rows"))
        )

    label_key_sql = as_struct(["source_name", "column_name", normalize_text("variant")])
    counts = materialize_if_expensive(
        union_source_reports(feeds, count_variants)
    ).selectExpr("*", f"{label_key_sql} AS label")
    most_frequent_sql = "min(struct(-variant_rows, variant)).variant"
    canonical_spellings = counts.groupBy("label").agg(
        F.expr(f"{most_frequent_sql} AS usual_spelling")
    )
    return (
        skew_safe_join(counts, canonical_spellings, "label", "inner")
        .where("variant != usual_spelling")
        .drop("label")
    )


def union_source_reports(
    feeds: Feeds, report_fn: Callable[[Entity, DataFrame], DataFrame]
) -> DataFrame:
    """Run ``report_fn`` on each feed and union the results, with ``source_name`` as first column."""
    return union_all(
        report_fn(entity, feed).selectExpr(f"'{entity.name}' AS source_name", "*")
        for entity, feed in feeds.items()
    )
