"""Queries for the Silver tables and their error tables after initial and incremental runs."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwater.model import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    Entity,
    RunContext,
    with_ancestors,
)
from tillwater.operators.versions import latest_per_key
from tillwater.plans.backfill import backfill_orders
from tillwater.plans.lake import Lake
from tillwater.plans.silver import (
    Parents,
    check_quality,
    get_scd2_history,
    merge_silver,
    merge_source,
    quarantine_orphans,
    quarantine_rejects,
    read_silver,
    refresh_silver,
    repair_history,
)
from tillwater.queries.replay import (
    BEFORE_CUTOFF,
    FIRST_RUN,
    FROM_CUTOFF,
    LAST_RUN,
    attach_feeds,
    build_lake_with_silver,
    run_twice,
    build_silver_view,
)
from tillwater.reports.errors import orphan_resolution, rule_failures
from tillwater.runtime import run_in_parallel, materialize


def silver_customers_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Store the valid and rejected customer rows, and return every row with its failed rules."""
    lake = Lake.scratch(spark)
    attach_feeds(lake, folder, [CUSTOMERS])
    return check_quality(lake, CUSTOMERS, LAST_RUN)


def silver_customers_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 customer dimension with every valid version."""
    return read_silver(build_lake_with_silver(spark, folder, CUSTOMERS), CUSTOMERS)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each product."""
    return read_silver(_refresh_once(spark, folder, PRODUCTS), PRODUCTS)


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each order, if its customer and product exist."""
    return read_silver(_refresh_once(spark, folder, ORDERS), ORDERS)


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each payment, if its order is in Silver."""
    return read_silver(_refresh_once(spark, folder, PAYMENTS), PAYMENTS)


def silver_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each shipment event, if its order is in Silver."""
    return read_silver(_refresh_once(spark, folder, SHIPMENTS), SHIPMENTS)


def dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid version of each order, before referential integrity checks."""
    return latest_per_key(
        build_silver_view(spark, folder).valid(ORDERS), [ORDERS.key], ORDERS.recency
    )


def silver_customers_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after a second run applies SCD2 changes."""
    return read_silver(_merge_twice(spark, folder, CUSTOMERS), CUSTOMERS)


def silver_products_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return products after a second run upserts strictly newer versions."""
    return read_silver(_refresh_twice(spark, folder, PRODUCTS), PRODUCTS)


def silver_orders_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders after a second run upserts strictly newer versions and resolved orphans."""
    return read_silver(_refresh_twice(spark, folder, ORDERS), ORDERS)


def silver_payments_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments after a second run upserts strictly newer versions and resolved orphans."""
    return read_silver(_refresh_twice(spark, folder, PAYMENTS), PAYMENTS)


def silver_shipments_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipments after a second run upserts strictly newer versions and resolved orphans."""
    return read_silver(_refresh_twice(spark, folder, SHIPMENTS), SHIPMENTS)


def upsert_late_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders after merging batches out of order: recent rows first, then older rows."""
    lake = build_lake_with_silver(spark, folder, CUSTOMERS, PRODUCTS)
    for ingest_filter in (FROM_CUTOFF, BEFORE_CUTOFF):
        attach_feeds(lake, folder, [ORDERS], ingest_filter)
        merge_source(lake, ORDERS, LAST_RUN)
    return read_silver(lake, ORDERS)


def quarantine_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected customer rows after two runs, deduplicated by row hash."""
    lake = run_twice(
        spark,
        folder,
        lambda lake, run: quarantine_rejects(lake, CUSTOMERS, run),
        [CUSTOMERS],
    )
    return lake.rejects(CUSTOMERS).read()


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose customer or product was missing in either of two runs."""
    return _merge_twice_and_log_orphans(spark, folder, ORDERS).orphans(ORDERS).read()


def quarantine_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments whose order was missing in either of two runs."""
    return (
        _merge_twice_and_log_orphans(spark, folder, PAYMENTS).orphans(PAYMENTS).read()
    )


def quarantine_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipment events whose order was missing in either of two runs."""
    return (
        _merge_twice_and_log_orphans(spark, folder, SHIPMENTS).orphans(SHIPMENTS).read()
    )


def quarantine_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected product, order, payment and shipment rows with their failure reasons."""
    lake = Lake.scratch(spark)
    entities = (PRODUCTS, ORDERS, PAYMENTS, SHIPMENTS)
    attach_feeds(lake, folder, entities)
    run_in_parallel(
        spark,
        [partial(quarantine_rejects, lake, entity, LAST_RUN) for entity in entities],
    )
    return rule_failures(lake, entities)


def quarantine_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Report which orphans from two runs are now in Silver and which still lack a parent."""
    return orphan_resolution(
        _merge_twice_and_log_orphans(spark, folder, ORDERS, PAYMENTS, SHIPMENTS)
    )


def customer_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each customer ingested since the cutoff against the pre-cutoff dimension."""
    history = get_scd2_history(CUSTOMERS)
    versions_df = build_silver_view(spark, folder).valid(CUSTOMERS)
    existing_df = history.build(versions_df.where(BEFORE_CUTOFF))
    return history.classify(existing_df, versions_df.where(FROM_CUTOFF))


def customer_history_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer history, starting a new version only when an attribute changes."""
    history = get_scd2_history(CUSTOMERS)
    collapsed_df = history.build_collapsed(
        build_silver_view(spark, folder).valid(CUSTOMERS)
    )
    return collapsed_df.selectExpr(
        history.key, "CAST(version_no AS int)", *history.columns[1:]
    )


def customer_history_late_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all later arrivals into the pre-cutoff history; return each row with its change type."""
    lake = Lake.scratch(spark)
    attach_feeds(lake, folder, [CUSTOMERS], BEFORE_CUTOFF)
    merge_source(lake, CUSTOMERS, FIRST_RUN)
    attach_feeds(lake, folder, [CUSTOMERS], FROM_CUTOFF)
    return repair_history(lake, CUSTOMERS, LAST_RUN)


def customer_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers with SCD2 current-row or validity-interval violations after two runs."""
    history_df = read_silver(_merge_twice(spark, folder, CUSTOMERS), CUSTOMERS)
    return get_scd2_history(CUSTOMERS).audit(history_df)


def backfill_monthly_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill Silver orders month by month and return the metrics for each run."""
    return backfill_orders(Lake.scratch(spark), build_silver_view(spark, folder))


def _refresh_once(spark: SparkSession, folder: str, entity: Entity) -> Lake:
    lake = Lake.scratch(spark)
    attach_feeds(lake, folder, with_ancestors(entity))
    refresh_silver(lake, LAST_RUN, [entity])
    return lake


def _refresh_twice(spark: SparkSession, folder: str, entity: Entity) -> Lake:
    ancestor_keys = _get_ancestor_keys(spark, folder, entity)

    def refresh(lake: Lake, run: RunContext) -> None:
        refresh_silver(lake, run, [entity], ancestor_keys[run])

    return run_twice(spark, folder, refresh, [entity])


def _merge_twice(spark: SparkSession, folder: str, entity: Entity) -> Lake:
    return run_twice(spark, folder, partial(merge_silver, entities=[entity]), [entity])


def _merge_twice_and_log_orphans(
    spark: SparkSession, folder: str, *entities: Entity
) -> Lake:
    ancestor_keys = _get_ancestor_keys(spark, folder, *entities)

    def merge_and_log(lake: Lake, run: RunContext) -> None:
        merge_silver(lake, run, entities, ancestor_keys[run])
        run_in_parallel(
            spark, [partial(quarantine_orphans, lake, entity) for entity in entities]
        )

    return run_twice(spark, folder, merge_and_log, entities)


def _get_ancestor_keys(
    spark: SparkSession, folder: str, *entities: Entity
) -> dict[RunContext, Parents]:
    """Return the ancestor keys after each of the two runs; a merge needs no other parent data."""
    ancestors = [
        entity for entity in with_ancestors(*entities) if entity not in entities
    ]

    def get_accepted_keys(cutoff: datetime | None) -> Parents:
        view = build_silver_view(spark, folder, cutoff)
        return {
            e: (
                materialize(view.accepted(e).select(e.key))
                if e.parents
                else view.keys(e)
            )
            for e in ancestors
        }

    first_keys, last_keys = run_in_parallel(
        spark,
        [partial(get_accepted_keys, FIRST_RUN.time), partial(get_accepted_keys, None)],
    )
    # A key stays in Silver even when a later version of it lacks a parent.
    cumulative_keys = {
        e: last_keys[e].union(first_keys[e]).distinct() if e.parents else last_keys[e]
        for e in ancestors
    }
    return {FIRST_RUN: first_keys, LAST_RUN: cumulative_keys}
