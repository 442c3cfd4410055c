"""Queries for the sales fact table, its exports and the serving tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwater.model import CUSTOMERS, PAYMENTS, SHIPMENTS, RunContext
from tillwater.plans.control import serving_watermarks
from tillwater.plans.erasure import erase_customers, count_personal_values
from tillwater.plans.gold import (
    affected_since,
    export_newer_than,
    rebuild_gold,
    refresh_gold,
)
from tillwater.plans.lake import Lake
from tillwater.plans.sales import payment_totals, build_sales_fact, tracking_state
from tillwater.plans.serving import (
    serve,
    served_orders,
    served_period,
    stage_exports,
    validate_serving,
)
from tillwater.plans.silver import merge_silver, refresh_silver
from tillwater.queries.replay import (
    FIRST_RUN,
    LAST_RUN,
    build_fact_at_cutoff,
    build_final_fact,
    run_twice,
    build_sales_sources,
    build_silver_view,
)
from tillwater.reports.sales import diff_facts, look_up_orders
from tillwater.runtime import run_in_parallel, use_small_splits, union_all
from tillwater.sources.dataset import Dataset
from tillwater.sources.files import Location
from tillwater.streaming.change_log import get_deleted_keys

LOOKUP_ORDER_IDS = ("ORD-1000000000", "ORD-1000000002", "ORD-0")
LOOKUP_PERIOD = (datetime(2025, 10, 20), datetime(2025, 11, 10))

_LOOKUP_COLUMNS = (
    """order_id order_date order_status gross_revenue total_paid latest_payment_ts
    shipment_status shipment_carrier""".split()
)
_FULL_EXPORTS = ("full-at-cutoff", "full-at-end")


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment count and totals for each order."""
    return payment_totals(build_silver_view(spark, folder).latest(PAYMENTS))


def latest_shipment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest shipment status for each order."""
    return tracking_state(build_silver_view(spark, folder).latest(SHIPMENTS))


def gold_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Fully rebuild, store and export the order-level sales fact table, and return it."""
    lake = Lake.scratch(spark)
    rebuild_gold(lake, build_sales_sources(spark, folder), LAST_RUN)
    return lake.gold.read()


def gold_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after a second run that rebuilds only the affected orders."""

    def refresh(lake: Lake, run: RunContext) -> None:
        merge_silver(lake, run)
        refresh_gold(lake, run)

    return run_twice(spark, folder, refresh).gold.read()


def affected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders changed since the control watermarks, flagging the sources that changed."""
    watermarks = serving_watermarks(Dataset(spark, folder).run_control())
    return affected_since(build_silver_view(spark, folder), watermarks)


def gold_export_affected(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the fact rows for orders changed since the control watermarks."""
    lake = Lake.scratch(spark)
    watermarks = serving_watermarks(Dataset(spark, folder).run_control())
    export_newer_than(lake, build_sales_sources(spark, folder), watermarks, LAST_RUN)
    return lake.exports.read()


def gold_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that differ between full fact table builds at the cutoff and the last run."""
    return diff_facts(
        build_fact_at_cutoff(spark, folder), build_final_fact(spark, folder)
    )


def order_lookup(
    spark: SparkSession, folder: str, order_ids: tuple[str, ...] = LOOKUP_ORDER_IDS
) -> DataFrame:
    """Return the order status, payment total and shipment status for the given orders."""
    sales_sources = build_silver_view(spark, folder).of_orders(order_ids).shop()
    return look_up_orders(build_sales_fact(sales_sources, LAST_RUN.time), order_ids)


def serving_stage_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging table after loading two exports and running an idempotent retry."""
    lake = _run_two_exports(spark, folder, stage_exports)
    stage_exports(lake)
    return lake.staging.read()


def serving_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving fact table after staging and merging two exports in sequence."""
    return _run_two_exports(spark, folder, serve).serving.read()


def serving_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count serving table rows after two loads and reconcile them against a full build."""
    lake = _run_two_exports(spark, folder, serve)
    return validate_serving(lake, lake.exports.read(_FULL_EXPORTS[-1]))


def serving_fact_lookup(
    spark: SparkSession,
    folder: str,
    order_ids: tuple[str, ...] = LOOKUP_ORDER_IDS,
    period: tuple[datetime, datetime] = LOOKUP_PERIOD,
) -> DataFrame:
    """Query the serving table by order ID and by order date range, tagging rows by request."""
    lake = _run_two_exports(spark, folder, serve)
    results = {
        "ids": served_orders(lake, order_ids),
        "period": served_period(lake, *period),
    }
    return union_all(
        df.selectExpr(f"'{request}' AS request", *_LOOKUP_COLUMNS)
        for request, df in results.items()
    )


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase PII for customers deleted at the source and count remaining PII values per layer."""
    dataset = Dataset(spark, folder)
    lake = _run_two_exports(spark, folder, serve, keep_gold=True)
    lake.bronze(CUSTOMERS).append(dataset.feed(CUSTOMERS))
    refresh_silver(lake, LAST_RUN, [CUSTOMERS])
    erase_customers(lake, get_deleted_keys(dataset.changes(CUSTOMERS), CUSTOMERS))
    return count_personal_values(lake)


def _run_two_exports(
    spark: SparkSession,
    folder: str,
    load_fn: Callable[[Lake], None],
    keep_gold: bool = False,
) -> Lake:
    """Export full builds at the cutoff and the last run, calling ``load_fn`` after each.

    The second export is built while the first is loading, and is published only after that load
    finishes. If ``keep_gold`` is set, it is written to the Gold table and exported from there.
    """
    lake, (first_export, last_export) = Lake.scratch(spark), _FULL_EXPORTS

    def prepare_last_export() -> Location:
        fact_df = build_sales_fact(
            build_silver_view(spark, folder).bulk_shop(), LAST_RUN.time
        )
        return lake.exports.draft(
            lake.gold.replace(fact_df).read() if keep_gold else fact_df
        )

    with use_small_splits(spark):
        cutoff_sources = build_silver_view(spark, folder, FIRST_RUN.time).bulk_shop()
        lake.exports.add(first_export, build_sales_fact(cutoff_sources, FIRST_RUN.time))
        lake.exports.publish(
            last_export,
            run_in_parallel(spark, [prepare_last_export, lambda: load_fn(lake)])[0],
        )
    load_fn(lake)
    return lake
