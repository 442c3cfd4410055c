"""Streaming jobs that run until all available data in a dataset's feeds is processed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwater.functions.literals import timestamp_literal
from tillwater.model import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    RunContext,
)
from tillwater.plans.lake import Lake
from tillwater.plans.runs import transform
from tillwater.plans.serving import serve
from tillwater.plans.silver import read_silver
from tillwater.queries.replay import (
    BEFORE_CUTOFF,
    FROM_CUTOFF,
    LAST_RUN,
    TODAY,
    attach_feeds,
    build_lake_with_silver,
    restore_all_files,
)
from tillwater.runtime import run_in_parallel, union_all
from tillwater.sources.dataset import Dataset
from tillwater.sources.exports import ExportFolder
from tillwater.sources.landing import delivery_time_sql
from tillwater.sources.streams import process_available_batches
from tillwater.streaming.change_log import apply_change_log
from tillwater.streaming.evolution import (
    ingest_evolving,
    refresh_evolving_silver,
    schema_report,
)
from tillwater.streaming.monitor import monitor_quality
from tillwater.streaming.order_state import (
    maintain_payment_totals,
    maintain_sales,
    maintain_tracking_state,
)
from tillwater.streaming.silver import (
    maintain_latest_valid_records,
    maintain_scd2_history,
)

_MIDYEAR_RUN = RunContext(datetime(2025, 7, 1), TODAY)


def stream_checkpoint_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rows an append stream adds when restarted with and without its checkpoint."""
    lake = Lake.scratch(spark)
    feed_df = Dataset(spark, folder).feed(PAYMENTS)
    input_folder = ExportFolder(lake.root, "inbox", PAYMENTS.bronze_columns)
    table = lake.bronze(PAYMENTS)

    def run_phase(phase: str, checkpoint: str) -> DataFrame:
        previous_snapshot = table.snapshot()
        process_available_batches(
            input_folder.stream(), table, lake.checkpoint(checkpoint), table.append
        )
        added_df = (
            table.snapshot()
            .changed_since(previous_snapshot.version)
            .selectExpr("amount", "1 AS added")
        )
        return union_all(
            [previous_snapshot.read().select("amount"), added_df]
        ).selectExpr(
            f"'{phase}' AS phase",
            "count(added) AS rows_added",
            "count(*) AS table_rows",
            "coalesce(sum(amount), 0) AS amount_sum",
        )

    input_folder.add("early", feed_df.where(BEFORE_CUTOFF))
    phases = [run_phase("first", "original"), run_phase("rerun", "original")]
    input_folder.add("late", feed_df.where(FROM_CUTOFF))
    return union_all(
        [
            *phases,
            run_phase("resumed", "original"),
            run_phase("fresh_checkpoint", "fresh"),
        ]
    )


def stream_silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver orders maintained from the order stream against fully loaded dimensions."""
    lake = build_lake_with_silver(spark, folder, CUSTOMERS, PRODUCTS)
    maintain_latest_valid_records(
        lake, ORDERS, Dataset(spark, folder).feed_stream(ORDERS), LAST_RUN
    )
    return read_silver(lake, ORDERS)


def stream_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 customer dimension maintained from the customer stream."""
    lake = Lake.scratch(spark)
    maintain_scd2_history(
        lake, CUSTOMERS, Dataset(spark, folder).feed_stream(CUSTOMERS), LAST_RUN
    )
    return read_silver(lake, CUSTOMERS)


def stream_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-order payment totals maintained from the payment stream."""
    payment_stream = Dataset(spark, folder).feed_stream(PAYMENTS)
    return maintain_payment_totals(Lake.scratch(spark), payment_stream, LAST_RUN).read()


def stream_latest_shipment(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-order tracking state maintained from the shipment event stream."""
    shipment_stream = Dataset(spark, folder).feed_stream(SHIPMENTS)
    return maintain_tracking_state(
        Lake.scratch(spark), shipment_stream, LAST_RUN
    ).read()


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of total, invalid, late and future-dated rows in the order stream."""
    order_stream = Dataset(spark, folder).feed_stream(ORDERS)
    return monitor_quality(Lake.scratch(spark), ORDERS, order_stream, LAST_RUN).read()


def stream_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact maintained from the payment and shipment streams."""
    dataset = Dataset(spark, folder)
    lake = build_lake_with_silver(spark, folder, ORDERS)
    maintain_sales(
        lake, {e: dataset.feed_stream(e) for e in (PAYMENTS, SHIPMENTS)}, LAST_RUN
    )
    return lake.gold.read()


def stream_change_log_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact after loading the feeds and then applying the CDC logs."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    attach_feeds(lake, folder)
    transform(lake, LAST_RUN)
    apply_change_log(
        lake, {entity: dataset.change_stream(entity) for entity in ENTITIES}, LAST_RUN
    )
    serve(lake)
    return lake.gold.read()


def stream_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Load a year of files with evolving schemas into Silver; return one row per registered schema.

    Files delivered before midyear are ingested first, so later files evolve existing tables.
    """
    lake = Lake.scratch(spark)
    lines_df = Dataset(spark, folder).evolving_lines()
    before_midyear = f"({delivery_time_sql('file_path')} < {timestamp_literal(_MIDYEAR_RUN.time)}) IS TRUE"
    for run, delivery_filter in (
        (_MIDYEAR_RUN, before_midyear),
        (LAST_RUN, f"NOT ({before_midyear})"),
    ):
        restore_all_files(lake, lines_df.where(delivery_filter))
        run_in_parallel(
            spark, [partial(ingest_evolving, lake, entity, run) for entity in ENTITIES]
        )
        refresh_evolving_silver(lake, run)
    return union_all(schema_report(lake, entity) for entity in ENTITIES)
