"""Per-order aggregates, maintained incrementally from the payment and shipment streams.

A running total can't retract the old amount when a payment is corrected. Each job therefore stores
the latest version of every payment or event and recomputes only the orders affected by a batch:
those that its rows reference now and those that they referenced before.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillwater.model import ENTITIES, PAYMENTS, SHIPMENTS, Entity, RunContext
from tillwater.operators.parents import build_orphan_errors
from tillwater.operators.quality import valid_rows
from tillwater.plans.gold import refresh_sales
from tillwater.plans.lake import Lake
from tillwater.plans.sales import get_affected_order_ids, payment_totals, tracking_state
from tillwater.plans.silver import flag_orphans, read_parents
from tillwater.runtime import run_in_parallel, materialize, union_all
from tillwater.sources.streams import process_available_batches
from tillwater.sources.table import Table
from tillwater.streaming.silver import quarantine_batch, upsert_latest

SummaryFn = Callable[[DataFrame], DataFrame]


def maintain_payment_totals(
    lake: Lake, payments_df: DataFrame, run: RunContext
) -> Table:
    """Update and return the table of payment totals per order."""
    return _maintain_summary(
        lake, "payment_totals", PAYMENTS, payments_df, payment_totals, run
    )


def maintain_tracking_state(lake: Lake, events_df: DataFrame, run: RunContext) -> Table:
    """Update and return the table of each order's latest shipment event."""
    return _maintain_summary(
        lake, "tracking_state", SHIPMENTS, events_df, tracking_state, run
    )


def maintain_sales(
    lake: Lake, streams: Mapping[Entity, DataFrame], run: RunContext
) -> None:
    """Update Gold from the payment and shipment streams, reading the other sources from Silver.

    The streams run as one query so that the fact table has a single writer.
    """
    live_tables = {
        entity: _get_latest_records_table(lake, "sales", entity) for entity in streams
    }
    source_tables = {entity: lake.silver(entity) for entity in ENTITIES} | live_tables
    progress_table = lake.table("live/sales/progress", {})

    def upsert_valid_rows(entity: Entity, df: DataFrame) -> None:
        upsert_latest(
            live_tables[entity], entity, valid_rows(df, entity.rules, run.today)
        )

    def process_batch(batch_df: DataFrame, marks: dict) -> None:
        entity_dfs = {
            entity: _extract_source_rows(batch_df, entity) for entity in streams
        }
        run_in_parallel(
            lake.spark,
            [
                partial(upsert_valid_rows, entity, df)
                for entity, df in entity_dfs.items()
            ]
            + [
                partial(quarantine_batch, lake, e, df, run)
                for e, df in entity_dfs.items()
            ],
        )
        run_in_parallel(
            lake.spark,
            [partial(refresh_sales, lake.gold, source_tables, run.time)]
            + [
                partial(_log_orphans, lake, entity, table)
                for entity, table in live_tables.items()
            ],
        )
        progress_table.mark(marks)

    refresh_sales(lake.gold, source_tables, run.time)
    process_available_batches(
        _union_streams(streams),
        progress_table,
        lake.checkpoint("live_sales"),
        process_batch,
    )


def _union_streams(streams: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the streams, wrapping each row in a struct column named after its source."""
    return union_all(
        df.selectExpr(f"struct(*) AS {e.name}") for e, df in streams.items()
    )


def _extract_source_rows(batch_df: DataFrame, entity: Entity) -> DataFrame:
    """Extract one source's rows from a micro-batch of the unioned stream."""
    return batch_df.where(f"{entity.name} IS NOT NULL").select(f"{entity.name}.*")


def _maintain_summary(
    lake: Lake,
    job_name: str,
    entity: Entity,
    stream_df: DataFrame,
    summary_fn: SummaryFn,
    run: RunContext,
) -> Table:
    latest = _get_latest_records_table(lake, job_name, entity)
    columns = dict(summary_fn(latest.read()).dtypes)
    summary_table = lake.table(f"live/{job_name}/by_order", columns, "order_id")

    def process_batch(batch_df: DataFrame, marks: dict) -> None:
        upsert_latest(latest, entity, valid_rows(batch_df, entity.rules, run.today))
        snapshot = latest.snapshot()
        processed_version = summary_table.snapshot().marks.get("latest")
        marks = marks | {"latest": snapshot.version}
        if processed_version is None:
            summary_table.replace(summary_fn(snapshot.read()), marks)
            return
        affected_ids_df = materialize(
            get_affected_order_ids(snapshot.writes_since(processed_version)).distinct()
        )
        summary_table.upsert(
            summary_fn(snapshot.matching(affected_ids_df)),
            marks,
            delete=affected_ids_df,
        )

    process_available_batches(
        stream_df, summary_table, lake.checkpoint(job_name), process_batch
    )
    return summary_table


def _get_latest_records_table(lake: Lake, job_name: str, entity: Entity) -> Table:
    """Return the table holding the latest valid record per key.

    Orphans are retained because they supersede older versions of the same key.
    """
    return lake.table(
        f"live/{job_name}/{entity.name}", entity.merged_columns, entity.key
    )


def _log_orphans(lake: Lake, entity: Entity, latest: Table) -> None:
    error_table = lake.orphans(entity)
    snapshot = latest.snapshot()
    changed_df = snapshot.changed_since(error_table.snapshot().marks.get("live", 0))
    flagged_df = flag_orphans(changed_df, entity, read_parents(lake, entity))
    error_table.insert_missing(
        build_orphan_errors(flagged_df), {"live": snapshot.version}
    )
