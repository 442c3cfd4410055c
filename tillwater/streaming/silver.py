"""Maintain Silver tables directly from Bronze streams.

State is stored in the tables rather than in Spark's state store, so no event-time watermark is
needed to bound it, and late-arriving rows are never dropped for lateness.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillwater.model import Entity, RunContext
from tillwater.operators.parents import (
    IS_ORPHAN,
    MISSING_PARENTS_COLUMN,
    build_orphan_errors,
)
from tillwater.operators.quality import get_rejected_rows, valid_rows
from tillwater.operators.versions import get_rows_to_upsert
from tillwater.plans.lake import Lake
from tillwater.plans.silver import flag_orphans, insert_history_versions, read_parents
from tillwater.runtime import run_in_parallel, materialize_if_expensive
from tillwater.sources.streams import process_available_batches
from tillwater.sources.table import Table


def maintain_latest_valid_records(
    lake: Lake, entity: Entity, stream: DataFrame, run: RunContext
) -> None:
    """Maintain a Silver table with the latest valid, non-orphan record for each key."""
    table = lake.silver(entity)

    def process_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        valid_df = valid_rows(batch_df, entity.rules, run.today)
        flagged_df = materialize_if_expensive(
            flag_orphans(valid_df, entity, read_parents(lake, entity))
        )
        log_orphans = partial(
            lake.orphans(entity).insert_missing, build_orphan_errors(flagged_df)
        )
        run_in_parallel(
            lake.spark,
            [partial(quarantine_batch, lake, entity, batch_df, run), log_orphans],
        )
        upsert_latest(
            table,
            entity,
            flagged_df.where(f"NOT {IS_ORPHAN}").drop(MISSING_PARENTS_COLUMN),
            commit_metadata,
        )

    process_available_batches(
        stream, table, lake.checkpoint(f"silver_{entity.name}"), process_batch
    )


def maintain_scd2_history(
    lake: Lake, entity: Entity, stream: DataFrame, run: RunContext
) -> None:
    """Maintain an SCD Type 2 dimension with all valid versions in order, including late arrivals."""
    table = lake.silver(entity)

    def process_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        quarantine_batch(lake, entity, batch_df, run)
        insert_history_versions(
            table,
            entity,
            valid_rows(batch_df, entity.rules, run.today),
            commit_metadata,
        )

    process_available_batches(
        stream, table, lake.checkpoint(f"silver_{entity.name}"), process_batch
    )


def upsert_latest(
    table: Table,
    entity: Entity,
    incoming_df: DataFrame,
    commit_metadata: dict | None = None,
) -> None:
    """Upsert rows that are newer than the stored rows according to the source's full version ordering.

    Using the full ordering rather than the timestamp alone makes the result independent of
    batch boundaries and duplicate deliveries.
    """
    table.upsert(
        get_rows_to_upsert(incoming_df, table.read(), entity.key, entity.recency),
        commit_metadata,
    )


def quarantine_batch(
    lake: Lake, entity: Entity, batch_df: DataFrame, run: RunContext
) -> None:
    """Insert rows that fail validation into the source's error table, skipping any already present."""
    lake.rejects(entity).insert_missing(
        get_rejected_rows(batch_df, entity.rules, run.today)
    )
