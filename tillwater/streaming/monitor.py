"""Volume and data quality monitoring for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.model import Entity, RunContext
from tillwater.operators.quality import build_pass_condition
from tillwater.plans.lake import Lake
from tillwater.sources.streams import process_available_batches
from tillwater.sources.table import Table

LATE_AFTER_HOURS = 48


def monitor_quality(
    lake: Lake, entity: Entity, stream_df: DataFrame, run: RunContext
) -> Table:
    """Maintain a table of total, invalid, late and future-dated row counts per ingestion date.

    The running counts are held in Spark's streaming state, as one small row per date. Each
    micro-batch upserts the dates whose counts changed.
    """
    ingest_lag = f"_ingested_at - {entity.version}"
    counts_df = stream_df.groupBy(
        F.expr("CAST(_ingested_at AS date) AS ingest_date")
    ).agg(
        F.expr("count(*) AS total_rows"),
        F.expr(
            f"count_if(NOT {build_pass_condition(entity.rules, run.today)}) AS invalid_rows"
        ),
        F.expr(
            f"count_if({ingest_lag} > INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_rows"
        ),
        F.expr(f"count_if({entity.version} > _ingested_at) AS future_rows"),
    )
    metrics_df = counts_df.selectExpr("*", "invalid_rows / total_rows AS invalid_share")
    job_name = f"quality_{entity.name}"
    table = lake.table(f"live/{job_name}", dict(metrics_df.dtypes), "ingest_date")
    process_available_batches(
        metrics_df, table, lake.checkpoint(job_name), table.upsert, output_mode="update"
    )
    return table
