"""Load progress reports built from the lakehouse's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.literals import timestamp_literal
from tillwater.functions.times import INITIAL_WATERMARK
from tillwater.model import ENTITIES, ENTITY_BY_NAME
from tillwater.plans.lake import Lake
from tillwater.runtime import union_all
from tillwater.sources.table import Table


def lake_status(lake: Lake) -> DataFrame:
    """Return each source's watermark and Bronze row count, with the serving fact table's totals."""
    source_names = F.lit(list(ENTITY_BY_NAME))
    serving_totals_df = lake.serving.read().selectExpr(
        "count(*) AS served", "sum(total_paid) AS paid"
    )
    metric_dfs = [
        serving_totals_df.withColumn("source_name", F.explode(source_names)),
        lake.control.read().where(F.array_contains(source_names, F.col("source_name"))),
    ]
    for entity in ENTITIES:
        bronze_df = lake.bronze(entity).read()
        metric_dfs.append(
            bronze_df.selectExpr(f"'{entity.name}' AS source_name", "true AS in_bronze")
        )
    metrics_by_source = union_all(metric_dfs).groupBy("source_name")
    return metrics_by_source.agg(
        F.expr(
            f"coalesce(min(last_watermark), {timestamp_literal(INITIAL_WATERMARK)}) AS last_watermark"
        ),
        F.expr("count(in_bronze) AS bronze_rows"),
        F.expr("max(served) AS served_rows"),
        F.expr("coalesce(max(paid), 0) AS served_paid"),
    )


def trace_key(lake: Lake, column: str, value: object) -> DataFrame:
    """Trace a record by counting the rows matching ``value`` in each table that has ``column``."""

    def count_matches(name: str, table: Table) -> DataFrame:
        matching_df = table.read().where(
            F.col(column) == F.lit(value).cast(table.columns[column])
        )
        return matching_df.selectExpr(
            f"'{name}' AS table_name", "count(*) AS matching_rows"
        )

    tables = lake.tables().items()
    return union_all(
        count_matches(name, table) for name, table in tables if column in table.columns
    )
