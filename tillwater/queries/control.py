"""Queries for the control tables and their watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.model import ENTITIES, EXTRACT_CONTROL_COLUMNS, RUN_CONTROL_COLUMNS
from tillwater.plans.control import (
    advance_control,
    backlog,
    control_listing,
    effective_watermarks,
    seed_control,
    serving_watermarks,
)
from tillwater.plans.extract import extract_changes, plan_extracts
from tillwater.plans.lake import Lake, watermark_path
from tillwater.plans.view import SilverView
from tillwater.queries.replay import FIRST_RUN, LAST_RUN, build_silver_view
from tillwater.runtime import union_all
from tillwater.sources.dataset import Dataset


def control_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Seed an empty control table and a copy of the existing one, and return the rows of both."""
    tables = {
        "empty": Lake.scratch(spark).control,
        "existing": Lake.scratch(spark).control,
    }
    tables["existing"].attach(Dataset(spark, folder).path("run_control"))
    for table in tables.values():
        seed_control(table)
    return union_all(
        table.read().selectExpr(f"'{state}' AS start_state", "*")
        for state, table in tables.items()
    )


def control_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each control row's state after advancing watermarks at the cutoff and the last run."""
    # Control rows have no key, so add a surrogate key to the copy to join the two snapshots.
    table = Lake.scratch(spark).table(
        "control", RUN_CONTROL_COLUMNS | {"_row": "bigint"}
    )
    control_df = Dataset(spark, folder).run_control()
    table.replace(control_df.withColumn("_row", F.monotonically_increasing_id()))
    advance_control(
        table,
        _get_serving_backlog(
            build_silver_view(spark, folder, FIRST_RUN.time), control_df
        ),
    )
    first_run_df = table.read().withColumnsRenamed(
        {"last_watermark": "first_watermark", "status": "first_status"}
    )
    advance_control(
        table, _get_serving_backlog(build_silver_view(spark, folder), control_df)
    )
    return first_run_df.join(
        table.read().select("_row", "last_watermark", "status"), "_row"
    ).drop("_row")


def control_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective extract and serving watermarks for each source."""
    dataset = Dataset(spark, folder)
    return effective_watermarks(
        dataset.etl_control(), dataset.watermark_files(), dataset.run_control()
    )


def control_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental extract and list control rows by source with the resulting watermarks."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    etl_control = lake.table("control/etl_control", EXTRACT_CONTROL_COLUMNS)
    etl_control.replace(dataset.etl_control())
    lake.control.replace(dataset.run_control())
    is_known_path = F.col("file_path").isin(list(map(watermark_path, ENTITIES)))
    for path, json_text in dataset.watermark_files().where(is_known_path).collect():
        (lake.root / path).write_text(json_text)

    extracts = plan_extracts(etl_control.read(), lake.watermark_files())
    extract_changes(lake, extracts, dataset.source, LAST_RUN)
    return control_listing(
        etl_control.read(), lake.watermark_files(), lake.control.read()
    )


def changed_since_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count of Silver rows not yet served and the next watermark for each source."""
    return _get_serving_backlog(
        build_silver_view(spark, folder), Dataset(spark, folder).run_control()
    )


def _get_serving_backlog(view: SilverView, control_df: DataFrame) -> DataFrame:
    watermarks = serving_watermarks(control_df)
    return backlog(
        {e: view.times(e, after=watermarks[e.name]) for e in ENTITIES}, watermarks
    )
