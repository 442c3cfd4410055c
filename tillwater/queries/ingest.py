"""Queries for extracting source data to the landing zone and ingesting it into Bronze."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwater.model import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    Entity,
)
from tillwater.plans.archive import archive_loaded_files, build_archive_report
from tillwater.plans.bronze import ingest_new_files, load_initial
from tillwater.plans.extract import (
    delivery_name,
    extract_changes,
    extract_in_full,
    plan_extracts,
)
from tillwater.plans.lake import Lake
from tillwater.queries.replay import LAST_RUN, restore_all_files, restore_landing
from tillwater.reports.landing import (
    audit_files,
    count_cast_failures,
    load_by_header,
    find_duplicate_files,
)
from tillwater.runtime import run_in_parallel
from tillwater.sources.dataset import Dataset
from tillwater.sources.landing import INCREMENTAL, INITIAL, cast_columns


def extract_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Fully extract active sources, store initial watermarks and return one row per source."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    return extract_in_full(lake, plan_extracts(dataset.etl_control()), dataset.source)


def extract_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally extract active sources, advance watermarks and return one row per source."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark)
    extracts = plan_extracts(dataset.etl_control(), dataset.watermark_files())
    return extract_changes(lake, extracts, dataset.source, LAST_RUN)


def extract_land_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all customer rows through CSV. Only empty strings change, becoming null."""
    landing = Lake.scratch(spark).landing(CUSTOMERS, INCREMENTAL)
    landing.write(
        Dataset(spark, folder).source(CUSTOMERS), delivery_name(CUSTOMERS, LAST_RUN)
    )
    return cast_columns(landing.read(CUSTOMERS.columns), CUSTOMERS.columns)


def bronze_customers_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Load customers from the initial CSV files into Bronze."""
    return _run_initial_load(spark, folder, CUSTOMERS)


def bronze_products_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Load products from the initial CSV files into Bronze."""
    return _run_initial_load(spark, folder, PRODUCTS)


def bronze_orders_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders from the initial CSV files into Bronze."""
    return _run_initial_load(spark, folder, ORDERS)


def bronze_payments_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Load payments from the initial CSV files into Bronze."""
    return _run_initial_load(spark, folder, PAYMENTS)


def bronze_shipments_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Load shipments from the initial CSV files into Bronze."""
    return _run_initial_load(spark, folder, SHIPMENTS)


def bronze_customers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream customers from the incremental CSV files into Bronze, with file lineage."""
    return _run_streaming_load(spark, folder, CUSTOMERS)


def bronze_products_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream products from the incremental CSV files into Bronze, with file lineage."""
    return _run_streaming_load(spark, folder, PRODUCTS)


def bronze_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders from the incremental CSV files into Bronze, with file lineage."""
    return _run_streaming_load(spark, folder, ORDERS)


def bronze_payments_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream payments from the incremental CSV files into Bronze, with file lineage."""
    return _run_streaming_load(spark, folder, PAYMENTS)


def bronze_shipments_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream shipments from the incremental CSV files into Bronze, with file lineage."""
    return _run_streaming_load(spark, folder, SHIPMENTS)


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each landing file's header and count its blank, short and long lines."""
    return audit_files(Dataset(spark, folder).landing_lines())


def landing_repeated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate files redelivered under another name, allowing for a few corrupt lines."""
    return find_duplicate_files(Dataset(spark, folder).landing_lines())


def landing_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw values that become null when cast, per source column."""
    return count_cast_failures(Dataset(spark, folder).landing_lines())


def landing_load_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Load all order files by header name, tolerating reordered, missing or extra columns."""
    return load_by_header(Dataset(spark, folder).landing_lines(), ORDERS)


def landing_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive loaded files past retention and count each file's lines in landing and archive."""
    lake = Lake.scratch(spark)
    restore_all_files(lake, Dataset(spark, folder).landing_lines())
    run_in_parallel(
        spark,
        [partial(ingest_new_files, lake, entity, LAST_RUN) for entity in ENTITIES],
    )
    archive_loaded_files(lake, LAST_RUN)
    return build_archive_report(lake, LAST_RUN)


def _run_initial_load(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    lake = Lake.scratch(spark)
    restore_landing(lake, folder, INITIAL, [entity])
    load_initial(lake, entity, LAST_RUN)
    return lake.bronze(entity).read()


def _run_streaming_load(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    lake = Lake.scratch(spark)
    restore_landing(lake, folder, INCREMENTAL, [entity])
    ingest_new_files(lake, entity, LAST_RUN)
    return lake.bronze(entity).read()
