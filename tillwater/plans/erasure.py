"""Erase customer PII from every storage layer while preserving orders and revenue."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.model import CUSTOMERS, EMAIL_PATTERN
from tillwater.operators.joins import skew_safe_join
from tillwater.operators.quality import matches
from tillwater.plans.lake import Lake
from tillwater.plans.serving import serve
from tillwater.runtime import run_in_parallel, materialize, union_all
from tillwater.sources.files import Location
from tillwater.sources.table import Table

PERSONAL_COLUMNS = ("customer_name", "email", "phone", "city")
# PII placeholders. Valid emails get a valid placeholder, so data quality results do not change.
ERASED, ERASED_EMAIL = "ERASED", "erased@erased.invalid"

_KEY = CUSTOMERS.key


def erase_customers(lake: Lake, customers_df: DataFrame) -> list[Location]:
    """Mask the PII of each ``customer_id`` in ``customers_df`` across all tables and exports.

    Call this between runs, once Silver and Gold are up to date. Each table and export is rewritten
    atomically, and downstream jobs detect no change. Those with nothing to erase are only read.

    Superseded folders still contain the original values, and are deleted if this run created them.
    The rest, along with attached external data, are returned for their owner to delete.
    """
    serve(lake)
    erasure_keys_df = materialize(
        customers_df.selectExpr(_KEY, "true AS _erase").dropna().distinct()
    )
    tables = [
        t for t in lake.tables().values() if {_KEY, "customer_name"} <= t.columns.keys()
    ]
    tasks = [partial(_erase_table, table, erasure_keys_df) for table in tables]
    stale_folders = chain(
        *run_in_parallel(
            lake.spark, [*tasks, partial(_erase_exports, lake, erasure_keys_df)]
        )
    )
    return [folder for folder in stale_folders if not folder.delete_if_own()]


def count_personal_values(lake: Lake) -> DataFrame:
    """Count rows by layer, customer and combination of PII values."""
    layers = {
        "bronze": lake.bronze(CUSTOMERS),
        "dimension": lake.silver(CUSTOMERS),
        "errors": lake.rejects(CUSTOMERS),
        "gold": lake.gold,
        "staging": lake.staging,
        "serving": lake.serving,
    }
    df = union_all(
        t.read().withColumn("table_name", F.lit(name)) for name, t in layers.items()
    )
    return df.groupBy("table_name", _KEY, *PERSONAL_COLUMNS).agg(
        F.count("*").alias("row_count")
    )


def _erase_table(table: Table, erasure_keys_df: DataFrame) -> list[Location]:
    attached_folders = []
    if not _find_rows_to_erase(table.read(), erasure_keys_df).isEmpty():
        attached_folders = table.snapshot().attached_folders()
        table.rewrite(_mask_personal_columns(table.read(), erasure_keys_df))
    return [*attached_folders, *table.superseded_folders()]


def _erase_exports(lake: Lake, erasure_keys_df: DataFrame) -> list[Location]:
    affected_exports_df = (
        _find_rows_to_erase(lake.exports.read_with_names(), erasure_keys_df)
        .select("_export")
        .distinct()
    )
    for (name,) in affected_exports_df.collect():
        lake.exports.correct(
            name, _mask_personal_columns(lake.exports.read(name), erasure_keys_df)
        )
    return lake.exports.superseded_folders()


def _get_erasure_values(df: DataFrame) -> dict[str, str]:
    email_expr = (
        f"if({matches('email', EMAIL_PATTERN).condition}, '{ERASED_EMAIL}', '{ERASED}')"
    )
    replacements = dict.fromkeys(PERSONAL_COLUMNS, f"'{ERASED}'") | {
        "email": email_expr
    }
    return {name: value for name, value in replacements.items() if name in df.columns}


def _find_rows_to_erase(df: DataFrame, erasure_keys_df: DataFrame) -> DataFrame:
    has_unmasked_pii = " OR ".join(
        f"{name} != {value}" for name, value in _get_erasure_values(df).items()
    )
    return skew_safe_join(
        df.where(has_unmasked_pii), erasure_keys_df, _KEY, "left_semi"
    )


def _mask_personal_columns(df: DataFrame, erasure_keys_df: DataFrame) -> DataFrame:
    masked_columns = {
        name: F.expr(f"if(_erase AND {name} IS NOT NULL, {value}, {name})")
        for name, value in _get_erasure_values(df).items()
    }
    return (
        skew_safe_join(df, erasure_keys_df, _KEY)
        .withColumns(masked_columns)
        .select(df.columns)
    )
