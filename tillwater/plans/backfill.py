"""Backfill Silver orders as if an incremental load had run at the end of each month.

Running each month sequentially would rejoin the growing table every time. Instead, a single pass
computes the month in which each order version would have been written. Months are then committed
in order, so the table has one version per month and committed months survive an interruption.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.literals import quoted
from tillwater.functions.times import truncate_to_month
from tillwater.model import ORDERS, with_ancestors
from tillwater.operators.joins import skew_safe_join
from tillwater.operators.versions import latest_per_key
from tillwater.plans.lake import Lake
from tillwater.plans.view import SilverView
from tillwater.runtime import run_in_parallel, materialize, small_frame, union_all
from tillwater.sources.table import APPEND, UPSERT, VERSION, Table

_MONTH = truncate_to_month("_ingested_at")
# An order has at most one row per month in these windows, however many versions it has.
_BY_MONTH = "PARTITION BY order_id ORDER BY arrived"
_METRICS = "inserted_rows", "updated_rows", "table_rows", "error_rows", "total_quantity"
_METRIC_COLUMNS = {"run_month": "date"} | dict.fromkeys(_METRICS, "bigint")


def backfill_orders(
    lake: Lake, view: SilverView, through: date = date.max
) -> DataFrame:
    """Backfill the pending months up to ``through`` and return one row of metrics per month.

    The orders table and its error table must be empty or hold only earlier months of this backfill.
    """
    ingest_times_df = union_all(
        view.feeds[e].select("_ingested_at") for e in with_ancestors(ORDERS)
    )
    months_df = ingest_times_df.selectExpr(f"{_MONTH} AS run_month").where(
        F.col("run_month") <= through
    )
    run_months = sorted(row.run_month for row in months_df.distinct().collect())
    metrics_table = lake.table("control/backfill_orders", _METRIC_COLUMNS)
    if _get_pending_months(metrics_table, run_months):
        versions_df = materialize(_latest_versions_by_month(view))
        upserts_df = _get_monthly_upserts(versions_df)
        errors_df = _get_monthly_errors(versions_df)
        run_in_parallel(
            lake.spark,
            [
                partial(
                    _commit_months, lake.silver(ORDERS), UPSERT, upserts_df, run_months
                ),
                partial(
                    _commit_months, lake.orphans(ORDERS), APPEND, errors_df, run_months
                ),
            ],
        )
        run_months_df = small_frame(
            lake.spark, list(zip(run_months)), {"run_month": "date"}
        )
        metrics_table.replace(
            _compute_monthly_metrics(run_months_df, upserts_df, errors_df),
            {"backfilled": str(run_months[-1])},
        )
    return metrics_table.read().where(F.col("run_month") <= through)


def _latest_versions_by_month(view: SilverView) -> DataFrame:
    """Return the order versions that were current at any month end, with their write month.

    ``run_month`` is the first month in which the version was still the latest and both parents
    existed. It is null if there is no such month, or if the stored row had the same ``updated_at``.
    """
    orders_df = view.valid(ORDERS).selectExpr("*", f"{_MONTH} AS arrived")
    df = latest_per_key(orders_df, ["order_id", "arrived"], ORDERS.recency)
    for parent in ORDERS.parents:
        key = parent.entity.key
        first_seen_df = (
            view.valid(parent.entity)
            .groupBy(key)
            .agg(F.expr(f"min({_MONTH}) AS {key}_since"))
        )
        df = skew_safe_join(df, first_seen_df, key, like=view.feeds[ORDERS])

    df = df.selectExpr("*", f"max(updated_at) OVER ({_BY_MONTH}) AS newest")
    df = df.where("updated_at = newest").selectExpr(
        "*",
        f"lead(arrived) OVER ({_BY_MONTH}) AS superseded",
        """if(customer_id_since IS NULL OR product_id_since IS NULL, NULL,
              greatest(arrived, customer_id_since, product_id_since)) AS complete""",
    )
    df = df.selectExpr("*", "if(complete >= superseded, NULL, complete) AS accepted")
    is_first_accepted = (
        "min(accepted) OVER (PARTITION BY order_id, updated_at) = accepted"
    )
    df = df.selectExpr("*", f"if({is_first_accepted}, accepted, NULL) AS run_month")
    return df.selectExpr(
        *ORDERS.bronze_columns,
        "arrived",
        "customer_id_since",
        "product_id_since",
        "run_month",
        f"""lag(if(run_month IS NULL, NULL, quantity)) IGNORE NULLS OVER ({_BY_MONTH})
            AS replaced_quantity""",
    )


def _get_monthly_upserts(versions_df: DataFrame) -> DataFrame:
    return versions_df.where("run_month IS NOT NULL")


def _get_monthly_errors(versions_df: DataFrame) -> DataFrame:
    """Return each referential integrity error with the first run month that would detect it."""
    errors_df = union_all(
        versions_df.where(
            f"({parent.entity.key}_since <= arrived) IS NOT TRUE"
        ).selectExpr("order_id", "arrived", f"{quoted(parent.reason)} AS error_reason")
        for parent in ORDERS.parents
    )
    first_seen_df = errors_df.groupBy("order_id", "error_reason").agg(
        F.expr("min(arrived) AS run_month")
    )
    return first_seen_df.selectExpr("*", "'REFERENTIAL_INTEGRITY' AS error_type")


def _get_pending_months(table: Table, months: list[date]) -> list[date]:
    watermark = table.snapshot().marks.get("backfilled", "")
    return [month for month in months if str(month) > watermark]


def _commit_months(
    table: Table, mode: str, rows: DataFrame, months: list[date]
) -> None:
    snapshot = table.snapshot()
    if snapshot.segments and "backfilled" not in snapshot.marks:
        raise ValueError(f"{table.location} already holds rows that no backfill wrote")
    if not (pending_months := _get_pending_months(table, months)):
        return
    version_offset = F.array_position(F.lit(pending_months), F.col("run_month")).cast(
        "int"
    )
    pending_df = rows.where(version_offset > 0).withColumn(
        VERSION, snapshot.version + version_offset
    )
    staged_folder = table.stage(
        pending_df.select(*table.columns, VERSION, "run_month"), "run_month"
    )
    for month in pending_months:
        partition_folder = staged_folder / f"run_month={month}"
        marks = {"backfilled": str(month)}
        table.snapshot().commit(
            mode, partition_folder if partition_folder.exists() else None, marks
        )


def _compute_monthly_metrics(
    months_df: DataFrame, upserts_df: DataFrame, errors_df: DataFrame
) -> DataFrame:
    changes_df = upserts_df.selectExpr(
        "run_month",
        "replaced_quantity IS NULL AS inserted",
        "quantity - coalesce(replaced_quantity, 0) AS gained",
    )
    events_df = union_all(
        [months_df, changes_df, errors_df.select("run_month", "error_reason")]
    )
    monthly_df = events_df.groupBy("run_month").agg(
        F.expr("count_if(inserted) AS inserted_rows"),
        F.expr("count_if(NOT inserted) AS updated_rows"),
        F.expr("count(error_reason) AS errors"),
        F.expr("coalesce(sum(gained), 0) AS gained"),
    )
    cumulative_window = "OVER (ORDER BY run_month)"
    return monthly_df.selectExpr(
        "run_month",
        "inserted_rows",
        "updated_rows",
        f"sum(inserted_rows) {cumulative_window} AS table_rows",
        f"sum(errors) {cumulative_window} AS error_rows",
        f"sum(gained) {cumulative_window} AS total_quantity",
    )
