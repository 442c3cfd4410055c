"""Trace how source changes propagate to the sales fact table, as a smoke test or a preview."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.compare import as_struct
from tillwater.functions.literals import timestamp_literal
from tillwater.model import DIMENSIONS, ORDERS, SALES_CONTENT_COLUMNS, Entity
from tillwater.operators.conform import conform_to_schema
from tillwater.operators.joins import skew_safe_join
from tillwater.plans.sales import build_sales_fact
from tillwater.plans.view import SilverView
from tillwater.runtime import materialize, union_all
from tillwater.sources.dataset import Feeds


def build_new_versions(
    df: DataFrame,
    entity: Entity,
    values: Mapping[str, object],
    changed_at: datetime,
    source_file: str,
) -> DataFrame:
    """Build the feed rows that would result from applying ``values`` to ``df`` at ``changed_at``.

    On a source's current rows this is an update by key, or an insert if ``values`` has a new key.
    """
    timestamps = dict.fromkeys(
        (entity.version, "_ingested_at"), F.expr(timestamp_literal(changed_at))
    )
    literals = {name: F.lit(value) for name, value in values.items()}
    literals["_source_file"] = F.lit(source_file)
    return conform_to_schema(
        df.withColumns(literals | timestamps), entity.bronze_columns
    )


def preview_fact_changes(
    view: SilverView, changes: Feeds, built_at: datetime
) -> DataFrame:
    """Return the fact rows that appending ``changes`` to the view's feeds would insert or update.

    Only the affected orders are built, once without and once with the changes.
    Raises ValueError if a changed row is missing from its source's valid rows.
    """
    view_before = view.around_orders(
        materialize(_find_affected_orders(view.feeds, changes))
    )
    updated_feeds = {
        entity: view_before.feeds[entity].unionByName(changed_rows)
        for entity, changed_rows in changes.items()
    }
    view_after = SilverView(view_before.feeds | updated_feeds, view.today)
    rejections = (
        count_changed_rows(view_after, changes)
        .where("arrived_rows < changed_rows")
        .collect()
    )
    if rejections:
        raise ValueError(
            f"changes were rejected: {[row.asDict() for row in rejections]}"
        )

    new_fact = build_sales_fact(view_after.shop(), built_at)
    old_fact = build_sales_fact(view_before.shop(), built_at).selectExpr(
        "order_id", f"{as_struct(SALES_CONTENT_COLUMNS)} old"
    )
    joined = new_fact.join(old_fact, "order_id", "left")
    return joined.where(f"NOT {as_struct(SALES_CONTENT_COLUMNS)} <=> old").drop("old")


def count_changed_rows(view: SilverView, changes: Feeds) -> DataFrame:
    """Count each source's changed rows and how many of them appear in its valid rows."""

    def count_source_changes(entity: Entity, changed_rows: DataFrame) -> DataFrame:
        changed_structs = changed_rows.selectExpr(
            f"{as_struct(entity.bronze_columns)} AS row"
        )
        valid_structs = view.valid(entity).selectExpr(
            f"{as_struct(entity.bronze_columns)} AS row"
        )
        matched = valid_structs.join(changed_structs, "row", "left_semi").selectExpr(
            "true AS arrived"
        )
        return union_all([changed_structs, matched]).selectExpr(
            f"'{entity.name}' AS source_name",
            "count(row) AS changed_rows",
            "count(arrived) AS arrived_rows",
        )

    return union_all(
        count_source_changes(entity, changed_rows)
        for entity, changed_rows in changes.items()
    )


def _find_affected_orders(feeds: Feeds, changes: Feeds) -> DataFrame:
    """Return IDs of orders in any version of a changed row or ever referencing a changed parent."""
    order_id_dfs = []
    for entity, changed_rows in changes.items():
        is_dimension = entity in DIMENSIONS
        referencing_feed = feeds[ORDERS if is_dimension else entity]
        changed_keys = changed_rows.select(entity.key).distinct()
        order_id_dfs.append(
            skew_safe_join(
                referencing_feed, changed_keys, entity.key, "left_semi"
            ).select("order_id")
        )
        if not is_dimension:
            order_id_dfs.append(changed_rows.select("order_id"))
    return union_all(order_id_dfs).distinct()
