"""Point-in-time and change reports built from the version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.compare import differs, as_struct
from tillwater.functions.literals import timestamp_literal
from tillwater.functions.times import OPEN_END, seconds_to_hours, seconds_between
from tillwater.model import CUSTOMERS, ORDERS, PRODUCTS, Entity
from tillwater.operators.history import Scd2History
from tillwater.operators.ordered import as_of_join, group_and_sort
from tillwater.plans.view import SilverView
from tillwater.runtime import materialize_if_expensive

_LOCATION_COLUMNS = ("city", "state", "country")


def customer_at_order(view: SilverView) -> DataFrame:
    """Return the customer's location as of each order date, and whether they have moved since."""
    sources = view.shop()
    orders_df = sources.with_products(sources.orders).select(
        "order_id", "customer_id", "order_date"
    )
    as_of_df = _with_version_at_order(view, orders_df, CUSTOMERS, *_LOCATION_COLUMNS)
    enriched_df = sources.with_customers(
        as_of_df, f"{as_struct(['updated_at', *_LOCATION_COLUMNS])} AS now"
    )
    # The current version is only effective until OPEN_END (exclusive).
    is_expired_sql = f"past.updated_at = now.updated_at AND order_date >= {timestamp_literal(OPEN_END)}"
    return enriched_df.withColumn(
        "past", F.expr(f"if({is_expired_sql}, NULL, past)")
    ).selectExpr(
        *orders_df.columns,
        "past.updated_at AS effective_from",
        *(f"past.{name}" for name in _LOCATION_COLUMNS),
        f"if(past IS NULL, NULL, {differs('past', 'now', _LOCATION_COLUMNS)}) AS moved_since",
    )


def price_at_order(view: SilverView) -> DataFrame:
    """Compute each order's revenue at the order-date price and its drift at the current price."""
    sources = view.shop()
    orders_df = sources.with_customers(sources.orders)
    orders_df = orders_df.select("order_id", "product_id", "quantity", "order_date")
    as_of_df = _with_version_at_order(view, orders_df, PRODUCTS, "price")
    return sources.with_products(as_of_df, "price AS current_price").selectExpr(
        "order_id",
        "product_id",
        "quantity",
        "past.price AS price_at_order",
        "current_price",
        "CAST(past.price * quantity AS decimal(24,2)) AS revenue_at_order",
        "CAST((current_price - past.price) * quantity AS decimal(24,2)) AS revenue_drift",
    )


def price_history(view: SilverView) -> DataFrame:
    """Build each product's SCD Type 2 price history. Silver stores only the latest price."""
    history = Scd2History(PRODUCTS.key, PRODUCTS.version, attributes=["price"], ties=[])
    prices_df = materialize_if_expensive(
        view.versions(PRODUCTS).select(history.key, history.time, "price")
    )
    history_df = history.build_collapsed(prices_df)
    return history_df.selectExpr(
        history.key, "CAST(version_no AS int)", *history.columns[1:]
    )


def status_transitions(view: SilverView) -> DataFrame:
    """Count order status transitions, with the average hours spent in the previous status."""
    versions_df = view.versions(ORDERS).select("order_id", "updated_at", "order_status")
    status_changes = (
        group_and_sort(
            versions_df, ["order_id"], ["updated_at"], like=view.valid(ORDERS)
        )
        .previous("order_status", "from_status")
        .where("NOT order_status <=> from_status")
        .previous("updated_at", "entered")
    )
    transitions_df = status_changes.rows().where("from_status IS NOT NULL")
    total_seconds_sql = f"sum({seconds_between('entered', 'updated_at')})"
    return transitions_df.groupBy(
        "from_status", F.expr("order_status AS to_status")
    ).agg(
        F.expr("count(*) AS transitions"),
        F.expr("count(DISTINCT order_id) AS order_count"),
        F.expr(f"{seconds_to_hours(total_seconds_sql)} / count(*) AS avg_hours"),
    )


def _with_version_at_order(
    view: SilverView, orders_df: DataFrame, entity: Entity, *columns: str
) -> DataFrame:
    """Add the parent entity's version as of the order date, in the struct column ``past``."""
    join_key = entity.key
    version_column = entity.version
    versions_df = view.versions(entity).select(join_key, version_column, *columns)
    reference_dfs = (
        view.feeds[ORDERS].select(join_key, "order_date"),
        view.feeds[entity].select(join_key, version_column),
    )
    return as_of_join(
        orders_df,
        versions_df,
        join_key,
        "order_date",
        version_column,
        "past",
        reference_dfs,
    )
