"""Transformations that build the order-level sales fact and its inputs without writing data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.literals import timestamp_literal
from tillwater.model import FORMER_ORDER, SALES_COLUMNS
from tillwater.operators.joins import skew_safe_join
from tillwater.runtime import fits_broadcast_threshold

GROSS_REVENUE = "CAST(unit_price * quantity AS decimal(24,2))"
ORDER_LINKS = ("order_id", "customer_id", "product_id")

# Maps each source to its last-modified timestamp column in ``build_order_details``.
CHANGE_TIME_COLUMNS = {
    "customers": "customer_ts",
    "products": "product_ts",
    "orders": "updated_at",
    "payments": "latest_payment_ts",
    "shipments": "latest_shipment_ts",
}

_PRODUCT_COLUMNS = (
    "product_name",
    "category",
    "price AS unit_price",
    "updated_at AS product_ts",
)
_CUSTOMER_COLUMNS = (
    "customer_name",
    "city",
    "state",
    "country",
    "updated_at AS customer_ts",
)


@dataclass(frozen=True)
class SalesSources:
    """The current state of the five sources, each with one row per business key.

    Inputs may contain orphans, which have no join match and so are excluded from the fact.
    ``order_profile`` is a plain scan used to detect hot keys when ``orders`` is expensive.
    ``order_links`` holds order_id, customer_id and product_id. Provide it when ``orders`` is
    partitioned by ID, so that dimension joins shuffle only these keys instead of full order rows.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    payments: DataFrame
    shipments: DataFrame
    order_profile: DataFrame | None = None
    order_links: DataFrame | None = None

    @property
    def profile(self) -> DataFrame:
        return self.orders if self.order_profile is None else self.order_profile

    def with_customers(
        self, orders: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``orders`` to the given customer ``columns``. Drops unmatched orders by default."""
        customers = self.customers.selectExpr("customer_id", *columns)
        return skew_safe_join(orders, customers, "customer_id", how, self.profile)

    def with_products(
        self, orders: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``orders`` to the given product ``columns``. Drops unmatched orders by default."""
        products = self.products.selectExpr("product_id", *columns)
        return skew_safe_join(orders, products, "product_id", how, self.profile)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: count, total amount, successful amount and latest timestamp."""
    return payments.groupBy("order_id").agg(
        F.expr("count(*) AS payment_count"),
        F.expr("sum(amount) AS total_paid"),
        F.expr("sum(if(payment_status = 'SUCCESS', amount, 0)) AS success_paid"),
        F.expr("max(payment_ts) AS latest_payment_ts"),
    )


def tracking_state(events: DataFrame) -> DataFrame:
    """Return the shipment event count and the latest event for each order."""
    latest_event = (
        "max(struct(event_ts, _ingested_at, shipment_event_id, status, carrier))"
    )
    return events.groupBy("order_id").agg(
        F.expr("count(*) AS event_count"),
        F.expr(f"{latest_event}.shipment_event_id AS shipment_event_id"),
        F.expr(f"{latest_event}.status AS shipment_status"),
        F.expr(f"{latest_event}.carrier AS shipment_carrier"),
        F.expr(f"{latest_event}.event_ts AS latest_shipment_ts"),
    )


def build_order_details(sources: SalesSources) -> DataFrame:
    """Return one row per order with its customer, product, payment totals and tracking state.

    Payments and events are aggregated per order before joining. This prevents join fan-out, avoids
    skew from orders with many such rows, and lets the joins reuse the aggregation shuffles. Spark
    prunes any aggregation whose columns are unused.

    Rows are assembled in order ID partitions that match the buckets of the stored fact table, so
    full-width rows are never shuffled.
    """
    orders = sources.orders
    for dimension, join_dimension, columns in (
        (sources.products, sources.with_products, _PRODUCT_COLUMNS),
        (sources.customers, sources.with_customers, _CUSTOMER_COLUMNS),
    ):
        if sources.order_links is None or fits_broadcast_threshold(dimension):
            orders = join_dimension(orders, *columns)
        else:
            attributes = join_dimension(sources.order_links, *columns).drop(
                *ORDER_LINKS[1:]
            )
            orders = orders.join(attributes, "order_id")
    orders_with_payments = orders.join(
        payment_totals(sources.payments), "order_id", "left"
    )
    return orders_with_payments.join(
        tracking_state(sources.shipments), "order_id", "left"
    )


def build_sales_fact(
    sources: SalesSources, built_at: datetime, where: str = "true"
) -> DataFrame:
    """Build fact rows from the ``build_order_details`` rows that match the ``where`` predicate."""
    derived = {
        "gross_revenue": GROSS_REVENUE,
        "total_paid": "coalesce(total_paid, 0)",
        "updated_at": f"greatest({', '.join(CHANGE_TIME_COLUMNS.values())})",
        "_ingested_at": timestamp_literal(built_at),
    }
    details = build_order_details(sources).where(where)
    return details.selectExpr(
        *(f"{derived.get(name, name)} AS {name}" for name in SALES_COLUMNS)
    )


def get_affected_order_ids(merged_rows: DataFrame) -> DataFrame:
    """Return the order IDs that merged rows reference now or referenced before a correction."""
    id_columns = [
        name for name in ("order_id", FORMER_ORDER) if name in merged_rows.columns
    ]
    order_ids = merged_rows.selectExpr(
        f"explode(array({', '.join(id_columns)})) AS order_id"
    )
    return order_ids.where("order_id IS NOT NULL")
