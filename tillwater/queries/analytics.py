"""Business reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwater.model import CUSTOMERS, ORDERS, PAYMENTS, SHIPMENTS
from tillwater.plans.sales import build_sales_fact
from tillwater.queries.replay import (
    BACKTEST_SPLIT,
    LAST_RUN,
    TODAY,
    build_final_fact,
    build_sales_sources,
    build_silver_view,
)
from tillwater.reports import deliveries, payments, sales, timeline
from tillwater.reports.identity import cluster_customer_identities


def revenue_by_month_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, units, revenue and payments by month and category."""
    return sales.monthly_revenue(build_final_fact(spark, folder))


def revenue_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up orders, buyers and revenue by city, state and country, with a grand total."""
    return sales.regional_revenue(build_sales_sources(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return sales.top_products(build_sales_sources(spark, folder))


def customer_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's recency, order count, revenue and payments."""
    sources = build_sales_sources(spark, folder)
    return sales.customer_value(
        sources.customers, build_sales_fact(sources, LAST_RUN.time), TODAY
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each order as settled, unpaid, underpaid or overpaid."""
    return sales.settlement(build_sales_sources(spark, folder))


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category."""
    return sales.monthly_buyers(build_sales_sources(spark, folder))


def orders_enriched_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every raw order row with current customer and product attributes."""
    view = build_silver_view(spark, folder)
    return sales.enrich_orders(view.feeds[ORDERS], view.shop())


def orders_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's customer location as of the order date."""
    return timeline.customer_at_order(build_silver_view(spark, folder))


def orders_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each order's product price as of the order date with the current price."""
    return timeline.price_at_order(build_silver_view(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's price history with effective intervals."""
    return timeline.price_history(build_silver_view(spark, folder))


def order_status_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find and classify conflicts between an order's status and its latest shipment event."""
    return sales.status_conflicts(build_final_fact(spark, folder))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize order status transitions, with the mean time before each transition."""
    return timeline.status_transitions(build_silver_view(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to a cluster of accounts linked by shared emails or phone numbers."""
    return cluster_customer_identities(
        build_silver_view(spark, folder).latest(CUSTOMERS)
    )


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find charges duplicated under a different payment ID within ten minutes."""
    return payments.repeated_charges(build_silver_view(spark, folder))


def orders_net_of_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Return refunded orders with their refunds, which the fact's payment totals exclude."""
    return payments.net_of_refunds(build_silver_view(spark, folder))


def payment_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict failure probability for later payment attempts, training on earlier ones."""
    return payments.backtest_failures(
        build_silver_view(spark, folder).latest(PAYMENTS), BACKTEST_SPLIT
    )


def carrier_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute parcel count and mean, median and 90th percentile delivery hours per carrier."""
    return deliveries.carrier_performance(_build_parcels(spark, folder))


def delivery_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict delivery hours for later parcels, training on earlier ones."""
    return deliveries.backtest_deliveries(_build_parcels(spark, folder), BACKTEST_SPLIT)


def _build_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.build_parcels(build_silver_view(spark, folder).latest(SHIPMENTS))
