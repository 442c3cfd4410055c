"""Sales analytics over the sales fact table and the current source tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.compare import changed_columns, as_struct, normalize_text
from tillwater.functions.times import truncate_to_month
from tillwater.model import SALES_CONTENT_COLUMNS
from tillwater.operators.joins import join_by_key
from tillwater.plans.sales import GROSS_REVENUE, SalesSources, build_order_details
from tillwater.reports.feeds import SKETCH_BITS
from tillwater.runtime import materialize_if_expensive, union_all

_NO_EVENT = "(none)"
_UNSHIPPED_STATUSES = ("placed", "confirmed")
_IN_TRANSIT_STATUSES = (
    "picked_up",
    "in_transit",
    "out_for_delivery",
    "delivery_failed",
)
# Maps each conflict to its (order statuses, latest shipment statuses). Other pairs are consistent.
_STATUS_CONFLICTS = {
    "under way but not shipped": (_UNSHIPPED_STATUSES, _IN_TRANSIT_STATUSES),
    "delivered but still open": ((*_UNSHIPPED_STATUSES, "shipped"), ("delivered",)),
    "returned but still open": ((*_UNSHIPPED_STATUSES, "shipped"), ("returned",)),
    "shipped without tracking": (("shipped", "delivered", "returned"), (_NO_EVENT,)),
    "delivery not confirmed": (("delivered",), (*_IN_TRANSIT_STATUSES, "returned")),
    "cancelled but under way": (("cancelled",), _IN_TRANSIT_STATUSES),
    "cancelled but delivered": (("cancelled",), ("delivered",)),
    "return not confirmed": (("returned",), (*_IN_TRANSIT_STATUSES, "delivered")),
}


def look_up_orders(fact_df: DataFrame, order_ids: Sequence[str]) -> DataFrame:
    """Return the status, payment total and shipment status of the given orders."""
    return fact_df.where(F.col("order_id").isin(list(order_ids))).select(
        "order_id",
        "order_status",
        "total_paid",
        "latest_payment_ts",
        "shipment_status",
        "shipment_carrier",
    )


def diff_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the orders added, removed or changed between two builds of the fact table."""
    before_df = old_df.selectExpr(
        "order_id", f"{as_struct(SALES_CONTENT_COLUMNS)} AS old"
    )
    after_df = new_df.selectExpr(
        "order_id", f"{as_struct(SALES_CONTENT_COLUMNS)} AS new"
    )
    diff_df = join_by_key(before_df, after_df, ["order_id"], "full").selectExpr(
        "order_id",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type""",
        f"""if(old IS NULL OR new IS NULL, NULL, {changed_columns("old", "new", SALES_CONTENT_COLUMNS)})
            AS changed_columns""",
        "coalesce(new.gross_revenue, 0) - coalesce(old.gross_revenue, 0) AS revenue_delta",
        "coalesce(new.total_paid, 0) - coalesce(old.total_paid, 0) AS paid_delta",
    )
    return diff_df.where("NOT changed_columns <=> ''")


def status_conflicts(fact_df: DataFrame) -> DataFrame:
    """Return the orders whose status conflicts with the carrier's latest shipment event.

    The comparison ignores case and surrounding spaces. Unknown statuses never conflict.
    """
    order_status = F.expr(normalize_text("order_status"))
    shipment_status = F.coalesce(
        F.expr(normalize_text("shipment_status")), F.lit(_NO_EVENT)
    )
    cases = (
        F.when(
            order_status.isin(*order_statuses)
            & shipment_status.isin(*shipment_statuses),
            conflict,
        )
        for conflict, (order_statuses, shipment_statuses) in _STATUS_CONFLICTS.items()
    )
    output_columns = "order_id", "order_status", "shipment_status", "latest_shipment_ts"
    return fact_df.select(*output_columns, F.coalesce(*cases).alias("conflict")).dropna(
        subset="conflict"
    )


def monthly_revenue(fact_df: DataFrame) -> DataFrame:
    """Aggregate sales by month and category, with the month-over-month revenue change."""
    monthly_df = fact_df.groupBy(
        F.expr(f"{truncate_to_month('order_date')} AS order_month"), "category"
    ).agg(
        F.expr("count(*) AS order_count"),
        F.expr("sum(quantity) AS units"),
        F.expr("sum(gross_revenue) AS gross_revenue"),
        F.expr("sum(total_paid) AS total_paid"),
    )
    window_sql = "OVER (PARTITION BY category ORDER BY order_month)"
    return monthly_df.selectExpr(
        "*",
        f"""if(lag(order_month) {window_sql} = add_months(order_month, -1),
               gross_revenue - lag(gross_revenue) {window_sql}, NULL) AS revenue_change""",
    )


def regional_revenue(sources: SalesSources) -> DataFrame:
    """Roll up orders, buyers and revenue by city, state and country, with a grand total.

    Each customer has one location, so after pre-aggregating orders by customer, buyer counts are
    additive across locations and no distinct count is needed.
    """
    priced_orders_df = sources.with_products(sources.orders, "price AS unit_price")
    customer_totals_df = priced_orders_df.groupBy("customer_id").agg(
        F.expr("count(*) AS order_count"),
        F.expr(f"sum({GROSS_REVENUE}) AS gross_revenue"),
    )
    buyers_df = customer_totals_df.join(sources.customers, "customer_id").selectExpr(
        "*", "1 AS buyers"
    )
    aggregations = [
        F.expr("coalesce(sum(order_count), 0) AS order_count"),
        F.expr("coalesce(sum(buyers), 0) AS buyers"),
        F.expr(
            "CAST(coalesce(sum(gross_revenue), 0) AS decimal(34,2)) AS gross_revenue"
        ),
    ]
    city_totals_df = buyers_df.groupBy("country", "state", "city").agg(*aggregations)
    geo_levels_df = city_totals_df.selectExpr(
        """stack(4, 'city', country, state, city, 'state', country, state, NULL,
                    'country', country, NULL, NULL, 'total', NULL, NULL, NULL)
           AS (geo_level, country, state, city)""",
        "order_count",
        "buyers",
        "gross_revenue",
    )
    default_total_df = sources.orders.sparkSession.sql("SELECT 'total' AS geo_level")
    combined_df = union_all([geo_levels_df, default_total_df])
    return combined_df.groupBy("geo_level", "country", "state", "city").agg(
        *aggregations
    )


def top_products(sources: SalesSources, top: int = 10) -> DataFrame:
    """Return each category's top products by revenue, with their share of category revenue."""
    orders_by_product = sources.with_customers(sources.orders).groupBy("product_id")
    revenue_df = materialize_if_expensive(
        orders_by_product.agg(F.expr("sum(quantity) AS units"))
        .join(sources.products, "product_id")
        .selectExpr(
            "category",
            "product_id",
            "product_name",
            "units",
            "CAST(price * units AS decimal(34,2)) AS gross_revenue",
        )
    )
    # Spark also applies the rank limit before the shuffle, so no task sorts a whole category.
    rank_sql = "row_number() OVER (PARTITION BY category ORDER BY gross_revenue DESC, product_id)"
    top_products_df = revenue_df.selectExpr("*", f"{rank_sql} AS product_rank").where(
        f"product_rank <= {top}"
    )
    category_totals_df = revenue_df.groupBy("category").agg(
        F.expr("sum(gross_revenue) AS category_revenue")
    )
    return top_products_df.join(category_totals_df, "category").selectExpr(
        "category",
        "product_rank",
        *revenue_df.columns[1:],
        "try_divide(double(gross_revenue), double(category_revenue)) AS revenue_share",
    )


def customer_value(
    customers_df: DataFrame, fact_df: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute recency, frequency and revenue per customer, including those with no orders."""
    order_stats_df = fact_df.groupBy("customer_id").agg(
        F.expr("count(*) AS order_count"),
        F.expr("count(DISTINCT product_id) AS product_count"),
        F.expr("sum(gross_revenue) AS gross_revenue"),
        F.expr("sum(total_paid) AS total_paid"),
        F.expr("min(order_date) AS first_order_date"),
        F.expr("max(order_date) AS last_order_date"),
    )
    metric_columns = ("order_count", "product_count", "gross_revenue", "total_paid")
    return customers_df.join(order_stats_df, "customer_id", "left").selectExpr(
        "customer_id",
        "country",
        *(f"coalesce({name}, 0) AS {name}" for name in metric_columns),
        "first_order_date",
        "last_order_date",
        f"datediff(DATE '{as_of_date}', CAST(last_order_date AS date)) AS recency_days",
    )


def settlement(sources: SalesSources) -> DataFrame:
    """Reconcile each order's revenue against its successful payments."""
    amounts_df = build_order_details(sources).selectExpr(
        "order_id",
        "order_status",
        f"{GROSS_REVENUE} AS gross_revenue",
        "coalesce(total_paid, 0) AS total_paid",
        "coalesce(success_paid, 0) AS success_paid",
    )
    return amounts_df.selectExpr(
        "*", "gross_revenue - success_paid AS balance"
    ).selectExpr(
        "*",
        """CASE WHEN balance = 0 THEN 'settled' WHEN success_paid = 0 THEN 'unpaid'
                WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS settlement""",
    )


def monthly_buyers(sources: SalesSources) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category using HyperLogLog sketches."""
    orders_df = sources.with_customers(
        sources.with_products(sources.orders, "category")
    )
    monthly_df = orders_df.groupBy(
        "category", F.expr(f"{truncate_to_month('order_date')} AS order_month")
    ).agg(
        F.expr("count(*) AS order_count"),
        F.expr(f"hll_sketch_agg(customer_id, {SKETCH_BITS}) AS sketch"),
    )
    cumulative_sketch_sql = (
        "hll_union_agg(sketch) OVER (PARTITION BY category ORDER BY order_month)"
    )
    return monthly_df.selectExpr(
        "category",
        "order_month",
        "order_count",
        "hll_sketch_estimate(sketch) AS buyers",
        f"hll_sketch_estimate({cumulative_sketch_sql}) AS buyers_to_date",
    )


def enrich_orders(orders_df: DataFrame, sources: SalesSources) -> DataFrame:
    """Left join current product and customer attributes onto any order rows, including raw ones."""
    sources = replace(sources, orders=orders_df, order_profile=None)
    priced_orders_df = sources.with_products(
        orders_df, "category", "price AS unit_price", how="left"
    )
    return sources.with_customers(
        priced_orders_df, "customer_name", "country", how="left"
    ).selectExpr(
        "order_id",
        "updated_at",
        "customer_id",
        "product_id",
        "quantity",
        "customer_name",
        "country",
        "category",
        "unit_price",
        f"{GROSS_REVENUE} AS gross_revenue",
    )
