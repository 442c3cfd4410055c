"""Test business reports against hand-computed results. All customer data is synthetic."""

from decimal import Decimal

import pytest

from tests.helpers import collect_sorted
from tests.rows import day, make_df, make_silver_view
from tillwater.model import CUSTOMERS, ORDERS, SALES_COLUMNS, SHIPMENTS
from tillwater.plans.sales import build_sales_fact
from tillwater.reports import sales
from tillwater.reports.deliveries import carrier_performance, build_parcels
from tillwater.reports.identity import cluster_customer_identities


@pytest.fixture(scope="module")
def view(spark):
    """Four orders worth 20, 10, 30 and 60, plus an orphan order and a customer with no orders."""
    overrides = {"customer_id": 2, "product_id": "P2"}
    return make_silver_view(
        spark,
        customers=[{}, {"customer_id": 2, "city": "Birch"}, {"customer_id": 3}],
        products=[{}, {"product_id": "P2", "price": Decimal(30)}],
        orders=[
            {},
            {"order_id": "O2", "quantity": 1, "order_date": day(-3)},
            {"order_id": "O3", "quantity": 1, **overrides},
            {"order_id": "O4", **overrides},
            {"order_id": "O5", "customer_id": 9},
        ],
        payments=[
            {},
            {"payment_id": "T2", "order_id": "O2"},
            {"payment_id": "T3", "order_id": "O3"},
            {"payment_id": "T4", "order_id": "O4", "payment_status": "FAILED"},
        ],
    )


def test_regional_revenue_rolls_up_to_state_country_and_total(view):
    revenue_df = sales.regional_revenue(view.shop())
    assert collect_sorted(revenue_df, *revenue_df.columns) == [
        ("city", "Arland", "Ash", "Aston", 2, 1, 30),
        ("city", "Arland", "Ash", "Birch", 2, 1, 90),
        ("country", "Arland", None, None, 4, 2, 120),
        ("state", "Arland", "Ash", None, 4, 2, 120),
        ("total", None, None, None, 4, 2, 120),
    ]


def test_top_product_revenue_share_uses_category_total(view):
    top_df = sales.top_products(view.shop(), top=1)
    actual = collect_sorted(
        top_df, "product_id", "units", "gross_revenue", "revenue_share"
    )
    assert actual == [("P2", 3, 90, 0.75)]


def test_settlement_counts_only_successful_payments(view):
    assert collect_sorted(
        sales.settlement(view.shop()), "order_id", "balance", "settlement"
    ) == [
        ("O1", 0, "settled"),
        ("O2", -10, "overpaid"),
        ("O3", 10, "underpaid"),
        ("O4", 60, "unpaid"),
    ]


def test_customer_without_orders_has_zero_value_and_null_recency(view):
    fact_df = build_sales_fact(view.shop(), day(20))
    value_df = sales.customer_value(view.latest(CUSTOMERS), fact_df, view.today)
    columns = (
        "customer_id",
        "order_count",
        "gross_revenue",
        "total_paid",
        "recency_days",
    )
    assert collect_sorted(value_df, *columns) == [
        (1, 2, 30, 40, 18),
        (2, 2, 90, 40, 18),
        (3, 0, 0, 0, None),
    ]


def test_cumulative_buyers_counts_returning_buyer_once(view):
    buyers_df = sales.monthly_buyers(view.shop())
    assert collect_sorted(buyers_df, "order_count", "buyers", "buyers_to_date") == [
        (1, 1, 1),
        (3, 2, 2),
    ]


def test_enrich_orders_computes_revenue_when_customer_is_missing(view):
    enriched_df = sales.enrich_orders(view.feeds[ORDERS], view.shop()).where(
        "order_id > 'O3'"
    )
    actual = collect_sorted(enriched_df, "order_id", "country", "gross_revenue")
    assert actual == [("O4", "Arland", 60), ("O5", None, 20)]


def test_diff_facts_reports_added_removed_and_changed_orders(spark):
    def make_fact(**revenues):
        rows = [
            {"order_id": key, "gross_revenue": value} for key, value in revenues.items()
        ]
        return make_df(spark, SALES_COLUMNS, rows)

    diff_df = sales.diff_facts(make_fact(O1=1, O2=2, O3=3), make_fact(O1=1, O2=7, O4=4))
    assert collect_sorted(
        diff_df, "order_id", "change_type", "changed_columns", "revenue_delta"
    ) == [
        ("O2", "changed", "gross_revenue", 5),
        ("O3", "removed", None, -3),
        ("O4", "added", None, 4),
    ]


def test_clusters_accounts_transitively_by_normalized_email_and_phone(spark):
    contacts = ("a", "1"), ("A", "+2-2"), ("b", "(22)"), ("c", "n/a"), ("d", "n/a")
    accounts = [
        {"customer_id": customer_id, "email": f"{name}@example.org", "phone": phone}
        for customer_id, (name, phone) in enumerate(contacts, 1)
    ]
    clusters_df = cluster_customer_identities(
        make_df(spark, CUSTOMERS.columns, accounts)
    )
    actual = collect_sorted(clusters_df, *clusters_df.columns)
    assert actual == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_transit_time_runs_from_pickup_to_first_subsequent_delivery(spark):
    deliveries = ("O1", 1), ("O2", 2), ("O3", 9), ("O3", 30), ("O4", -1)
    events = [{"order_id": order_id} for order_id in dict(deliveries)] + [
        {"order_id": order_id, "status": "DELIVERED", "event_ts": day(4, hours=hours)}
        for order_id, hours in deliveries
    ]
    carriers_df = carrier_performance(
        build_parcels(make_silver_view(spark, shipments=events).feeds[SHIPMENTS])
    )
    assert collect_sorted(carriers_df, *carriers_df.columns) == [
        ("Swift", 4, 3, 4, 2, 9)
    ]
