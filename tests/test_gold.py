"""Tests for refreshing, exporting and serving the sales fact table."""

from decimal import Decimal

import pytest

from tests.helpers import collect_sorted
from tests.rows import day, feed, make_df, make_silver_view
from tillwater.model import (
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SALES_COLUMNS,
    SHIPMENTS,
)
from tillwater.plans.sales import build_sales_fact
from tillwater.reports.propagation import preview_fact_changes


def add_export(lake, name, *rows):
    lake.exports.add(name, make_df(lake.spark, SALES_COLUMNS, rows))


def test_sales_fact_sums_all_payments_and_uses_latest_shipment_event(spark):
    failed_payment = {
        "payment_id": "T2",
        "amount": Decimal("999.99"),
        "payment_status": "FAILED",
    }
    latest_event = {
        "shipment_event_id": "S0",
        "event_ts": day(7),
        "status": "DELIVERED",
        "carrier": None,
    }
    view = make_silver_view(
        spark,
        orders=[{}, {"order_id": "unpaid", "quantity": 1}],
        payments=[{"amount": Decimal("223944.60")}, failed_payment, failed_payment],
        shipments=[{}, latest_event],
    )
    columns = (
        "gross_revenue",
        "total_paid",
        "shipment_status",
        "shipment_carrier",
        "updated_at",
    )
    assert collect_sorted(build_sales_fact(view.shop(), day(20)), *columns) == [
        (10, 0, None, None, day(2)),
        (20, Decimal("224944.59"), "DELIVERED", None, day(7)),
    ]


def test_preview_propagates_product_change_to_all_its_orders(spark):
    view = make_silver_view(spark, orders=[{}, {"order_id": "O2", "quantity": 5}])
    repriced_df = feed(spark, PRODUCTS, {"price": Decimal(3), "updated_at": day(9)})
    changes_df = preview_fact_changes(view, {PRODUCTS: repriced_df}, day(20))
    assert collect_sorted(changes_df, "order_id", "gross_revenue") == [
        ("O1", 6),
        ("O2", 15),
    ]
    with pytest.raises(ValueError, match="rejected"):
        preview_fact_changes(
            view, {PRODUCTS: feed(spark, PRODUCTS, {"price": None})}, day(20)
        )
