"""Tests for feed health reports against hand-computed results. All data is synthetic."""

from decimal import Decimal

import pytest

from tests.helpers import collect_sorted
from tests.rows import day, feed, make_silver_view
from tillwater.model import ORDERS
from tillwater.reports import arrivals, errors, feeds


@pytest.fixture(scope="module")
def view(spark):
    """Eight order rows: three sharing a key, one invalid, one with a null key, and three orphans."""
    later_load = {"_ingested_at": day(11), "_source_file": "later.csv"}
    return make_silver_view(
        spark,
        customers=[{"_ingested_at": day(12)}],
        products=[{}, {"product_id": "P2", "price": Decimal(-1)}],
        orders=[
            {},
            later_load,
            {"order_status": "placed ", **later_load},
            {"order_id": "O2", "quantity": 0},
            {"order_id": None, "quantity": 0},
            {"order_id": "O3", "product_id": "p1"},
            {"order_id": "O4", "product_id": "P2"},
            {"order_id": "O5", "customer_id": 9},
        ],
        payments=[{"order_id": "O5"}],
    )


@pytest.fixture(scope="module")
def orders(view):
    return {ORDERS: view.feeds[ORDERS]}


@pytest.fixture(scope="module")
def late_orders(spark):
    """A load with a day 9 watermark despite a future-dated row, and another three days later."""
    day_pairs = (9, 10), (99, 10), (7, 13), (9, 13), (12, 13)
    rows = [
        {"updated_at": day(updated), "_ingested_at": day(ingested)}
        for updated, ingested in day_pairs
    ]
    return {ORDERS: feed(spark, ORDERS, *rows)}


def test_sole_failures_exclude_rows_failing_multiple_rules(view, orders):
    failed_rules_df = feeds.rule_scorecard(orders, view.today).where("failed_rows > 0")
    assert collect_sorted(
        failed_rules_df, "total_rows", "failed_rows", "sole_failures"
    ) == [(8, 1, 0), (8, 2, 1)]


def test_reconciliation_accounts_for_every_bronze_row(view):
    reconciliation_df = feeds.reconcile_layers(view).where("source_name = 'orders'")
    assert collect_sorted(reconciliation_df, *reconciliation_df.columns) == [
        ("orders", 8, 2, 2, 3, 1)
    ]


def test_duplicate_key_counts_distinguish_redeliveries_from_conflicts(orders):
    counts_df = feeds.count_duplicate_keys(orders)
    assert collect_sorted(counts_df, *counts_df.columns) == [("orders", 8, 1, 5, 1, 1)]


def test_duplicate_row_is_attributed_to_later_file(view, orders):
    quality_df = feeds.file_quality(orders, view.today)
    actual = collect_sorted(
        quality_df, "_source_file", "total_rows", "invalid_rows", "repeated_rows"
    )
    assert actual == [("later.csv", 2, 0, 1), ("made-up.csv", 6, 2, 0)]


def test_hot_join_keys_report_share_of_total_rows(orders):
    hot_keys_df = feeds.find_hot_join_keys(orders, top=1)
    actual = collect_sorted(hot_keys_df, "join_key", "key_value", "row_share")
    assert actual == [
        ("orders.customer_id", "1", 7 / 8),
        ("orders.product_id", "P1", 6 / 8),
    ]


def test_less_frequent_spelling_is_reported_as_variant(orders):
    variants_df = feeds.find_spelling_variants(orders)
    assert collect_sorted(variants_df, "variant", "variant_rows", "usual_spelling") == [
        ("placed ", 1, "PLACED")
    ]


def test_orphans_are_classified_by_cause(view):
    assert collect_sorted(
        errors.orphan_causes(view), "business_key", "cause", "suggested_key"
    ) == [
        ("O3", "key is misspelled", "P1"),
        ("O4", "parent was rejected", None),
        ("O5", "parent never arrived", None),
        ("T1", "parent is an orphan", None),
    ]


def test_parent_wait_is_measured_from_child_to_parent_ingestion(view):
    waits_df = errors.parent_waits(view).where("parent_source = 'customers'")
    actual = collect_sorted(waits_df, "waited", "row_count")
    assert actual == [("still waiting", 1), ("up to a day", 2), ("up to a week", 3)]


def test_rows_at_or_before_valid_watermark_are_reported_as_late(late_orders):
    late_df = arrivals.find_rows_behind_watermark(late_orders)
    assert collect_sorted(late_df, "version_ts", "watermark_before") == [
        (day(7), day(9)),
        (day(9), day(9)),
    ]


def test_lookback_covers_late_rows_strictly_within_window(late_orders):
    coverage_df = arrivals.lookback_coverage(late_orders, hours=(0, 48, 49))
    actual = collect_sorted(coverage_df, "lookback_hours", "late_rows", "caught_rows")
    assert actual == [(0, 2, 0), (48, 2, 1), (49, 2, 2)]


def test_data_age_increases_on_days_without_a_load(late_orders):
    freshness_df = arrivals.daily_freshness(late_orders)
    expected = (10, 2, 2), (11, 0, 3), (12, 0, 4), (13, 3, 2)
    assert collect_sorted(
        freshness_df, "ingest_date", "rows_ingested", "age_seconds"
    ) == [
        (day(day_num).date(), row_count, age_days * 86_400)
        for day_num, row_count, age_days in expected
    ]
