"""Tests for quality rules, record hashes and referential integrity. All emails are synthetic."""

from datetime import date
from decimal import Decimal
from hashlib import sha256
from random import Random

import pytest

from tests.datasets import generate_edge_case_feed
from tests.helpers import collect_multiset, collect_sorted
from tests.rows import day, feed, make_df
from tillwater.model import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS, PRODUCTS
from tillwater.operators.parents import build_orphan_errors
from tillwater.operators.quality import get_rejected_rows, valid_rows, with_dq_result
from tillwater.plans.silver import flag_orphans

TODAY = date(2026, 1, 1)


def collect_dq_reasons(spark, entity, *overrides):
    checked_df = with_dq_result(feed(spark, entity, *overrides), entity.rules, TODAY)
    return [row.dq_reason for row in checked_df.collect()]


def test_email_requires_one_at_sign_a_dotted_domain_and_no_whitespace(spark):
    valid = ["a@b.example", "é@b..c", "a@.b.c"]
    invalid = [
        "",
        "bad",
        "x y@b.c",
        "a@b",
        "a@.b",
        "a@b.",
        "@b.c",
        "a@b@c.d",
        "a@b.c\n",
    ]
    reasons = collect_dq_reasons(
        spark, CUSTOMERS, *({"email": email} for email in [*valid, *invalid, None])
    )
    assert reasons == [""] * len(valid) + ["invalid email"] * len(invalid) + [
        "email is null"
    ]


def test_dq_reasons_are_listed_in_rule_order(spark):
    invalid_row = {
        "country": None,
        "customer_name": None,
        "signup_date": date(2026, 1, 2),
    }
    assert collect_dq_reasons(
        spark, CUSTOMERS, invalid_row, {"signup_date": TODAY, "customer_name": " "}
    ) == [
        "customer_name is null; country is null; signup_date is future",
        "",
    ]


def test_zero_price_is_valid_but_zero_quantity_is_rejected(spark):
    prices = ({"price": price} for price in (Decimal(0), Decimal("-0.01"), None))
    assert collect_dq_reasons(spark, PRODUCTS, *prices) == [
        "",
        "price is negative",
        "price is null",
    ]
    assert collect_dq_reasons(spark, ORDERS, {"quantity": 0}) == [
        "quantity is not positive"
    ]


@pytest.mark.parametrize("entity", ENTITIES, ids=repr)
def test_every_row_is_either_valid_or_rejected(spark, entity):
    df = make_df(
        spark, entity.bronze_columns, generate_edge_case_feed(entity, Random(1))
    )
    rejected = collect_multiset(get_rejected_rows(df, entity.rules, TODAY), *df.columns)
    assert rejected
    assert rejected + collect_multiset(
        valid_rows(df, entity.rules, TODAY)
    ) == collect_multiset(df)


def test_record_id_is_sha256_of_serialized_row(either_spark):
    invalid_row = {
        "order_id": None,
        "amount": Decimal(5),
        "payment_ts": day(3, milliseconds=250),
    }
    rejected_row = get_rejected_rows(
        feed(either_spark, PAYMENTS, invalid_row), PAYMENTS.rules, TODAY
    ).first()
    serialized = (
        "T1||<NULL>||5.00||CARD||2025-01-03 00:00:00.25||SUCCESS||2025-01-10 00:00:00||"
    )
    assert (
        rejected_row.dq_record_id
        == sha256(f"{serialized}made-up.csv".encode()).hexdigest()
    )


def test_orphan_gets_one_error_per_missing_parent(either_spark):
    orders_df = feed(
        either_spark,
        ORDERS,
        {"order_id": "whole"},
        {"order_id": "misspelled", "product_id": "p1"},
        {"order_id": "neither", "customer_id": 9, "product_id": "P9"},
    )
    parent_dfs = {
        entity: feed(either_spark, entity, {}) for entity in (CUSTOMERS, PRODUCTS)
    }
    errors_df = build_orphan_errors(flag_orphans(orders_df, ORDERS, parent_dfs))
    assert collect_sorted(errors_df, "order_id", "error_reason") == [
        ("misspelled", "product_id does not exist"),
        ("neither", "customer_id does not exist"),
        ("neither", "product_id does not exist"),
    ]
