"""Tests for watermark-based extraction from sources to the landing zone."""

import pytest
from tests.rows import day, feed
from tillwater.model import ORDERS
from tillwater.sources import landing
from tillwater.sources.database import Database


def make_orders_reader(spark, *days):
    orders_df = feed(
        spark, ORDERS, *({"updated_at": day_num and day(day_num)} for day_num in days)
    )
    return lambda entity, predicate: orders_df.where(predicate)


def test_jdbc_partition_bounds_come_from_extraction_window(spark, monkeypatch):
    source_df = make_orders_reader(spark, 1, 3, 8)(ORDERS, "true")
    load_calls = []

    def fake_load(database, name, options=None):
        load_calls.append((name, options))
        return source_df

    monkeypatch.setattr(Database, "load", fake_load)
    # The URL and password are dummy values; no connection is opened.
    database = Database(
        spark, "jdbc:none://shop.invalid", {"password": "made-up"}, connections=4
    )
    extracted_df = database.source(ORDERS, "updated_at > '2025-01-02'")
    assert (dict(extracted_df.dtypes), extracted_df.count()) == (ORDERS.columns, 2)
    bounds = {"lowerBound": "2025-01-03 00:00:00", "upperBound": "2025-01-08 00:00:00"}
    partition_options = {"partitionColumn": "updated_at", "numPartitions": "4"}
    assert load_calls[-1] == ("orders", bounds | partition_options)
    assert "made-up" not in repr(database)
