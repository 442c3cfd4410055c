"""Test data builders for feed rows. All names, addresses and IDs are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tillwater.model import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    RunContext,
)
from tillwater.plans.view import SilverView
from tillwater.runtime import small_frame


def day(day_of_year, **offset):
    """Return midnight on the given day of 2025 (1-based), plus an optional timedelta offset."""
    return datetime(2024, 12, 31) + timedelta(days=day_of_year, **offset)


def make_run(day_of_year):
    return RunContext.at(day(day_of_year))


_START_DATE = date(2024, 1, 1)
_AUDIT_DEFAULTS = {"_ingested_at": day(10), "_source_file": "made-up.csv"}
_VALID_ROWS = {
    CUSTOMERS: (
        1,
        "Ana",
        "ana@example.org",
        "+0 1",
        "Aston",
        "Ash",
        "Arland",
        _START_DATE,
        day(1),
    ),
    PRODUCTS: ("P1", "Pan", "Kitchen", Decimal("10.00"), "XTS", _START_DATE, day(1)),
    ORDERS: ("O1", 1, "P1", 2, day(2), day(2), "PLACED"),
    PAYMENTS: ("T1", "O1", Decimal("20.00"), "CARD", day(3), "SUCCESS"),
    SHIPMENTS: ("S1", "O1", day(4), "PICKED_UP", "Swift"),
}


def make_row(entity, **overrides):
    """Build a feed row from valid defaults and overrides. The defaults all relate to one order."""
    assert overrides.keys() <= entity.bronze_columns.keys()
    return (
        dict(zip(entity.columns, _VALID_ROWS[entity], strict=True))
        | _AUDIT_DEFAULTS
        | overrides
    )


def make_df(spark, columns, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return small_frame(
        spark, [tuple(r.get(name) for name in columns) for r in rows], columns
    )


def feed(spark, entity, *row_overrides):
    """Create a feed DataFrame with one row per dict of overrides."""
    return make_df(
        spark,
        entity.bronze_columns,
        [make_row(entity, **overrides) for overrides in row_overrides],
    )


def make_silver_view(spark, **overrides_by_source):
    """Build a SilverView from row overrides (see ``feed``). Omitted sources get one valid row."""
    feeds = {
        entity: feed(spark, entity, *overrides_by_source.get(entity.name, [{}]))
        for entity in ENTITIES
    }
    return SilverView(feeds, day(20).date())


def append_to_bronze(lake, entity, *row_overrides):
    """Append one row per dict of overrides to the entity's Bronze table."""
    lake.bronze(entity).append(feed(lake.spark, entity, *row_overrides))
