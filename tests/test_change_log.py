"""Tests for applying inserts, updates and deletes from a change data capture (CDC) log."""

from decimal import Decimal

import pytest

from tests.helpers import collect_sorted
from tests.inbox import FileStreamSource
from tests.rows import day, make_row, make_run
from tillwater.functions.times import OPEN_END
from tillwater.model import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS
from tillwater.streaming.change_log import apply_change_log


def make_change_event(entity, op, position, **values):
    payload = values if op == "DELETE" else make_row(entity, **values)
    return entity, payload | {
        "op": op,
        "log_position": position,
        "committed_at": day(position),
    }


@pytest.fixture
def apply(spark, lake, tmp_path):
    """Return a function that applies changes to a lakehouse seeded with one complete order."""
    sources = {
        e: FileStreamSource(spark, tmp_path / e.name, e.log_columns) for e in ENTITIES
    }

    def apply_changes(*changes):
        for entity, values in changes:
            sources[entity].add([values])
        apply_change_log(
            lake, {e: sources[e].stream() for e, _ in changes}, make_run(20)
        )
        return collect_sorted(
            lake.gold.read(), "order_id", "order_status", "total_paid"
        )

    assert apply_changes(
        *(make_change_event(entity, "INSERT", 1) for entity in ENTITIES)
    ) == [("O1", "PLACED", 20)]
    return apply_changes


def test_changes_are_ordered_by_log_position_and_late_update_cannot_undo_delete(apply):
    backdated_update = make_change_event(
        ORDERS, "UPDATE", 3, order_status="SHIPPED", updated_at=day(-50)
    )
    payment_delete = make_change_event(PAYMENTS, "DELETE", 3, payment_id="T1")
    assert apply(backdated_update, payment_delete) == [("O1", "SHIPPED", 0)]
    late_updates = [
        make_change_event(
            ORDERS, "UPDATE", 2, order_status="CONFIRMED", updated_at=day(9)
        ),
        make_change_event(PAYMENTS, "UPDATE", 2, amount=Decimal(7)),
    ]
    assert apply(*late_updates) == [("O1", "SHIPPED", 0)]


def test_customer_delete_orphans_order_and_valid_reinsert_restores_it(apply, lake):
    invalid_events = make_change_event(CUSTOMERS, "TRUNCATE", 3), make_change_event(
        CUSTOMERS, "INSERT", 4, email="none"
    )
    assert (
        apply(make_change_event(CUSTOMERS, "DELETE", 2, customer_id=1), *invalid_events)
        == []
    )
    reasons = collect_sorted(lake.rejected_changes(CUSTOMERS).read(), "dq_reason")
    assert reasons == ["invalid email", "unknown op"]
    for entity in (ORDERS, PAYMENTS):
        assert lake.silver(entity).read().isEmpty()
        assert collect_sorted(lake.orphans(entity).read(), "order_id") == ["O1"]

    assert apply(make_change_event(CUSTOMERS, "INSERT", 5, city="Birch")) == [
        ("O1", "PLACED", 20)
    ]
    history = collect_sorted(
        lake.silver(CUSTOMERS).read(), "effective_from", "effective_to", "is_current"
    )
    assert history == [(day(1), day(2), False), (day(5), OPEN_END, True)]
    assert collect_sorted(lake.exports.read(), "city") == ["Aston", "Birch"]
