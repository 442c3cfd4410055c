"""Test deduplication and merge conditions against plain Python reference results."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_multiset, collect_sorted
from tillwater.operators.versions import (
    get_rows_to_insert,
    former,
    latest_per_key,
    get_rows_to_upsert,
)
from tillwater.runtime import small_frame

COLUMNS = {"id": "string", "time": "int", "text": "string"}

ROWS = st.tuples(
    st.sampled_from(["a", "A", "a ", None]),
    st.none() | st.integers(0, 2),
    st.sampled_from([None, "", "z", "￮", "😀"]),
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(ROWS, max_size=30))
def test_latest_per_key_keeps_max_row_with_nulls_first_and_code_point_order(
    spark, rows
):
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[1:]]
    )
    expected = {row[0]: row for row in sorted_rows}
    latest_df = latest_per_key(
        small_frame(spark, rows, COLUMNS).repartition(3), ["id"], ["time"]
    )
    assert collect_multiset(latest_df) == dict.fromkeys(expected.values(), 1)


def test_upserts_only_new_keys_and_newer_rows(either_spark):
    target = [(key, 5, "stored") for key in ("equal", "newer", "older", "untouched")]
    source = [
        ("equal", 5, "x"),
        ("newer", 6, "x"),
        ("newer", 7, "y"),
        ("older", 4, "x"),
    ]
    target = small_frame(either_spark, target, COLUMNS)
    source = small_frame(either_spark, [*source, ("new", 0, "x")], COLUMNS)

    newer_df = get_rows_to_upsert(source, target, "id", ["time"])
    assert collect_sorted(newer_df, "id", "text", former("text")) == [
        ("new", "x", None),
        ("newer", "y", "stored"),
    ]
    newer_or_equal_df = get_rows_to_upsert(
        source, target, "id", ["time"], or_equal=True
    )
    assert collect_sorted(newer_or_equal_df, "id") == ["equal", "new", "newer"]


def test_new_key_is_inserted_once(either_spark):
    target = small_frame(either_spark, [("old", 1, "x")], COLUMNS)
    source = small_frame(
        either_spark, [("old", 2, "y"), *[("new", 1, "x")] * 2], COLUMNS
    )
    assert collect_multiset(get_rows_to_insert(source, target, ["id"])) == {
        ("new", 1, "x"): 1
    }
