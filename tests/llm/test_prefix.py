"""Test that prefix scans match window functions and split skewed groups across tasks."""

from tests.helpers import collect_multiset, get_max_task_share
from tillwater.llm.prefix import with_prefix_maxima, with_prefix_sums

PRECEDING_ROWS_WINDOW = "ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def make_skewed_df(spark):
    return spark.range(3000).selectExpr(
        "if(id % 10 < 8, NULL, id % 7) AS key",
        "id * 37 % 3000 time",
        "nullif(id % 900, 5) value",
    )


def test_grouped_prefix_sums_match_window_and_avoid_skew(cluster):
    df = make_skewed_df(cluster)
    actual_df = with_prefix_sums(df, ["key"], ["time"], before="value")
    expected_df = df.selectExpr(
        "*", f"coalesce(sum(value) OVER (PARTITION BY key {PRECEDING_ROWS_WINDOW}), 0)"
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)
    assert get_max_task_share(actual_df) < 0.5


def test_prefix_maxima_propagate_across_all_null_partitions(cluster):
    df = make_skewed_df(cluster).selectExpr(
        "time", "if(time % 1400 = 9, time, NULL) AS value"
    )
    expected_df = df.selectExpr("*", f"max(value) OVER ({PRECEDING_ROWS_WINDOW})")
    assert collect_multiset(
        with_prefix_maxima(df, [], ["time"], peak="value")
    ) == collect_multiset(expected_df)
