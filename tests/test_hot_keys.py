"""Tests that skew-safe operators match their plain equivalents without overloading any task."""

from bisect import bisect_right
from random import Random

import pytest

from tests.helpers import (
    LARGE_DATA_CONF,
    collect_multiset,
    get_max_task_share,
    get_query_plan,
    create_session,
)
from tillwater.operators.components import connected_components
from tillwater.operators.joins import join_by_key, skew_safe_join, prefilter_by_keys
from tillwater.operators.ordered import as_of_join, group_and_sort
from tillwater.operators.skew import get_slice_count, estimate_slices_per_key
from tillwater.runtime import small_frame

# A third of the rows share one key, so one task would exceed this share unless the key is split.
MAX_TASK_SHARE = 0.2


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that mimics a large job: no broadcast joins or partition coalescing."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return create_session(spark, LARGE_DATA_CONF | shuffle_conf)


def make_skewed_df(spark, *columns, hot="0"):
    df = spark.range(0, 6000, numPartitions=16)
    return df.selectExpr(f"if(id % 3 = 0, {hot}, id % 500) AS key", *columns)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cluster, how):
    df = make_skewed_df(cluster, "id % 7 AS copy").replace(5, None, "key")
    lookup_df = cluster.range(0, 400).selectExpr("id AS key", "-id AS found")
    assert collect_multiset(
        skew_safe_join(df, lookup_df, "key", how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_salted_join_distributes_duplicate_hot_key_rows(cluster, hot):
    df = make_skewed_df(cluster, hot=hot)
    lookup_df = cluster.range(0, 500).selectExpr("id AS key", "id")
    assert get_max_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert get_max_task_share(skew_safe_join(df, lookup_df, "key")) < MAX_TASK_SHARE


def test_slice_count_is_proportional_to_key_frequency(cluster):
    df = cluster.range(60_000).selectExpr(
        "if(id < 20000, 0, if(id < 22000, 1, id)) AS key"
    )
    estimates_df = df.selectExpr(
        "key", f"{estimate_slices_per_key(df, 'key')} AS slices"
    ).distinct()
    slice_counts = dict(estimates_df.where("slices > 1").collect())
    assert slice_counts.keys() == {0, 1}
    assert 4 * slice_counts[1] <= slice_counts[0] <= get_slice_count(df)


def test_table_is_broadcast_only_below_threshold(spark):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"})
    small_df, large_df = (session.range(0, size).toDF("key") for size in (100, 200))
    assert "Broadcast" in get_query_plan(
        skew_safe_join(make_skewed_df(session), small_df, "key")
    )
    assert "Broadcast" not in get_query_plan(
        skew_safe_join(make_skewed_df(session), large_df, "key")
    )
    assert prefilter_by_keys(large_df, small_df, ["key"]).count() == 100
    assert prefilter_by_keys(large_df, large_df, ["key"]) is large_df


def test_full_join_keeps_keys_from_both_sides(cluster):
    left_df = cluster.range(0, 3).selectExpr("id AS key", "'left' AS l")
    right_df = cluster.range(2, 5).selectExpr("id AS key", "'right' AS r")
    assert collect_multiset(
        join_by_key(left_df, right_df, ["key"], "full")
    ) == collect_multiset(left_df.join(right_df, "key", "full"))


def test_mismatched_join_key_types_raise_type_error(cluster):
    with pytest.raises(TypeError, match="same type"):
        skew_safe_join(
            make_skewed_df(cluster),
            cluster.range(5).selectExpr("int(id) AS key"),
            "key",
        )


def test_sliced_windows_match_native_window_functions(cluster):
    df = make_skewed_df(
        cluster, "id * 37 % 6000 AS time", "if(id % 1500 < 2, id, NULL) AS rare"
    )
    sliced_df = (
        group_and_sort(df, ["key"], ["time"])
        .previous("rare", "before")
        .following("time", "after")
        .greatest_before("rare", "peak")
        .position("place")
        .rows()
    )
    window = "PARTITION BY key ORDER BY time"
    expected_df = df.selectExpr(
        "*",
        f"lag(rare) IGNORE NULLS OVER ({window})",
        f"lead(time) OVER ({window})",
        f"max(rare) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"row_number() OVER ({window})",
    )
    assert collect_multiset(sliced_df) == collect_multiset(expected_df)
    assert get_max_task_share(sliced_df) < MAX_TASK_SHARE


def test_sliced_windows_handle_slices_emptied_by_filter(cluster):
    df = make_skewed_df(cluster, "id AS time")
    predicate = "time NOT BETWEEN 500 AND 5000"
    sorted_groups = (
        group_and_sort(df, ["key"], ["time"])
        .where(predicate)
        .following("time", "after")
        .position("n")
    )
    window = "OVER (PARTITION BY key ORDER BY time)"
    expected_df = df.where(predicate).selectExpr(
        "*", f"lead(time) {window}", f"row_number() {window}"
    )
    assert collect_multiset(sorted_groups.rows()) == collect_multiset(expected_df)


def test_sliced_windows_distribute_duplicate_rows(cluster):
    df = make_skewed_df(cluster, "if(id % 3 = 0, 7, id) AS time")
    sliced_df = (
        group_and_sort(df, ["key"], ["time"])
        .following("time", "after")
        .position("n")
        .rows()
    )
    window = "OVER (PARTITION BY key ORDER BY time)"
    expected_df = df.selectExpr("*", f"lead(time) {window}", f"row_number() {window}")
    assert collect_multiset(sliced_df) == collect_multiset(expected_df)
    assert get_max_task_share(sliced_df) < MAX_TASK_SHARE


@pytest.mark.parametrize(
    "hot_times", [[30], range(0, 6000, 9)], ids=["one_version", "many"]
)
def test_as_of_join_matches_version_in_effect_at_row_time(cluster, hot_times):
    times_by_key = {key: [2000, 4000] for key in range(1, 400)} | {0: list(hot_times)}
    version_rows = [
        (key, time)
        for key, version_times in times_by_key.items()
        for time in version_times
    ]
    versions_df = small_frame(
        cluster, version_rows, {"key": "bigint", "since": "bigint"}
    )
    joined_df = as_of_join(
        make_skewed_df(cluster, "id AS time"),
        versions_df,
        "key",
        "time",
        "since",
        "version",
    )
    rows = joined_df.select("key", "time", "version.since").collect()
    assert len(rows) == 6000
    for key, time, valid_from in rows:
        version_times = times_by_key.get(key, [])
        assert valid_from == [None, *version_times][bisect_right(version_times, time)]
    assert get_max_task_share(joined_df) < MAX_TASK_SHARE


def test_connected_components_match_set_union_reference(either_spark):
    rng = Random(3)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, node) for node in range(1001, 1200)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)

    actual = {}
    edges_df = small_frame(either_spark, edges, {"a": "bigint", "b": "bigint"})
    for node, component in connected_components(edges_df).collect():
        actual.setdefault(component, []).append(node)
    expected = {nodes for nodes in component_by_node.values() if len(nodes) > 1}
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
