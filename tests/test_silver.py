"""Test Silver merges and error tables across multiple runs."""

from datetime import date
from decimal import Decimal

import pytest

from tests.datasets import generate_edge_case_tables, write_dataset
from tests.helpers import collect_multiset, collect_sorted, create_session
from tests.rows import day, append_to_bronze, feed, make_run
from tillwater.functions.times import OPEN_END
from tillwater.model import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, with_ancestors
from tillwater.operators.parents import build_orphan_errors
from tillwater.plans.backfill import backfill_orders
from tillwater.plans.lake import Lake
from tillwater.plans.silver import (
    check_quality,
    get_scd2_history,
    merge_source,
    read_silver,
    refresh_silver,
    repair_history,
    get_pending_orphans,
)
from tillwater.queries.replay import LAST_RUN, attach_feeds, build_silver_view
from tillwater.runtime import fits_broadcast_threshold


def run_silver_merge(lake, entity, *changes, on=20):
    append_to_bronze(lake, entity, *changes)
    merge_source(lake, entity, make_run(on))
    return read_silver(lake, entity)


def collect_intervals(history_df):
    return collect_sorted(
        history_df, "effective_from", "effective_to", "city", "is_current"
    )


def test_product_is_updated_only_by_strictly_newer_valid_version(lake):
    def merge_price(price, updated_day):
        change = {"price": Decimal(price), "updated_at": day(updated_day)}
        return collect_sorted(run_silver_merge(lake, PRODUCTS, change), "price")

    assert merge_price(10, updated_day=5) == [10]
    assert merge_price(11, updated_day=5) == [10]
    assert merge_price(12, updated_day=4) == [10]
    assert merge_price(-1, updated_day=9) == [10]
    assert merge_price(13, updated_day=6) == [13]


def test_late_parent_resolves_orphan_and_keeps_error_record(lake):
    append_to_bronze(lake, PRODUCTS, {})
    append_to_bronze(lake, ORDERS, {})
    refresh_silver(lake, make_run(20), [ORDERS])
    assert lake.silver(ORDERS).read().isEmpty()

    append_to_bronze(lake, CUSTOMERS, {})
    refresh_silver(lake, make_run(21), [ORDERS])
    assert collect_sorted(lake.silver(ORDERS).read(), "order_id") == ["O1"]
    assert collect_sorted(lake.orphans(ORDERS).read(), "error_reason") == [
        "customer_id does not exist"
    ]


def test_pending_orphan_blocks_older_versions(lake):
    for entity in (CUSTOMERS, PRODUCTS, ORDERS):
        run_silver_merge(lake, entity, {})
    run_silver_merge(lake, ORDERS, {"updated_at": day(9), "product_id": "P2"})
    assert collect_sorted(
        run_silver_merge(lake, ORDERS, {"updated_at": day(8)}), "updated_at"
    ) == [day(2)]
    run_silver_merge(lake, PRODUCTS, {"product_id": "P2"})
    assert collect_sorted(run_silver_merge(lake, ORDERS), "updated_at") == [day(9)]


def test_rerun_writes_nothing(lake):
    for entity in ENTITIES:
        append_to_bronze(lake, entity, {}, {entity.version: None})
    refresh_silver(lake, make_run(20))
    versions = [table.snapshot().version for table in lake.tables().values()]
    refresh_silver(lake, make_run(20))
    assert [table.snapshot().version for table in lake.tables().values()] == versions


def test_quality_check_stages_valid_rows_and_deduplicates_rejects(lake):
    for _ in range(2):
        append_to_bronze(lake, CUSTOMERS, {}, {"email": None}, {"email": None})
        check_quality(lake, CUSTOMERS, make_run(20))
    assert lake.valid_rows(CUSTOMERS).read().count() == 2
    assert collect_sorted(lake.rejects(CUSTOMERS).read(), "dq_reason") == [
        "email is null"
    ]


def test_scd2_change_closes_current_version_and_inserts_new_one(lake):
    run_silver_merge(lake, CUSTOMERS, {})
    updates = {"city": "Between", "updated_at": day(4)}, {
        "city": None,
        "updated_at": day(5),
    }
    assert collect_intervals(run_silver_merge(lake, CUSTOMERS, *updates)) == [
        (day(1), day(5), "Aston", False),
        (day(5), OPEN_END, None, True),
    ]


def test_unchanged_version_adds_no_row_but_blocks_late_versions(lake):
    initial = collect_intervals(run_silver_merge(lake, CUSTOMERS, {}))
    assert (
        collect_intervals(run_silver_merge(lake, CUSTOMERS, {"updated_at": day(9)}))
        == initial
    )
    assert (
        collect_intervals(
            run_silver_merge(lake, CUSTOMERS, {"updated_at": day(5), "city": "Late"})
        )
        == initial
    )


def test_small_merge_into_large_history_accepts_signups_no_longer_future_dated(
    spark, tmp_path
):
    lake = Lake(
        create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}),
        str(tmp_path),
    )
    future_signup = {"customer_id": 3, "signup_date": date(2025, 1, 25)}
    assert (
        run_silver_merge(lake, CUSTOMERS, {}, {"customer_id": 2}, future_signup).count()
        == 2
    )
    assert not fits_broadcast_threshold(lake.silver(CUSTOMERS).read())
    history_df = run_silver_merge(
        lake, CUSTOMERS, {"city": "Birch", "updated_at": day(5)}, on=25
    )
    assert collect_sorted(history_df, "customer_id", "city", "is_current") == [
        (1, "Aston", False),
        (1, "Birch", True),
        (2, "Aston", True),
        (3, "Aston", True),
    ]


def test_repair_inserts_late_version_in_chronological_order(lake):
    run_silver_merge(lake, CUSTOMERS, {}, {"city": "Cedar", "updated_at": day(9)})
    append_to_bronze(lake, CUSTOMERS, {"city": "Birch", "updated_at": day(5)})
    repaired_df = repair_history(lake, CUSTOMERS, make_run(21))
    assert collect_sorted(repaired_df, "city", "effective_to", "row_change") == [
        ("Aston", day(5), "updated"),
        ("Birch", day(9), "inserted"),
        ("Cedar", OPEN_END, "kept"),
    ]
    assert (
        collect_sorted(repair_history(lake, CUSTOMERS, make_run(21)), "row_change")
        == ["kept"] * 3
    )


def test_repair_restores_versions_skipped_by_incremental_merges(lake):
    run_silver_merge(lake, CUSTOMERS, {}, {})
    run_silver_merge(
        lake, CUSTOMERS, *({"city": f"City {n}", "updated_at": day(n)} for n in (5, 9))
    )
    assert (
        run_silver_merge(
            lake, CUSTOMERS, {"city": "Late", "updated_at": day(3)}, {}
        ).count()
        == 3
    )
    expected_df = get_scd2_history(CUSTOMERS).build(lake.bronze(CUSTOMERS).read())
    assert collect_intervals(
        repair_history(lake, CUSTOMERS, make_run(21))
    ) == collect_intervals(expected_df)


def test_bronze_overwrite_propagates_to_silver_and_child_tables(spark, lake):
    for entity in (CUSTOMERS, PRODUCTS, ORDERS):
        run_silver_merge(lake, entity, {})
    corrected_rows = ({"customer_id": 2, "updated_at": day(n)} for n in (1, 2, 3))
    lake.bronze(CUSTOMERS).replace(feed(spark, CUSTOMERS, *corrected_rows))
    refresh_silver(lake, make_run(21), [ORDERS])
    assert collect_sorted(read_silver(lake, CUSTOMERS), "customer_id") == [2, 2, 2]
    assert (read_silver(lake, ORDERS).count(), lake.orphans(ORDERS).read().count()) == (
        0,
        1,
    )


def test_audit_detects_each_type_of_scd2_violation(spark):
    history = get_scd2_history(CUSTOMERS)
    versions = (
        {"customer_id": key, "updated_at": day(n)}
        for key in range(4)
        for n in (1, 2, 3)
    )
    valid_df = history.build(feed(spark, CUSTOMERS, *versions))
    incomplete_df = valid_df.where(
        "(customer_id, day(effective_from)) NOT IN ((1L, 2), (2L, 3))"
    )
    invalid_df = incomplete_df.unionByName(
        valid_df.where("customer_id = 3 AND is_current")
    )
    assert tuple(history.audit(valid_df).first()) == (4, 12, 0, 0, 0, 0)
    assert tuple(history.audit(invalid_df).first()) == (4, 11, 1, 1, 1, 1)


def test_resumed_backfill_matches_monthly_runs(spark, lake, tmp_path, monkeypatch):
    data_dir = write_dataset(tmp_path / "data", **generate_edge_case_tables(seed=5))
    backfill_orders(lake, build_silver_view(spark, data_dir), through=date(2025, 9, 1))
    backfill_orders(lake, build_silver_view(spark, data_dir))
    with monkeypatch.context() as patch:
        patch.delattr("tillwater.plans.backfill._latest_versions_by_month")
        metrics_df = backfill_orders(lake, build_silver_view(spark, data_dir))

    monthly_lake = Lake(spark, str(tmp_path / "monthly"))
    row_counts = []
    for month in (9, 10, 11):
        attach_feeds(
            monthly_lake,
            data_dir,
            with_ancestors(ORDERS),
            f"month(_ingested_at) = {month}",
        )
        refresh_silver(monthly_lake, LAST_RUN, [ORDERS])
        row_counts.append(monthly_lake.silver(ORDERS).read().count())
    assert collect_multiset(lake.silver(ORDERS).read()) == collect_multiset(
        monthly_lake.silver(ORDERS).read()
    )
    assert collect_multiset(lake.orphans(ORDERS).read()) == collect_multiset(
        monthly_lake.orphans(ORDERS).read()
    )
    assert collect_sorted(metrics_df, "table_rows") == row_counts
    assert lake.silver(ORDERS).snapshot().version == 3
    with pytest.raises(ValueError, match="no backfill wrote"):
        backfill_orders(monthly_lake, build_silver_view(spark, data_dir))


def test_foreign_keys_are_validated_against_external_parents(spark, lake):
    def merge_with_customers(*customers):
        parents = {
            CUSTOMERS: feed(spark, CUSTOMERS, *customers),
            PRODUCTS: feed(spark, PRODUCTS, {}),
        }
        refresh_silver(lake, make_run(20), [ORDERS], external=parents)
        return collect_sorted(lake.silver(ORDERS).read(), "order_id")

    append_to_bronze(lake, ORDERS, {}, {"order_id": "O2", "customer_id": 2})
    assert merge_with_customers({}) == ["O1"]
    assert merge_with_customers({}, {"customer_id": 2}) == ["O1", "O2"]
    assert lake.silver(CUSTOMERS).snapshot().version == 0


def test_small_batch_rewrites_only_affected_orphans(spark, tmp_path):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"})
    lake = Lake(session, str(tmp_path))
    orphans_df = feed(session, ORDERS, {"customer_id": 404}).selectExpr(
        "*", "explode(sequence(1, 2000))"
    )
    lake.bronze(ORDERS).append(
        orphans_df.selectExpr("md5(string(col)) order_id", "* EXCEPT (order_id)")
    )
    append_to_bronze(lake, CUSTOMERS, {})
    append_to_bronze(lake, PRODUCTS, {})
    missing_both_parents = {"order_id": "half", "customer_id": 2, "product_id": "P404"}
    append_to_bronze(
        lake,
        ORDERS,
        {"customer_id": 2},
        {"order_id": "O2", "customer_id": 404},
        missing_both_parents,
    )
    refresh_silver(lake, make_run(20), [ORDERS])

    append_to_bronze(lake, CUSTOMERS, {"customer_id": 2})
    new_orphan = {"order_id": "fresh", "customer_id": 404}
    append_to_bronze(lake, ORDERS, {"order_id": "O2", "updated_at": day(9)}, new_orphan)
    refresh_silver(lake, make_run(21), [ORDERS])

    snapshot = lake.silver(ORDERS).snapshot()
    assert collect_sorted(snapshot.read(), "order_id") == ["O1", "O2"]
    assert collect_multiset(
        build_orphan_errors(get_pending_orphans(snapshot)), "error_reason"
    ) == {
        ("customer_id does not exist",): 2001,
        ("product_id does not exist",): 1,
    }
    assert lake.orphans(ORDERS).read().count() == 2005
    rewritten_df = snapshot.table.read_folders(snapshot.marks["orphans"][-1:], {})
    assert set(collect_sorted(rewritten_df, "order_id")) == {
        "O1",
        "O2",
        "fresh",
        "half",
    }
