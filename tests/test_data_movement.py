"""Tests for shuffle, sort and write volume when no input is small enough to broadcast."""

import gzip
from random import Random

from pyarrow import parquet
from pyspark.sql import functions as F

from tests.helpers import collect_multiset, collect_sorted, get_stage_metrics
from tests.rows import day, append_to_bronze, feed, make_df, make_run, make_silver_view
from tests.test_plans import generate_valid_rows, get_plan_operators
from tillwater.model import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SALES_COLUMNS,
    SHIPMENTS,
)
from tillwater.operators.versions import latest_in_place, latest_per_key
from tillwater.plans.bronze import ingest_new_files
from tillwater.plans.lake import Lake
from tillwater.plans.sales import build_sales_fact
from tillwater.plans.silver import (
    merge_silver,
    merge_source,
    quarantine_orphans,
    get_pending_orphans,
)
from tillwater.reports.errors import orphan_resolution


def count_shuffle_records(spark, job):
    return sum(stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, job))


def make_silver_lakehouse(
    spark, folder, num_rows, entities=(ORDERS,), **customer_overrides
):
    """Build a lakehouse with one customer, one product and ``num_rows`` rows per given entity."""
    lake = Lake(spark, str(folder))
    append_to_bronze(lake, CUSTOMERS, customer_overrides)
    append_to_bronze(lake, PRODUCTS, {})
    for entity in entities:
        lake.bronze(entity).append(generate_valid_rows(spark, entity, num_rows))
    merge_silver(lake, make_run(20), entities)
    return lake


def test_latest_in_place_shuffles_only_rows_with_duplicate_keys(large_spark):
    updated_df = generate_valid_rows(
        large_spark, PAYMENTS, 20, payment_ts=day(9)
    ).withColumn("order_id", F.lit("O2"))
    null_key_df = feed(
        large_spark, PAYMENTS, {"payment_id": None}, {"payment_id": None}
    )
    payments_df = (
        generate_valid_rows(large_spark, PAYMENTS, 4000)
        .union(updated_df)
        .union(updated_df)
        .union(null_key_df)
    )
    in_place_df = latest_in_place(payments_df, [PAYMENTS.key], PAYMENTS.recency)
    baseline_df = latest_per_key(payments_df, [PAYMENTS.key], PAYMENTS.recency)
    in_place_bytes, baseline_bytes = (
        count_shuffle_bytes(large_spark, df.collect)
        for df in (in_place_df, baseline_df)
    )
    assert in_place_bytes < baseline_bytes / 3
    assert collect_multiset(in_place_df) == collect_multiset(baseline_df)


def count_shuffle_bytes(spark, job):
    return sum(stage.shuffleWriteBytes() for stage in get_stage_metrics(spark, job))


def make_sales_df(spark, num_rows, **values):
    df = make_df(spark, SALES_COLUMNS, [values])
    df = df.withColumn("order_id", F.explode(F.sequence(F.lit(1), F.lit(num_rows))))
    return df.withColumn("order_id", F.col("order_id").cast("string"))


def test_staging_preserves_input_bucketing_without_forcing_it(large_spark, tmp_path):
    for name, keys, expected_shuffles in (
        ("bucketed", ["order_id"], 0),
        ("scattered", [], 1),
    ):
        staging = Lake(large_spark, str(tmp_path / name)).staging
        staging.append(make_sales_df(large_spark, 2000).repartition(8, *keys))
        counts_df = staging.read().groupBy("order_id").count()
        assert get_plan_operators(counts_df).count("Exchange") == expected_shuffles
        assert collect_multiset(counts_df, "count") == {(1,): 2000}
        assert len(list(tmp_path.glob(f"{name}/**/part-*"))) == 8


def test_orphan_resolution_plan_has_no_sort(large_spark, tmp_path):
    lake = Lake(large_spark, str(tmp_path))
    append_to_bronze(lake, PAYMENTS, {}, {"payment_id": "T2", "order_id": "O2"})
    for order_id in ("O1", "O2"):
        orders_df = feed(large_spark, ORDERS, {"order_id": order_id})
        merge_source(lake, PAYMENTS, make_run(20), {ORDERS: orders_df})
        quarantine_orphans(lake, PAYMENTS)
        orphan = {"order_id": "O3", "payment_ts": day(9)}
        append_to_bronze(lake, PAYMENTS, orphan, orphan | {"payment_id": "T3"})
    resolution_df = orphan_resolution(lake)
    assert "Sort" not in get_plan_operators(resolution_df)
    expected = [("T1", True, True), ("T2", True, False), ("T3", False, True)]
    assert (
        collect_sorted(resolution_df, "business_key", "in_silver", "still_orphan")
        == expected
    )


def test_merge_shuffles_batch_once_even_when_resolving_orphans(large_spark, tmp_path):
    lake = make_silver_lakehouse(large_spark, tmp_path, 1)
    append_to_bronze(
        lake, ORDERS, {"customer_id": 2}, {"order_id": "O2", "customer_id": 3}
    )
    merge_source(lake, ORDERS, make_run(20))
    append_to_bronze(lake, CUSTOMERS, {"customer_id": 2})
    merge_source(lake, CUSTOMERS, make_run(21))
    lake.bronze(ORDERS).append(generate_valid_rows(large_spark, ORDERS, 20_000))
    # Full rows are shuffled once; their keys are shuffled again for the orphan detection filter.
    assert (
        count_shuffle_records(
            large_spark, lambda: merge_source(lake, ORDERS, make_run(21))
        )
        < 50_000
    )
    assert lake.silver(ORDERS).read().count() == 20_001
    assert collect_sorted(
        get_pending_orphans(lake.silver(ORDERS).snapshot()), "order_id"
    ) == ["O2"]


def get_compression_codecs(folder):
    footers = (parquet.read_metadata(file) for file in folder.glob("**/part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_bronze_ingestion_avoids_sort_and_reads_exclude_header_rows(spark, lake):
    landing = lake.landing(ORDERS, "incremental")
    bronze = lake.bronze(ORDERS)
    orders_df = generate_valid_rows(spark, ORDERS, 2000).select(*ORDERS.columns)
    landing.write(orders_df.repartition(3), "orders.csv")
    stages = get_stage_metrics(
        spark, lambda: ingest_new_files(lake, ORDERS, make_run(20))
    )
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords() >= 2000
    ] == [0]
    snapshot = bronze.snapshot()
    for stored_df in (snapshot.read(), snapshot.writes_since(0)):
        assert collect_multiset(stored_df, *ORDERS.columns) == collect_multiset(
            orders_df
        )

    landing.write(orders_df.limit(0), "only_a_header.csv")
    ingest_new_files(lake, ORDERS, make_run(21))
    assert bronze.snapshot().data_version == snapshot.data_version


def test_full_build_from_feeds_shuffles_full_order_rows_once(large_spark):
    # Use a large random status so that it resists compression and dominates the row size.
    status = Random(0).randbytes(40_000).hex()
    view = make_silver_view(large_spark)
    initial_df = generate_valid_rows(large_spark, ORDERS, 200)
    updated_df = generate_valid_rows(
        large_spark, ORDERS, 200, order_status=status, updated_at=day(3)
    )
    view.feeds[ORDERS] = initial_df.union(updated_df)
    fact_df = build_sales_fact(view.bulk_shop(), day(20))
    stages = get_stage_metrics(large_spark, fact_df.collect)
    assert sum(stage.shuffleWriteBytes() > 150 * len(status) for stage in stages) == 1
    assert collect_multiset(fact_df, "order_status") == {(status,): 200}


def test_merge_sorts_large_file_in_small_splits(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwater.runtime.SPLIT_BYTES", 1 << 16, raising=False)
    orders_df = generate_valid_rows(spark, ORDERS, 10_000).union(
        generate_valid_rows(spark, ORDERS, 10_000, updated_at=day(3))
    )
    orders_df.coalesce(1).write.option("parquet.block.size", 1 << 16).parquet(
        str(tmp_path / "orders")
    )
    append_to_bronze(lake, CUSTOMERS, {})
    append_to_bronze(lake, PRODUCTS, {})
    lake.bronze(ORDERS).attach(str(tmp_path / "orders"))
    stages = get_stage_metrics(
        spark, lambda: merge_silver(lake, make_run(20), [ORDERS])
    )
    assert max(stages, key=lambda stage: stage.shuffleWriteRecords()).numTasks() > 4
    assert collect_multiset(lake.silver(ORDERS).read(), "updated_at") == {
        (day(3),): 10_000
    }
