"""Test that streaming output matches batch output regardless of batching, order or restarts."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from random import Random

import pytest

from tests.datasets import generate_edge_case_tables, write_dataset
from tests.helpers import assert_matches_sql, collect_multiset, collect_sorted
from tests.inbox import FileStreamSource
from tests.rows import day, append_to_bronze, make_row, make_run
from tillwater.model import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, SHIPMENTS
from tillwater.plans.silver import merge_silver, read_silver
from tillwater.queries import gold_sql, silver_sql, streams_sql
from tillwater.queries.replay import LAST_RUN, build_lake_with_silver
from tillwater.sources import streams
from tillwater.streaming.monitor import monitor_quality
from tillwater.streaming.order_state import (
    maintain_payment_totals,
    maintain_sales,
    maintain_tracking_state,
)
from tillwater.streaming.silver import (
    maintain_latest_valid_records,
    maintain_scd2_history,
)


def accepted_orders(lake, orders):
    maintain_latest_valid_records(lake, ORDERS, orders, LAST_RUN)
    return read_silver(lake, ORDERS)


def customer_history(lake, customers):
    maintain_scd2_history(lake, CUSTOMERS, customers, LAST_RUN)
    return read_silver(lake, CUSTOMERS)


def payment_totals(lake, payments):
    return maintain_payment_totals(lake, payments, LAST_RUN).read()


def tracking_state(lake, events):
    return maintain_tracking_state(lake, events, LAST_RUN).read()


def daily_quality(lake, orders):
    return monitor_quality(lake, ORDERS, orders, LAST_RUN).read()


def sales(lake, payments, events):
    maintain_sales(lake, {PAYMENTS: payments, SHIPMENTS: events}, LAST_RUN)
    return lake.gold.read()


# Maps each job to (streaming sources, static Silver sources, SQL for the expected result).
JOBS = {
    accepted_orders: (
        [ORDERS],
        [CUSTOMERS, PRODUCTS],
        streams_sql.LATEST_ACCEPTED_ORDERS,
    ),
    customer_history: ([CUSTOMERS], [], silver_sql.CUSTOMER_HISTORY),
    payment_totals: ([PAYMENTS], [], gold_sql.PAYMENT_TOTALS),
    tracking_state: ([SHIPMENTS], [], gold_sql.TRACKING_STATE),
    daily_quality: ([ORDERS], [], streams_sql.DAILY_ORDER_QUALITY),
    sales: ([PAYMENTS, SHIPMENTS], [ORDERS], gold_sql.SALES_FACT),
}


@pytest.fixture(scope="module")
def replays(large_spark, stops, tmp_path_factory):
    """Run all jobs concurrently on shuffled feeds in three batches, interrupting the second."""
    tables = generate_edge_case_tables(seed=1)
    data_dir = write_dataset(tmp_path_factory.mktemp("odd"), **tables)

    def replay(job):
        streamed, static, expected_sql = JOBS[job]
        lake = build_lake_with_silver(large_spark, data_dir, *static)
        sources = [
            FileStreamSource(large_spark, job_dirs[job] / e.name, e.bronze_columns)
            for e in streamed
        ]
        feeds = [
            Random(0).sample(tables[e.feed], len(tables[e.feed])) for e in streamed
        ]

        def run():
            return job(lake, *(source.stream() for source in sources))

        for batch_index, run_batch in enumerate(
            [run, lambda: stops.run(lake, run), run]
        ):
            for source, rows in zip(sources, feeds, strict=True):
                source.add(rows[batch_index::3])
            run_batch()
        assert_matches_sql(run(), expected_sql, data_dir)
        return lake, data_dir

    job_dirs = {job: tmp_path_factory.mktemp(job.__name__) for job in JOBS}
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {job: pool.submit(replay, job) for job in JOBS}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_batching_and_restarts_do_not_change_final_table(replays, job):
    replays[job].result()


def test_restarts_do_not_duplicate_error_records(replays):
    lake, data_dir = replays[customer_history].result()
    assert_matches_sql(
        lake.rejects(CUSTOMERS).read(), silver_sql.REJECTED_CUSTOMERS, data_dir
    )
    for job, entity in (
        (accepted_orders, ORDERS),
        (sales, PAYMENTS),
        (sales, SHIPMENTS),
    ):
        lake, _ = replays[job].result()
        for error_table in (lake.rejects(entity), lake.orphans(entity)):
            assert set(
                collect_multiset(error_table.read(), *error_table.key).values()
            ) == {1}


def test_reassigned_payment_removes_original_order_total(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    source = FileStreamSource(spark, tmp_path / "inbox", PAYMENTS.bronze_columns)
    source.add([make_row(PAYMENTS)])
    assert collect_sorted(
        payment_totals(lake, source.stream()), "order_id", "total_paid"
    ) == [("O1", 20)]
    source.add(
        [make_row(PAYMENTS, order_id="O2", amount=Decimal(5), _ingested_at=day(11))]
    )
    source.add([make_row(PAYMENTS)])
    assert collect_sorted(
        payment_totals(lake, source.stream()), "order_id", "total_paid"
    ) == [("O2", 5)]


def test_micro_batch_rebuilds_only_affected_orders(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", PAYMENTS.bronze_columns)
    append_to_bronze(lake, CUSTOMERS, {})
    append_to_bronze(lake, PRODUCTS, {})
    append_to_bronze(lake, ORDERS, {}, {"order_id": "O2"})
    merge_silver(lake, make_run(20))
    maintain_sales(lake, {PAYMENTS: source.stream()}, make_run(20))
    source.add(
        [make_row(PAYMENTS), make_row(PAYMENTS, payment_id="T2", order_id="unknown")]
    )
    maintain_sales(lake, {PAYMENTS: source.stream()}, make_run(21))
    assert collect_sorted(
        lake.gold.read(), "order_id", "total_paid", "_ingested_at"
    ) == [
        ("O1", 20, day(21)),
        ("O2", 0, day(20)),
    ]
    assert collect_sorted(lake.orphans(PAYMENTS).read(), "payment_id") == ["T2"]
