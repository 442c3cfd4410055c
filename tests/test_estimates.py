"""Tests comparing approximate aggregations with exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.datasets import generate_edge_case_tables, write_dataset
from tests.helpers import connect_duckdb
from tillwater.model import ENTITIES
from tillwater.queries import analytics, monitoring, silver_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, sample_folder, tmp_path):
    if request.param == "sample":
        return sample_folder
    return write_dataset(
        tmp_path, **(generate_edge_case_tables() if request.param == "awkward" else {})
    )


def read_feed_rows(folder, entity):
    return pq.read_table(f"{folder}/{entity.feed}.parquet").to_pylist()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_feed_profile_has_exact_null_counts_and_approximate_distinct_counts(
    spark, folder
):
    expected = {}
    for entity in ENTITIES:
        rows = read_feed_rows(folder, entity)
        for column in entity.columns:
            values = [row[column] for row in rows]
            distinct_count = len(set(values) - {None})
            expected[entity.name, column] = (
                len(values),
                values.count(None),
                approx_count(distinct_count),
            )
    profile = monitoring.approx_feed_profile(spark, folder).collect()
    assert (len(profile), {row[:2]: row[2:] for row in profile}) == (
        len(expected),
        expected,
    )


def test_lag_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, folder
):
    lags = defaultdict(list)
    for entity in ENTITIES:
        for row in read_feed_rows(folder, entity):
            if row[entity.version]:
                lag = (row["_ingested_at"] - row[entity.version]) // timedelta(
                    seconds=1
                )
                lags[entity.name, row["_ingested_at"].date().replace(day=1)].append(lag)

    report = monitoring.approx_ingest_lag(spark, folder).collect()
    assert sorted(row[:2] for row in report) == sorted(lags)
    for source, month, count, *percentiles, max_lag in report:
        sorted_lags = sorted(lags[source, month])
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            lower_rank = bisect_left(sorted_lags, value) / count
            upper_rank = bisect_right(sorted_lags, value) / count
            assert (
                lower_rank < upper_rank
                and lower_rank - 0.005 <= quantile <= upper_rank + 0.005
            )


def test_monthly_and_cumulative_buyer_counts_are_within_tolerance(spark, folder):
    with connect_duckdb(folder) as connection:
        orders = connection.sql(
            f"""SELECT category, date_trunc('month', order_date)::DATE, customer_id
                FROM ({silver_sql.ORDERS}) JOIN ({silver_sql.PRODUCTS}) USING (product_id)"""
        ).fetchall()
    monthly_buyers = defaultdict(list)
    cumulative_buyers = defaultdict(set)
    expected = {}
    for category, month, customer_id in orders:
        monthly_buyers[category, month].append(customer_id)
    for (category, month), buyers in sorted(monthly_buyers.items()):
        cumulative_buyers[category].update(buyers)
        expected[category, month] = (
            len(buyers),
            approx_count(len(set(buyers))),
            approx_count(len(cumulative_buyers[category])),
        )
    report = analytics.approx_monthly_buyers(spark, folder).collect()
    assert (len(report), {row[:2]: row[2:] for row in report}) == (
        len(expected),
        expected,
    )
