"""Tests for the physical plans of the main jobs when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_query_plan
from tests.rows import day, feed
from tillwater.model import ENTITIES, ORDERS, PAYMENTS, PRODUCTS, SHIPMENTS
from tillwater.operators.versions import get_rows_to_upsert
from tillwater.plans.lake import Lake
from tillwater.queries import analytics, gold, silver
from tillwater.queries.replay import build_final_fact, build_silver_view
from tillwater.sources.dataset import Dataset


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def get_scan_details(df, field):
    return re.findall(rf"^{field}: (.*)", get_query_plan(df), re.MULTILINE)


@pytest.fixture
def view(large_spark, sample_folder):
    return build_silver_view(large_spark, sample_folder)


def test_fact_plan_scans_each_feed_once_and_avoids_skew_prone_operators(
    large_spark, sample_folder
):
    operators = get_plan_operators(build_final_fact(large_spark, sample_folder))
    assert operators.count("Scan") == len(ENTITIES)
    assert not [
        op for op in operators if re.search("Window|Python|Cartesian|Broadcast", op)
    ]


def test_report_prunes_unused_sources_and_columns(large_spark, sample_folder):
    read_schemas = get_scan_details(
        analytics.revenue_by_month_category(large_spark, sample_folder), "ReadSchema"
    )
    assert len(read_schemas) == 4
    assert not re.search("carrier|phone|city|_source_file", " ".join(read_schemas))


def test_watermark_filters_are_pushed_down(large_spark, sample_folder, view):
    predicate = "payment_ts > TIMESTAMP_NTZ '2025-01-05'"
    extracted_df = Dataset(large_spark, sample_folder).source(PAYMENTS, predicate)
    for df in (extracted_df, view.recent(PAYMENTS, after=day(5))):
        (pushed_filters,) = get_scan_details(df, "PushedFilters")
        assert "GreaterThan(payment_ts,2025-01-05" in pushed_filters


def test_merge_shuffles_each_side_once_and_reads_only_target_keys_and_timestamps(view):
    orders_df = view.feeds[ORDERS]
    upserts_df = get_rows_to_upsert(
        orders_df, orders_df, "order_id", ["updated_at"]
    ).select(orders_df.columns)
    assert get_plan_operators(upserts_df).count("Exchange") == 2
    assert "struct<order_id:string,updated_at:timestamp_ntz>" in get_scan_details(
        upserts_df, "ReadSchema"
    )


def make_upserted_table(spark, lake_dir):
    """Create a table of 40,000 orders, then update 1,500 of them over two upserts."""
    table = Lake(spark, str(lake_dir)).silver(ORDERS)
    for row_count, updated_day in ((40_000, 2), (1000, 3), (1500, 4)):
        table.upsert(
            generate_valid_rows(spark, ORDERS, row_count, updated_at=day(updated_day))
        )
    return table


def generate_valid_rows(spark, entity, row_count, **overrides):
    """Generate valid rows with distinct keys, where the nth row belongs to the nth order."""
    df = feed(spark, entity, overrides).selectExpr(
        "*", f"explode(sequence(1, {row_count})) AS number"
    )
    id_columns = dict.fromkeys(
        {entity.key, "order_id"}, F.md5(F.col("number").cast("string"))
    )
    return df.withColumns(id_columns).drop("number")


def test_upserted_table_is_not_shuffled_on_read_or_merge(large_spark, tmp_path):
    target_df = make_upserted_table(large_spark, tmp_path).read()
    assert not {"Exchange", "Sort"} & set(get_plan_operators(target_df))
    batch_df = generate_valid_rows(large_spark, ORDERS, 2000, updated_at=day(4))
    upserts_df = get_rows_to_upsert(batch_df, target_df, "order_id", ["updated_at"])
    assert get_plan_operators(upserts_df).count("Exchange") == 1
    assert (target_df.count(), upserts_df.count()) == (40_000, 500)


@pytest.mark.parametrize(
    "query, most",
    [(silver.customer_history_collapsed, 7), (analytics.orders_customer_as_of, 9)],
)
def test_skew_handling_in_ordered_operators_stays_within_scan_limit(
    large_spark, sample_folder, query, most
):
    assert get_plan_operators(query(large_spark, sample_folder)).count("Scan") <= most


def test_order_lookup_pushes_down_id_filter(spark, sample_folder):
    pushed_filters = get_scan_details(
        gold.order_lookup(spark, sample_folder), "PushedFilters"
    )
    assert sum("In(order_id" in filters for filters in pushed_filters) >= 3
