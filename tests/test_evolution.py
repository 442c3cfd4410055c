"""Tests for ingestion with schema evolution. All files, including malformed ones, are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.datasets import generate_edge_case_tables, write_dataset
from tests.helpers import assert_matches_sql, collect_sorted
from tests.rows import feed, make_run
from tillwater.model import CUSTOMERS, ORDERS, PRODUCTS
from tillwater.queries.streams import stream_schema_evolution
from tillwater.streaming.evolution import (
    get_evolved_entity,
    get_evolving_table,
    ingest_evolving,
    refresh_evolving_silver,
    schema_report,
)

HEADER = ",".join(ORDERS.columns)


def write_landing_file(lake, name, *lines):
    path = Path(str(lake.root), "landing/orders/incremental", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))


def orders(*order_ids, customer_id="7", quantity="2"):
    return [
        f"{order_id},{customer_id},P1,{quantity},2025-01-02,2025-01-02,PLACED"
        for order_id in order_ids
    ]


def ingest(lake):
    ingest_evolving(lake, ORDERS, make_run(20))
    return get_evolving_table(lake, ORDERS).read()


def test_added_dropped_and_reordered_columns_are_registered_and_matched_by_name(
    lake, stops
):
    write_landing_file(lake, "a.csv", HEADER, *orders("A"))
    ingest(lake)
    special_char_column = "unit `weight`.é"
    long_column = "x" * 80
    write_landing_file(
        lake,
        "b.csv",
        f"Quantity,order_id,{special_char_column},{long_column}",
        '5,B,"1, or so",y',
    )
    stops.run(lake, lambda: ingest(lake))
    columns = "order_id", "customer_id", "quantity", "added", "_schema_version"
    assert collect_sorted(ingest(lake), *columns) == [
        ("A", 7, 2, None, 1),
        ("B", None, 5, ("1, or so", "y"), 2),
    ]
    report = collect_sorted(
        schema_report(lake, ORDERS), "schema_version", "added_columns", "rows_loaded"
    )
    assert report == [(1, "", 1), (2, f"{special_char_column},{long_column}", 1)]


@pytest.mark.parametrize("size", [2, 2000])
def test_type_widening_propagates_to_silver_regardless_of_file_size(spark, lake, size):
    for entity in (CUSTOMERS, PRODUCTS):
        multiline_df = feed(
            spark, entity, {list(entity.columns)[1]: "two\nlines"}
        ).replace(1, 7)
        lake.landing(entity, "incremental").write(
            multiline_df.select(*entity.columns), "own.csv"
        )
        ingest_evolving(lake, entity, make_run(20))
    for name, lines in (
        ("a.csv", orders("A")),
        ("b.csv", orders(*"B" * size, quantity="1.5")),
    ):
        write_landing_file(lake, name, HEADER, *lines)
        ingest(lake)
        refresh_evolving_silver(lake, make_run(20))
    assert collect_sorted(
        lake.silver(get_evolved_entity(lake, ORDERS)).read(), "quantity"
    ) == [Decimal("1.5"), 2]
    assert collect_sorted(
        lake.silver(get_evolved_entity(lake, CUSTOMERS)).read(), "customer_name"
    ) == ["two\nlines"]
    report = collect_sorted(
        schema_report(lake, ORDERS), "schema_version", "retyped_columns", "silver_rows"
    )
    assert report == [(1, "", 1), (2, "quantity", 1)]


def test_malformed_file_does_not_widen_keys_or_timestamps_to_string(lake):
    malformed_lines = ["J,guest,P1,some,soon,later,PLACED"] * 3
    write_landing_file(lake, "junk.csv", HEADER, *malformed_lines)
    assert collect_sorted(ingest(lake), "_rescued_line") == malformed_lines
    assert get_evolved_entity(lake, ORDERS).columns == ORDERS.columns


def test_malformed_lines_are_rescued_without_changing_column_type(lake):
    (bad_value_line,), (extra_field_line,) = orders("B", quantity="two"), [
        line + ",surplus" for line in orders("C")
    ]
    write_landing_file(
        lake, "a.csv", HEADER, *orders(*"AAAA"), bad_value_line, "", extra_field_line
    )
    write_landing_file(lake, "headless.csv", *orders("D"))
    ingested_df = ingest(lake)
    assert (dict(ingested_df.dtypes)["quantity"], ingested_df.count()) == ("int", 7)
    rescued_lines = collect_sorted(
        ingested_df.dropna(subset="_rescued_line"), "_rescued_line"
    )
    assert rescued_lines == [bad_value_line, extra_field_line, *orders("D")]


def test_every_data_line_is_loaded_exactly_once(large_spark, tmp_path):
    folder = write_dataset(tmp_path, **generate_edge_case_tables())
    report_by_source = stream_schema_evolution(large_spark, folder).groupBy(
        "source_name"
    )
    totals_df = report_by_source.agg(
        F.sum("files").alias("files"), F.sum("rows_loaded").alias("rows_loaded")
    )
    expected_sql = """
        SELECT split_part(file_path, '/', 2) AS source_name, count(DISTINCT file_path) AS files,
               count(*) AS rows_loaded
        FROM evolving_lines
        WHERE file_path LIKE 'landing/%/incremental/%' AND line_no > 1 AND trim(line_text) != ''
        GROUP BY ALL"""
    assert_matches_sql(totals_df, expected_sql, folder)
