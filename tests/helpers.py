"""Helpers for comparing DataFrames, checking results against DuckDB and inspecting execution."""

import io
from collections import Counter
from contextlib import redirect_stdout
from itertools import takewhile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Timestamps are timezone-naive, so results must not depend on this zone or its DST gaps.
    "spark.sql.session.timeZone": "America/New_York",
}


def create_session(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def collect_multiset(df, *columns):
    """Collect rows as a multiset, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of values for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_max_task_share(df):
    """Return the largest fraction of rows produced by a single task in the final stage."""
    arrow_table = df.withColumn("_task", F.spark_partition_id()).toArrow()
    partition_sizes = Counter(arrow_table["_task"].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


def get_stage_metrics(spark, job):
    """Run ``job`` and return its stage metrics from Spark's status store."""
    sc = spark.sparkContext._jsc.sc()

    def list_stages():
        sc.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = sc.statusStore().stageList(None, False, False, empty_quantiles, None)
        return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)

    last_stage_id = next((stage.stageId() for stage in list_stages()), -1)
    job()
    return list(takewhile(lambda stage: stage.stageId() > last_stage_id, list_stages()))


def get_max_shuffle_records(spark, job):
    """Run ``job`` and return the maximum number of shuffle records written by any stage."""
    return max(stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, job))


def assert_matches_sql(df, sql, folder):
    with connect_duckdb(folder) as connection:
        relation = connection.sql(sql)
        assert df.columns == relation.columns
        actual = list(map(tuple, df.collect()))
        expected = relation.fetchall()
    if "double" not in dict(df.dtypes).values():
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (extra.most_common(3), missing.most_common(3)) == ([], [])
        return
    for row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
        strict=True,
    ):
        assert row == tuple(
            pytest.approx(v, 1e-12) if isinstance(v, float) else v for v in expected_row
        )


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])
