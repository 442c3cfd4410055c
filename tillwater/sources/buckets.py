"""Read and write bucketed Parquet data, which can be joined on its bucket key without a shuffle.

Spark only reads bucketing metadata from a catalog, so each directory is registered as an external
table just while it is written or opened. No persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.literals import quoted
from tillwater.model import Columns, to_ddl
from tillwater.sources.files import Location

# A Parquet page is the smallest unit that a filter on the sort column can skip.
_SORTED_PAGE_ROWS = 1000


def build_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for zstd-compressed Parquet v2, which delta-encodes IDs and timestamps."""
    return df.write.option("compression", "zstd").option("parquet.writer.version", "v2")


def write_bucketed(
    df: DataFrame,
    output_dir: Location,
    num_buckets: int,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    sort_by: str = "",
    small_pages: bool = False,
) -> None:
    """Write one file per task, ``key`` bucket and ``partition_by`` value, optionally sorted."""
    writer = (
        build_parquet_writer(df).bucketBy(num_buckets, *key).partitionBy(*partition_by)
    )
    if sort_by:
        writer = writer.sortBy(sort_by)
    if small_pages:
        writer = writer.option("parquet.page.row.count.limit", _SORTED_PAGE_ROWS)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=output_dir.absolute())


def is_bucket_aligned(df: DataFrame, num_buckets: int, key: Sequence[str]) -> bool:
    """Check whether partitions align with buckets, so an unshuffled write produces few files."""
    bucket_id = F.pmod(F.hash(*key), F.lit(num_buckets))
    task_buckets_df = df.select(
        F.spark_partition_id().alias("task"), bucket_id
    ).distinct()
    num_files, num_tasks = task_buckets_df.agg(
        F.count("*"), F.count_distinct("task")
    ).first()
    return num_files <= 2 * (num_tasks + num_buckets)


def read_bucketed(
    parent: Location,
    subdirs: Sequence[str],
    columns: Columns,
    num_buckets: int,
    key: Sequence[str],
) -> DataFrame:
    """Read ``subdirs`` of ``parent`` in a single scan. All must have the given bucket layout."""
    path_glob = f"{parent.absolute()}/{{{','.join(subdirs)}}}"
    with _temp_table_name(parent.spark) as table_name:
        parent.spark.sql(
            f"""CREATE TABLE {table_name} ({to_ddl(columns)}) USING parquet
                CLUSTERED BY ({", ".join(key)}) INTO {num_buckets} BUCKETS LOCATION {quoted(path_glob)}"""
        )
        return parent.spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table, dropped on exit. Its files and DataFrames stay valid."""
    table_name = f"tillwater_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
