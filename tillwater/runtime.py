"""Session-level helpers: scratch storage, size checks and concurrent jobs."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A run has hundreds of short stages, which thrash the codegen cache at its default size of 100.
    "spark.sql.codegen.cache.maxEntries": "3000",
}

# Small enough to sort in memory, given that decoded rows take 10x their Parquet size or more.
SPLIT_BYTES = 32 << 20


def build_session(
    app_name: str = "tillwater", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so that tasks can sort without spilling."""
    if spark._jconf.filesMaxPartitionBytes() <= SPLIT_BYTES:
        return nullcontext()
    return session_setting(spark, "spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the storage that all executors share."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillwater-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillwater/{label}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Whether all the data that ``rows`` reads fits ``spark.sql.autoBroadcastJoinThreshold``.

    The answer comes from file sizes and runs no job. Inputs of unknown size count as large.
    """
    remaining_bytes = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while remaining_bytes >= 0 and leaf_nodes.hasNext():
        remaining_bytes -= leaf_nodes.next().stats().sizeInBytes()
    return remaining_bytes >= 0


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    The result survives executor loss, has no lineage and has accurate size statistics.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless it is cheap to recompute."""
    return rows if fits_broadcast_threshold(rows) else materialize(rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def small_frame(
    spark: SparkSession, rows: Sequence[tuple], columns: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame, e.g. of job metrics, that is evaluated without a Python worker."""
    schema = ", ".join(f"`{name}`: {sql_type}" for name, sql_type in columns.items())
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    return spark.sql(
        f"SELECT inline(from_json(:text, 'array<struct<{schema}>>'))",
        {"text": rows_json},
    )


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    All steps finish before the first failure is raised, so none is still writing during a retry.
    """
    steps = list(steps)
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
