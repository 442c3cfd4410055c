"""File stream readers and exactly-once micro-batch writes to a table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwater.model import Columns, to_ddl
from tillwater.sources.files import Location
from tillwater.sources.table import Table

# Split a backlog into micro-batches of this many files, so a restart can resume after any of them.
FILES_PER_BATCH = 10_000


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their age."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=FILES_PER_BATCH,
        maxFileAge="36500d",
    )


def read_parquet_stream(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read the ``*.parquet`` files under ``path`` as a stream.

    Each file's schema is matched to ``columns`` by name, case-insensitively. Missing columns are
    null, and extra columns are not read.
    """
    return (
        file_stream(spark, to_ddl(columns))
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )


def process_available_batches(
    stream_df: DataFrame,
    table: Table,
    checkpoint: Location,
    process_batch: Callable[[DataFrame, dict], object],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, marks)`` for each available micro-batch, then stop.

    Spark replays an unfinished batch on restart. ``process_batch`` must therefore end by committing
    the given marks to ``table``, so that a replayed batch is detected and skipped, and all of its
    earlier steps must be idempotent. A new checkpoint is treated as a new stream.
    """
    query_id: Future[str] = Future()

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        mark_key = f"stream {query_id.result()}"
        if batch_id > table.snapshot().marks.get(mark_key, -1):
            process_batch(batch_df, {mark_key: batch_id})
        elif output_mode != "append":
            # A streaming aggregation commits its state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    table.create()
    writer = stream_df.writeStream.foreachBatch(process_batch_once).outputMode(
        output_mode
    )
    query = writer.trigger(availableNow=True).start(checkpointLocation=str(checkpoint))
    try:
        query_id.set_result(query.id)
        query.awaitTermination()
    finally:
        query.stop()
