"""Write a corpus as one ordered stream of token ids across multiple files, and read it back.

Tasks write their files (see ``planes``) directly to the shared folder, using names unique to each
attempt. A Parquet ``manifest``, committed last, lists the files from successful attempts and their
offsets in the stream, so orphaned files from lost executors are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.llm.columns import text_or_empty
from tillwater.llm.library_tokenizer import LibraryTokenizer
from tillwater.llm.planes import Layout, PlaneReader, PlaneWriter
from tillwater.llm.prefix import with_prefix_sums
from tillwater.llm.tasks import (
    to_binary_array,
    resolve_file_system,
    split_by_bytes,
    to_list_array,
    broadcast_model,
    ship_package,
)
from tillwater.runtime import materialize
from tillwater.sources.files import Location

# Larger batches reduce how often the same word is re-encoded.
_TEXT_BATCH_BYTES = 12 << 20
_IDS_PER_READ_BATCH = 1 << 20
_MANIFEST_SCHEMA = (
    "file string, task int, part int, first_doc_id long, last_doc_id long, "
    "n_documents long, n_tokens long"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: LibraryTokenizer,
    end_id: int,
    layout: Layout = Layout(),
    tokens_per_file: int = 1 << 27,
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and write token ids in ascending ``doc_id`` order.

    A task rolls over to a new file once it reaches ``tokens_per_file`` tokens. ``folder`` must not
    already contain a manifest and must be on a file system PyArrow supports. Returns the manifest.

    Null text is treated as empty and produces only ``end_id``. Null document ids sort first. Rows
    with duplicate ids are all written, ordered by text hash. Other columns are ignored. Empty input
    gives an empty manifest.
    """
    spark = documents.sparkSession
    target = Location(spark, folder).make_folder()
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    target_uri = target.absolute()
    broadcast_tokenizer = broadcast_model(spark, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(target_uri)
        chunks = chain.from_iterable(
            split_by_bytes(batch, _TEXT_BATCH_BYTES) for batch in batches
        )
        for part, first_chunk in enumerate(chunks):
            task = first_chunk["task"][0].as_py()
            file_name = f"{task:06d}-{part:04d}-{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(f"{root}/{file_name}") as sink:
                writer = PlaneWriter(sink, layout)
                for chunk in chain([first_chunk], chunks):
                    writer.append(
                        chunk["doc_id"],
                        _append_end_id(
                            broadcast_tokenizer.value.encode(chunk["text"]), end_id
                        ),
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            yield _build_manifest_entry(file_name, task, part, writer)

    files = materialize(
        _range_partition_documents(documents).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )
    manifest = with_prefix_sums(files, [], ["task", "part"], start="n_tokens").drop(
        "task", "part"
    )
    manifest.write.parquet(str(target / "manifest"))
    return spark.read.schema(manifest.schema).parquet(str(target / "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian uint32 ids.
    """
    ship_package(spark)
    source = Location(spark, folder)
    source_uri = source.absolute()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(source_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _read_document_batches(
                    PlaneReader(file), entry["start"], packed
                )

    files = spark.read.schema("file string, start long").parquet(
        str(source / "manifest")
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return files.repartition(max(files.count(), 1)).mapInArrow(read_partition, schema)


def _range_partition_documents(documents: DataFrame) -> DataFrame:
    """Range-partition and sort documents by ``doc_id``, with one range per ``task``.

    The shuffle happens before encoding because text is smaller than its token ids. The last sort
    key, the source partition id, lets even identical rows be split across partitions.
    """
    keyed = documents.select(
        F.col("doc_id").cast("long"),
        text_or_empty("text").alias("text"),
        F.xxhash64("text").alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = "doc_id", "content", "origin"
    ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return ordered.select("doc_id", "text", F.spark_partition_id().alias("task"))


def _append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return to_list_array(values, offsets + np.arange(len(offsets)))


def _build_manifest_entry(
    file_name: str, task: int, part: int, writer: PlaneWriter
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "file": [file_name],
            "task": pa.array([task], pa.int32()),
            "part": pa.array([part], pa.int32()),
            "first_doc_id": pa.array(writer.doc_ids[:1], pa.int64()),
            "last_doc_id": pa.array(writer.doc_ids[-1:], pa.int64()),
            "n_documents": [len(writer.doc_ids)],
            "n_tokens": [writer.n_tokens],
        }
    )


def _read_document_batches(
    reader: PlaneReader, file_start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents in batches of about ``_IDS_PER_READ_BATCH`` token ids."""
    _, batch_starts = np.unique(
        reader.doc_starts[:-1] // _IDS_PER_READ_BATCH, return_index=True
    )
    for start, stop in pairwise([*batch_starts, len(reader.doc_ids)]):
        doc_starts = reader.doc_starts[start : stop + 1]
        ids = reader.read(doc_starts[0], doc_starts[-1])
        offsets = doc_starts - doc_starts[0]
        if packed:
            ids_column = to_binary_array(
                ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
            )
        else:
            ids_column = to_list_array(ids.view(np.int32), offsets)
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:stop],
                "start": file_start + doc_starts[:-1],
                "n_tokens": np.diff(doc_starts),
                "ids": ids_column,
            }
        )
