"""Helpers for running this package's Python code in Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import tillwater
from tillwater.runtime import new_scratch_path
from tillwater.sources.files import Location

BATCH_BYTES = 2 << 20

_ship_package_lock = Lock()


class BoundedCache[Key, Value](dict):
    """Cache the results of ``compute`` for up to ``size`` keys, evicting all entries when full.

    Unlike a cached function, it can be serialized to executors, and cache hits run no Python code.
    """

    def __init__(self, compute: Callable[[Key], Value], size: int = 200_000):
        super().__init__()
        self._compute, self._size = compute, size

    def __missing__(self, key: Key) -> Value:
        if len(self) >= self._size:
            self.clear()
        self[key] = value = self._compute(key)
        return value


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in tasks without installing it on the executors."""
    context = spark.sparkContext
    archive_name = f"tillwater-{context.applicationId}.zip"
    with _ship_package_lock:
        if not any(path.endswith(archive_name) for path in context.listFiles):
            archive = Location(spark, new_scratch_path(spark, "code")) / archive_name
            archive.write_bytes(_zip_package())
            context.addPyFile(archive.absolute())


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size and ship the package code it depends on."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified Hadoop URI."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    sql_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to batches of ``column`` as an Arrow UDF that returns ``sql_type``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_by_bytes(batch, batch_bytes))

    return F.arrow_udf(process_batches, sql_type)(column)


def split_by_bytes[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, size: int
) -> Iterator[Rows]:
    """Recursively halve ``rows`` until each chunk is at most ``size`` bytes or a single row."""
    if rows.nbytes > size and len(rows) > 1:
        yield from split_by_bytes(rows[: len(rows) // 2], size)
        yield from split_by_bytes(rows[len(rows) // 2 :], size)
    elif len(rows):
        yield rows


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_slices(count: int, step: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``step`` items that cover ``count`` items."""
    return (slice(*bounds) for bounds in pairwise([*range(0, count, step), count]))


def _zip_package() -> bytes:
    package_dir = Path(tillwater.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
