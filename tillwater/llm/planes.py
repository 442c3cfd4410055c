"""The token file format: chunks of token ids transposed into planes, with an index in the footer.

    file    = chunk*, index, offset of the index (8 bytes, little-endian), "TWPLANE1"
    chunk   = one checksummed zstandard frame per plane, least significant plane first
    index   = a single-row Arrow IPC stream with schema ``INDEX_SCHEMA``

Each chunk holds ``chunk_ids`` ids, except the last, which holds the remainder. A plane holds the
same byte or bit of every id in its chunk, which keeps the compressible high-order parts contiguous.
Planes above the chunk's largest id are omitted. Documents may span chunks, but not files.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tillwater.llm.tasks import lengths_to_offsets, iter_slices

MAGIC = b"TWPLANE1"
INDEX_SCHEMA = pa.schema(
    {
        "chunk_ids": pa.int64(),
        "plane_bits": pa.int64(),
        "plane_bytes": pa.list_(pa.list_(pa.int64())),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
    }
)
_OFFSET_BYTES = 8


@dataclass(frozen=True)
class Layout:
    """Chunking and compression settings for a token file.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes; ``level`` is the zstandard level.
    """

    chunk_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                "planes are 1 or 8 bits wide, and a chunk holds at least one id"
            )


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose non-negative ``ids`` into as many planes as the largest id requires."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    digits = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [
        (np.packbits(plane & 1) if plane_bits == 1 else plane).tobytes()
        for plane in digits
    ]


def from_planes(planes: list[bytes], plane_bits: int, count: int) -> np.ndarray:
    """Reconstruct ``count`` ids from the output of ``to_planes``."""
    ids = np.zeros(count, np.uint32)
    for plane_index, plane in enumerate(planes):
        digits = np.frombuffer(plane, np.uint8)
        digits = np.unpackbits(digits, count=count) if plane_bits == 1 else digits
        ids |= digits.astype(np.uint32) << (plane_index * plane_bits)
    return ids


class PlaneWriter:
    """Appends documents to ``sink``, buffering less than one chunk of token ids."""

    def __init__(self, sink: pa.NativeFile, layout: Layout):
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
        self._pending = np.empty(0, np.int32)
        self._doc_lengths: list[int] = []
        self._plane_bytes: list[list[int]] = []

    def append(self, doc_ids: pa.Array, ids: pa.ListArray) -> None:
        self.doc_ids += doc_ids.to_pylist()
        self._doc_lengths += ids.value_lengths().to_pylist()
        self.n_tokens += len(new_ids := ids.flatten().to_numpy())
        buffer = np.concatenate([self._pending, new_ids])
        flush_count = len(buffer) - len(buffer) % self._layout.chunk_ids
        self._write_chunks(buffer[:flush_count])
        self._pending = buffer[flush_count:].copy()

    def finish(self) -> None:
        """Flush the last chunk and write the index. The file is unreadable until this is called."""
        self._write_chunks(self._pending)
        index_start = self._sink.tell()
        chunk_metadata = (
            self._layout.chunk_ids,
            self._layout.plane_bits,
            self._plane_bytes,
        )
        row = *chunk_metadata, self.doc_ids, self._doc_lengths
        with pa.ipc.new_stream(
            index := pa.BufferOutputStream(), INDEX_SCHEMA
        ) as stream:
            stream.write(
                pa.record_batch([[field] for field in row], schema=INDEX_SCHEMA)
            )
        self._sink.write(index.getvalue())
        self._sink.write(index_start.to_bytes(_OFFSET_BYTES, "little") + MAGIC)

    def _write_chunks(self, ids: np.ndarray) -> None:
        for chunk in iter_slices(len(ids), self._layout.chunk_ids):
            planes = to_planes(ids[chunk], self._layout.plane_bits)
            frames = list(map(self._compressor.compress, planes))
            self._sink.write(b"".join(frames))
            self._plane_bytes.append(list(map(len, frames)))


class PlaneReader:
    """Random-access token file reader. Document i spans ``doc_starts[i]:doc_starts[i + 1]``."""

    def __init__(self, source: pa.NativeFile):
        index = _read_index(source)
        self.doc_ids = index["doc_ids"][0].values
        self.doc_starts = lengths_to_offsets(index["doc_lengths"][0].values.to_numpy())
        self._source = source
        self._layout = Layout(
            index["chunk_ids"][0].as_py(), index["plane_bits"][0].as_py()
        )
        self._plane_bytes = index["plane_bytes"][0].as_py()
        self._chunk_starts = lengths_to_offsets(list(map(sum, self._plane_bytes)))
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions ``[start, stop)``, fetching only the chunks that hold them."""
        size = self._layout.chunk_ids
        chunks = map(self._chunk, range(start // size, -(-stop // size)))
        return np.concatenate([np.empty(0, np.uint32), *chunks])[start % size :][
            : stop - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        self._source.seek(self._chunk_starts[chunk_index])
        frames = map(self._source.read, self._plane_bytes[chunk_index])
        planes = list(map(self._decompressor.decompress, frames))
        count = min(
            self._layout.chunk_ids,
            self.doc_starts[-1] - chunk_index * self._layout.chunk_ids,
        )
        return from_planes(planes, self._layout.plane_bits, count)


def _read_index(source: pa.NativeFile) -> pa.RecordBatch:
    trailer_bytes = _OFFSET_BYTES + len(MAGIC)
    index_end = max(source.size() - trailer_bytes, 0)
    trailer = source.read_at(trailer_bytes, index_end)
    if trailer[_OFFSET_BYTES:] != MAGIC:
        raise ValueError("not a complete token file")
    index_start = int.from_bytes(trailer[:_OFFSET_BYTES], "little")
    index = source.read_at(index_end - index_start, index_start)
    return pa.ipc.open_stream(index).read_next_batch()
