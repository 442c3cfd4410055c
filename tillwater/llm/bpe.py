"""Byte-level BPE encoding and decoding from a token rank table.

Text is split into pre-tokens with a regex, then encoded in two stages. A minimal perfect hash
resolves pre-tokens that are already in the vocabulary. The rest are stored as a linked list of
bytes, and a min-heap selects the lowest-ranked adjacent pair to merge, in O(n log n) for n bytes.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.llm.columns import text_or_empty, with_fields
from tillwater.llm.perfect_hash import PerfectHash
from tillwater.llm.tasks import (
    flatten_bytes,
    to_binary_array,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
    apply_batch_udf,
    broadcast_model,
)

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Merge cache limits per Python worker: maximum entries and maximum pre-token size in bytes.
_MEMO_ENTRIES, _MEMO_PIECE_BYTES = 500_000, 32
# Heap entries pack the merged token's rank (high bits) and the left token's position (low bits).
_POSITION_BITS = 32


def encode_texts(
    documents: DataFrame, codec: BytePairCodec, decoded: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, treating special tokens as plain text.

    If ``decoded`` is set, also add the ``decode_ids`` column without using a second Python worker.

    Null text produces an empty list. Rows are encoded independently, so duplicates are preserved
    and empty input gives empty output. Other columns pass through unchanged, including nulls,
    unless an output column has the same name.
    """
    broadcast_codec = broadcast_model(documents.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> pa.Array:
        fields = {"ids": broadcast_codec.value.encode(texts.to_pylist())}
        if decoded:
            fields["decoded"] = broadcast_codec.value.spelling.decode(fields["ids"])
        return pa.record_batch(fields).to_struct_array()

    schema = "ids array<int>, decoded binary" if decoded else "ids array<int>"
    return with_fields(
        documents, apply_batch_udf(encode_batch, text_or_empty("text"), schema)
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    A null list is treated as empty, and null or unknown IDs decode to U+FFFD. Rows and other
    columns are handled as in ``encode_texts``.
    """
    broadcast_decoder = broadcast_model(df.sparkSession, codec.spelling)
    decoded = apply_batch_udf(
        lambda ids: broadcast_decoder.value.decode(ids), F.col("ids"), "binary"
    )
    return with_fields(df, F.struct(decoded.alias("decoded")))


class TokenDecoder:
    """Lookup table from token ID to bytes, the only state needed for decoding."""

    def __init__(self, tokens: Sequence[bytes]):
        self._unknown = len(tokens)
        self._tokens = pa.array([*tokens, "\ufffd".encode()], pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs into one binary value."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        content, token_offsets = flatten_bytes(self._tokens.take(lookup_ids))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return to_binary_array(content, token_offsets[lengths_to_offsets(lengths)])


class BytePairCodec:
    """Byte-level BPE tokenizer. ``tokens`` are ordered by rank, which is also the token ID."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.size = len(tokens)
        self.spelling = TokenDecoder(tokens)
        self._pattern = regex.compile(pattern)
        self._whole = PerfectHash(tokens)
        self._byte_ids = self._whole.find(
            [bytes([byte]) for byte in range(256)]
        ).tolist()
        if -1 in self._byte_ids:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._merges = self._merge_table(tokens)
        self._memo: dict[bytes, bytes] = {}

    @classmethod
    def from_ranks(cls, ranks: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Build a codec from rank file contents, with one base64 token and its rank per line."""
        lines = (line.split() for line in ranks.splitlines() if line)
        tokens = {int(rank): b64decode(token) for token, rank in lines}
        if set(tokens) != set(range(len(tokens))):
            raise ValueError("ranks must count from 0 without gaps")
        return cls([tokens[rank] for rank in range(len(tokens))], pattern)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token IDs for each text, encoding each distinct pre-token once per batch."""
        pretokenized = list(map(self._pattern.findall, texts))
        pieces = pa.array(
            chain.from_iterable(pretokenized), pa.binary()
        ).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)

        vocab_ids = self._whole.find(unique_pieces)
        needs_merge = vocab_ids < 0
        merged = list(map(self._remembered, unique_pieces[needs_merge]))
        lengths = np.ones(len(unique_pieces), np.int64)
        lengths[needs_merge] = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        ids = np.repeat(vocab_ids, lengths).astype(np.int32)
        ids[ids < 0] = np.frombuffer(b"".join(merged), np.int32)

        ids_per_piece = to_list_array(ids, lengths_to_offsets(lengths)).take(
            pieces.indices
        )
        return concat_lists(
            ids_per_piece, lengths_to_offsets(list(map(len, pretokenized)))
        )

    def _merge_table(self, tokens: Sequence[bytes]) -> list[dict[int, int]]:
        """Build the ``table[left][right]`` lookup of merged IDs, ending in an empty sentinel row."""
        splits = [
            (rank, pos)
            for rank, token in enumerate(tokens)
            for pos in range(1, len(token))
        ]
        left_ids = self._whole.find([tokens[rank][:pos] for rank, pos in splits])
        right_ids = self._whole.find([tokens[rank][pos:] for rank, pos in splits])
        table = [{} for _ in range(len(tokens) + 1)]
        for (rank, _), left, right in zip(
            splits, left_ids.tolist(), right_ids.tolist(), strict=True
        ):
            if left >= 0 and right >= 0:
                table[left][right] = rank
        return table

    def _remembered(self, piece: bytes) -> bytes:
        """Return the memoized result of ``_merge`` as packed integers.

        Entries are never evicted because frequent pre-tokens tend to appear early.
        """
        if (packed := self._memo.get(piece)) is None:
            packed = array("i", self._merge(piece)).tobytes()
            if len(self._memo) < _MEMO_ENTRIES and len(piece) <= _MEMO_PIECE_BYTES:
                self._memo[piece] = packed
        return packed

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked pair (leftmost on ties) until no mergeable pairs remain."""
        table = self._merges
        sentinel = self.size
        position_mask = (1 << _POSITION_BITS) - 1
        # Circular doubly linked list with a sentinel node that never merges.
        ids = [*map(self._byte_ids.__getitem__, piece), sentinel]
        next_links = [*range(1, len(ids)), 0]
        prev_links = [*range(-1, len(piece))]
        heap = [
            table[left][right] << _POSITION_BITS | pos
            for pos, (left, right) in enumerate(pairwise(ids))
            if right in table[left]
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            token, pos = entry >> _POSITION_BITS, entry & position_mask
            right_pos = next_links[pos]
            if table[ids[pos]].get(ids[right_pos]) != token:
                continue
            ids[pos], ids[right_pos] = token, sentinel
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (merge_rank := table[token].get(ids[next_pos])) is not None:
                heappush(heap, merge_rank << _POSITION_BITS | pos)
            if (merge_rank := table[ids[prev_pos]].get(token)) is not None:
                heappush(heap, merge_rank << _POSITION_BITS | prev_pos)
        return [token for token in ids if token != sentinel]
