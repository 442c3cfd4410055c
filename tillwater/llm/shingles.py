"""Word shingle sets as sorted 64-bit hashes, and an ordering that puts frequent shingles last."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillwater.llm.tasks import BATCH_BYTES, split_by_bytes, ship_package

# The 64-bit golden ratio constant, an odd multiplier that mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1 << 22
_MIN_FREQUENT_COUNT = 6


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the ``width``-word shingles, ignoring ASCII case.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes[: max(len(words) - width + 1, 1)]
    for offset in range(1, min(width, len(words))):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * _HASH_MULTIPLIER + hashes[
            offset : offset + len(shingles)
        ]
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class ShingleOrder:
    """A total order on shingles: rare ones by hash, then ``frequent`` ones in the given order."""

    def __init__(self, frequent: np.ndarray):
        self._frequent = pd.Index(frequent)

    @classmethod
    def of(cls, texts: DataFrame, width: int, max_frequent: int) -> ShingleOrder:
        """Build an order from the ``max_frequent`` most common shingles in the binary ``text``.

        Tasks only emit shingles that occur at least twice in a batch of a few million. This skips
        rare shingles, which are the vast majority and whose relative order doesn't matter.
        """
        ship_package(texts.sparkSession)

        def count_repeated(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shingles in _iter_shingle_batches(batches, width):
                shingles.sort()
                repeated, counts = np.unique_counts(
                    shingles[1:][shingles[1:] == shingles[:-1]]
                )
                yield pa.record_batch({"shingle": repeated, "count": counts + 1})

        counts = texts.select("text").mapInArrow(
            count_repeated, "shingle long, count long"
        )
        totals = counts.groupBy("shingle").agg(F.sum("count").alias("count"))
        frequent = totals.where(F.col("count") >= _MIN_FREQUENT_COUNT)
        most_frequent = (
            frequent.orderBy(F.desc("count"), "shingle").limit(max_frequent).toArrow()
        )
        return cls(most_frequent["shingle"].to_numpy()[::-1])

    def prefix(
        self, shingles: np.ndarray, length: int
    ) -> tuple[np.ndarray, int, float]:
        """Return a set's first ``length`` shingles, how many of them are rare, and their mean rank.

        Rare shingles count as rank 0. Among near-duplicates, the text with the highest mean rank
        has the least unique content.
        """
        ranks = self._frequent.get_indexer(shingles)
        rare = shingles[ranks < 0][:length]
        frequent_ranks = np.sort(ranks[ranks >= 0])[: length - len(rare)]
        return (
            np.append(rare, self._frequent.values[frequent_ranks]),
            len(rare),
            frequent_ranks.sum() / length,
        )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    """Yield the texts' shingle sets, concatenated into arrays of bounded size."""
    buffer = []
    for batch in batches:
        for texts in split_by_bytes(batch["text"], BATCH_BYTES):
            buffer.append(
                np.concatenate([shingle_set(text, width) for text in texts.to_pylist()])
            )
            if sum(map(len, buffer)) >= _SHINGLES_PER_BATCH:
                yield np.concatenate(buffer)
                buffer = []
    if buffer:
        yield np.concatenate(buffer)
