"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Candidates are split into shards and queries into blocks, and each (block, shard) tile is processed
in one task. Within a tile, each dimension is a list sorted by descending magnitude. Scanning the
lists tightens the lower and upper bounds on each candidate's score until no other candidate can
enter the top k (Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2001). Only
the top results from each shard are shuffled and ranked.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwater.llm.tasks import ship_package, iter_slices
from tillwater.runtime import materialize

# Scan depths at which the bounds are checked, as fractions of the list length.
_SCAN_DEPTHS = (1 / 16, 1 / 2, 3 / 4, 7 / 8, 31 / 32, 1)
# Bounds are computed for this many query-candidate pairs at a time, to fit in the CPU cache.
_PAIRS_PER_BATCH = 1 << 18
_MIN_SHARD_ROWS = 1024
# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 9e18


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Quantise each component x to floor(scale * x). Null and non-finite values become null."""

    def quantise_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    return F.transform(embedding, quantise_component)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5, tile_values: int = 1 << 21
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    Both inputs have ``vec_id`` and an integer ``vector``. The output has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. A task holds about ``tile_values`` components from each
    input. Self-matches are excluded, and ties are broken by the smaller id.

    Rows with a null id, vector or component are dropped, as are vectors whose norm could overflow
    a 64-bit score. Duplicate ids keep the maximum vector, and short vectors are zero-padded. Other
    columns are ignored. If there are fewer than ``k`` candidates, all are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_package(spark)
    queries = materialize(_clean_vectors(queries))
    candidates = materialize(_clean_vectors(candidates))
    n_candidates, n_dims = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_dims = max(n_dims or 0, 1)
    tile_rows = max(tile_values // n_dims, 1)
    n_blocks = max(ceil(queries.count() / tile_rows), 1)
    shards_for_parallelism = ceil(spark.sparkContext.defaultParallelism / n_blocks)
    n_shards = max(
        ceil(n_candidates / tile_rows),
        min(shards_for_parallelism, n_candidates // _MIN_SHARD_ROWS),
        1,
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        # Fetch k + 1 results because one of them may be a self-match.
        return _search_tile(block, shard.sort_by("vec_id"), n_dims, k + 1)

    blocks = queries.select(
        "*", _hash_bucket(n_blocks, "block"), _explode_buckets(n_shards, "shard")
    )
    shards = candidates.select(
        "*", _explode_buckets(n_blocks, "block"), _hash_bucket(n_shards, "shard")
    )
    tiles = blocks.groupBy("block", "shard").cogroup(shards.groupBy("block", "shard"))
    matches = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.where("query_id != vec_id").withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class SortedLists:
    """One list of (row, component) per dimension of ``vectors``, sorted by descending magnitude.

    ``seen`` holds the components read so far, and ``unseen`` is a 0/1 mask of the unread ones.
    """

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self.seen = np.zeros_like(vectors)
        self.unseen = np.ones_like(vectors)
        self.depth = 0

    def read_to(self, depth: int) -> np.ndarray:
        """Advance all lists to ``depth`` and return the largest unread magnitude in each."""
        indices = self._rows[self.depth : depth], np.arange(self._rows.shape[1])
        self.seen[indices], self.unseen[indices] = self._values[self.depth : depth], 0
        self.depth = depth
        return np.abs(self._values[depth : depth + 1]).sum(axis=0)


def find_top_k_rows(lists: SortedLists, queries: np.ndarray, k: int) -> np.ndarray:
    """Return each query's top ``k`` row indices, unordered, stopping the scan early if possible."""
    n_rows = len(lists.seen)
    # Scale the scores to leave room for a tie-breaker that favours earlier rows.
    weights = queries * n_rows
    tie_breaker = np.arange(n_rows)[::-1].astype(queries.dtype)
    top_rows = np.empty((len(queries), k), np.int64)
    pending_queries = np.arange(len(queries))
    active_rows = np.arange(n_rows)
    depths = (ceil(fraction * n_rows) for fraction in _SCAN_DEPTHS)
    while len(pending_queries):
        max_unseen = lists.read_to(next(depths))
        seen = lists.seen[active_rows].T
        unseen_bounds = (lists.unseen[active_rows] * max_unseen).T
        resolved = np.zeros(len(pending_queries), bool)
        still_active = np.zeros(len(active_rows), bool)
        for batch in iter_slices(
            len(pending_queries), max(_PAIRS_PER_BATCH // len(active_rows), 1)
        ):
            batch_queries = pending_queries[batch]
            partial_scores = weights[batch_queries] @ seen + tie_breaker[active_rows]
            max_error = np.abs(weights[batch_queries]) @ unseen_bounds
            kth_lower_bound = np.partition(partial_scores - max_error, -k, axis=1)[
                :, [-k]
            ]
            is_candidate = partial_scores + max_error >= kth_lower_bound
            resolved[batch] = done = np.count_nonzero(is_candidate, axis=1) == k
            top_rows[batch_queries[done]] = active_rows[
                np.nonzero(is_candidate[done])[1]
            ].reshape(-1, k)
            still_active |= is_candidate[~done].any(axis=0)
        pending_queries = pending_queries[~resolved]
        active_rows = active_rows[still_active]
    return top_rows


def _search_tile(block: pa.Table, shard: pa.Table, n_dims: int, k: int) -> pa.Table:
    k = min(k, len(shard))
    block = block if k else block[:0]
    queries, vectors = _cast_to_exact_dtype(
        _to_matrix(block["vector"], n_dims), _to_matrix(shard["vector"], n_dims)
    )
    lists = SortedLists(vectors)
    top_rows = find_top_k_rows(lists, queries, k)
    # Finish the scan once for all queries to fill in the top rows' missing components.
    lists.read_to(len(shard))
    scores = (lists.seen[top_rows] * queries[:, None, :]).sum(axis=2)
    return pa.table(
        {
            "query_id": np.repeat(block["vec_id"].to_numpy(), k),
            "vec_id": shard["vec_id"].to_numpy()[top_rows.ravel()],
            "score": scores.ravel().astype(np.int64),
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``n_dims``.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    if len(vectors):
        truncated = pc.list_slice(vectors, 0, n_dims)
        has_value = (
            np.arange(n_dims) < pc.list_value_length(truncated).to_numpy()[:, None]
        )
        matrix[has_value] = pc.list_flatten(truncated).to_numpy()
    return matrix


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64 for speed if the score bounds stay exact, otherwise to Python integers."""
    max_product = int(np.abs(queries).max(initial=1)) * int(
        np.abs(vectors).max(initial=1)
    )
    dtype = np.float64 if max_product * vectors.size < 2**52 else object
    return queries.astype(dtype), vectors.astype(dtype)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid = typed.where(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_bucket(n_buckets: int, name: str) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(n_buckets)).alias(name)


def _explode_buckets(n_buckets: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias(name)
