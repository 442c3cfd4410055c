"""Skew detection: find hot keys with too many rows for one task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.runtime import fits_broadcast_threshold, get_shuffle_partitions

# Slices are hash-partitioned, so keep them small enough for one task to handle several.
SLICES_PER_PARTITION = 8
SAMPLED_ROWS_PER_SLICE = 20
# Below this many rows per key, map-side aggregation costs more than it saves.
MIN_ROWS_PER_KEY_TO_COMBINE = 1.5


def get_slice_count(df: DataFrame) -> int:
    """Return the target number of slices for the whole DataFrame."""
    return SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Return a sample sized by the number of shuffle partitions rather than by data volume.

    Sampling only affects how work is distributed across tasks, never the results.
    """
    sample_size = SAMPLED_ROWS_PER_SLICE * get_slice_count(df)
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)


def estimate_slices_per_key(df: DataFrame, key: str) -> str | None:
    """Return SQL for the number of slices each ``key`` value needs, or None if each fits in one.

    Counts are rounded up to powers of two to keep the expression short. Their sum over all hot
    keys is at most about twice ``get_slice_count``, regardless of data volume.
    """
    if fits_broadcast_threshold(df):
        return None
    sample_df = sample_for_skew(df.select(key)).selectExpr(f"xxhash64({key}) AS hash")
    hot_counts_df = (
        sample_df.groupBy("hash").count().where(f"count > {SAMPLED_ROWS_PER_SLICE}")
    )
    hashes_by_slice_count = defaultdict(list)
    for key_hash, count in sorted(hot_counts_df.collect()):
        hashes_by_slice_count[2 ** ceil(log2(count / SAMPLED_ROWS_PER_SLICE))].append(
            f"{key_hash}L"
        )
    cases = (
        f"WHEN xxhash64({key}) IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_slice_count.items()
    )
    return f"CASE {' '.join(cases)} ELSE 1 END" if hashes_by_slice_count else None


def has_mostly_unique_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``df`` is too large to broadcast and has mostly unique, unskewed ``keys``."""
    if fits_broadcast_threshold(df):
        return False
    hashes_df = df.select(F.xxhash64(*keys).alias("key"))
    row_count, key_count = hashes_df.agg(
        F.count("*"), F.approx_count_distinct("key")
    ).first()
    return (
        row_count < MIN_ROWS_PER_KEY_TO_COMBINE * key_count
        and estimate_slices_per_key(hashes_df, "key") is None
    )
