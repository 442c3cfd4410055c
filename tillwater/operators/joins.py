"""Equi-joins optimized for large inputs, skewed keys and ids with a common prefix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.operators.skew import estimate_slices_per_key
from tillwater.runtime import fits_broadcast_threshold, materialize

HASH_COLUMN = "_hash"

# Maximum Bloom filter size in 64-bit words, regardless of key count, and the bits set per key.
SIEVE_WORDS, _SIEVE_BITS = 1 << 22, 3


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash of ``keys`` to use as the leading grouping or join key.

    This speeds up sorting without changing results. Spark's fast prefix comparison uses only the
    first eight bytes of the first key. Ids such as "ORD-1000000001" share those bytes, but their
    hashes do not.
    """
    return df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS {HASH_COLUMN}")


def join_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, using their hash as the leading join key. See ``with_key_hash``."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"{mismatched_keys} must have the same type on both sides, or their hashes differ"
        )
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(right_keys.values())})"
    ]
    conditions += [f"{key} = {right_key}" for key, right_key in right_keys.items()]
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), F.expr(" AND ".join(conditions)), how
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``batch_df`` if only the batch is small enough to broadcast.

    Spark cannot broadcast the preserved side of an outer or anti join, so it would shuffle the
    whole table to merge a few rows. With prefiltering, the full table is only scanned.
    """
    if fits_broadcast_threshold(df) or not fits_broadcast_threshold(batch_df):
        return df
    return df.join(F.broadcast(batch_df.select(*keys)), list(keys), "left_semi")


def prefilter_with_bloom(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prefilter like ``prefilter_by_keys`` for a batch of any size, allowing false positives.

    A large batch is broadcast as a Bloom filter of bounded size. The false positive rate is 1% at
    20 million keys and increases beyond that.
    """
    if fits_broadcast_threshold(df) or fits_broadcast_threshold(batch_df):
        return prefilter_by_keys(df, batch_df, [key])
    return split_by_bloom_filter(df, batch_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, batch_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may and cannot match ``batch_df``."""
    word_index = f"pmod(xxhash64({key}), {SIEVE_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, hash({key}, {seed}) & 63)" for seed in range(_SIEVE_BITS)
    )
    bloom_filter = batch_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    may_match = F.expr(f"{word_index} = _word AND (_bits | {bit_mask}) = _bits")
    candidates = df.join(F.broadcast(bloom_filter), may_match, "left_semi")
    return candidates, df.join(F.broadcast(bloom_filter), may_match, "left_anti")


def filter_by_values(
    df: DataFrame, values_df: DataFrame, unique: bool = False
) -> DataFrame:
    """Filter ``df`` to the distinct values in ``values_df``, avoiding a shuffle of unmatched rows.

    A ``unique`` column needs no salting and is joined directly, using the table's bucketing if any.
    """
    (key,) = values_df.columns
    if fits_broadcast_threshold(values_df):
        return df.join(F.broadcast(values_df), key, "left_semi")
    if unique:
        return df.join(values_df.hint("shuffle_hash"), key, "left_semi")
    return skew_safe_join(
        materialize(prefilter_with_bloom(df, values_df, key)),
        values_df,
        key,
        "left_semi",
    )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to ``lookup_df``, which has one row per ``key``.

    The lookup table is broadcast if it is known to be small. Otherwise both sides are shuffled.
    Each hot key is salted across a number of tasks based on its frequency, and its lookup row is
    replicated for each salt value.

    ``how`` is inner, left, left_semi or left_anti. Detecting hot keys scans the key column twice.
    If ``df`` is expensive to compute, pass a plain scan with a similar key distribution as ``like``.
    """
    if fits_broadcast_threshold(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    salt_count_expr = estimate_slices_per_key(df if like is None else like, key)
    if salt_count_expr is None:
        return join_by_key(df, lookup_df, [key], how)

    # Salt by partition id: unlike a random salt, it is stable across task retries, and unlike a
    # row hash, it also spreads out duplicate rows.
    salted_df = df.selectExpr("*", f"spark_partition_id() % {salt_count_expr} AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return join_by_key(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")
