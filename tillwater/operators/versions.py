"""Deduplication and merge conditions for choosing between versions of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.compare import as_struct
from tillwater.operators.joins import (
    HASH_COLUMN,
    with_key_hash,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from tillwater.operators.skew import has_mostly_unique_keys
from tillwater.runtime import (
    fits_broadcast_threshold,
    materialize,
    get_shuffle_partitions,
)

_TAG = "_key_tag"


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    in_buckets: bool = False,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, using the other columns as tie-breakers.

    This uses an aggregate rather than a window: each task emits one row per key, so even a key
    with a billion versions does not skew the shuffle.

    With ``in_buckets``, the result is partitioned like a bucketed table and can be joined with or
    written to one without another shuffle. Key cardinality is checked first. Mostly unique keys
    are shuffled unsorted, which saves a sort and keeps a delivery's rows together for compression.
    """
    if in_buckets:
        if not has_mostly_unique_keys(rows, keys):
            return _latest(rows, keys, order_by)
        rows = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return _latest(with_key_hash(rows, keys), [HASH_COLUMN, *keys], order_by).drop(
        HASH_COLUMN
    )


def latest_in_place(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, for rarely updated rows next grouped by another key.

    Short key hashes are counted first. A row with a unique hash is its key's only version and can
    skip the shuffle; the remaining rows are shuffled and deduplicated on their full keys.
    """
    if fits_broadcast_threshold(rows):
        return latest_per_key(rows, keys, order_by)
    hashed_df = rows.withColumn(_TAG, F.hash(*keys))
    duplicate_hashes_df = hashed_df.groupBy(_TAG).count().where("count > 1")
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, duplicate_hashes_df, _TAG
    )
    return unique_df.drop(_TAG).unionByName(
        latest_per_key(candidates_df.drop(_TAG), keys, order_by)
    )


def validate_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize untrusted ``rows`` for upsert, raising ValueError on a null or duplicate key."""
    rows = materialize(rows)
    is_invalid = " OR ".join(["count > 1", *(f"{name} IS NULL" for name in keys)])
    if invalid_key := rows.groupBy(*keys).count().where(is_invalid).first():
        raise ValueError(
            f"an upsert takes one row per key, but got {invalid_key.asDict()}"
        )
    return rows


def former(column: str) -> str:
    """Return the alias used for the target row's ``column`` during a merge."""
    return f"_former_{column}"


def join_latest_with_stored(
    source_df: DataFrame, target_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Left join the latest source row per key to the target, aliasing its columns with ``former``.

    The deduplication and the join share one shuffle of the source, and target columns that the
    caller does not use are pruned. A large target is joined on the unhashed key, which is its
    bucketing column.
    """
    existing_df = prefilter_by_keys(target_df, source_df, [key]).selectExpr(
        key,
        *(
            f"{name} AS {former(name)}"
            for name in source_df.columns
            if name in target_df.columns
        ),
    )
    latest_df = latest_per_key(source_df, [key], order_by, in_buckets=True)
    return latest_df.join(
        (
            F.broadcast(existing_df)
            if fits_broadcast_threshold(target_df)
            else existing_df
        ),
        key,
        "left",
    )


def get_rows_to_upsert(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    or_equal: bool = False,
) -> DataFrame:
    """Return each key's latest source row if it is new or newer (or tied, with ``or_equal``)."""
    is_newer = f"{as_struct(order_by)} {'>=' if or_equal else '>'} {as_struct(map(former, order_by))}"
    joined_df = join_latest_with_stored(source_df, target_df, key, order_by)
    return joined_df.where(f"{former(key)} IS NULL OR {is_newer}")


def get_rows_to_insert(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one source row per key that is not yet in the target, for an insert-only merge."""
    deduplicated_df = source_df.dropDuplicates(list(keys))
    return deduplicated_df.join(
        prefilter_by_keys(target_df, source_df, keys), list(keys), "left_anti"
    )


def _latest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    sort_columns = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    latest_df = rows.groupBy(*keys).agg(
        F.expr(f"max({as_struct(sort_columns)}) AS _latest")
    )
    select_exprs = (
        name if name in keys else f"_latest.{name}" for name in rows.columns
    )
    return latest_df.selectExpr(*select_exprs)
