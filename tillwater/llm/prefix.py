"""Prefix sums and maxima over ordered groups of any size.

A plain window processes each group in a single task. Here rows are range-partitioned evenly, which
splits a large group across many partitions. Each partition is scanned independently, starting from
the aggregate of its group's preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwater.runtime import materialize


def with_prefix_sums(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **sums: str
) -> DataFrame:
    """For each ``name=column``, add the sum of that column over the group's preceding rows.

    Null keys form their own group and sort first. The order of tied rows is unspecified.
    """

    def add(carry: Column, local_sum: Column) -> Column:
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local_sum, F.lit(0))

    return _scan(df, group_cols, order_cols, sums, F.sum, add)


def with_prefix_maxima(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **maxima: str
) -> DataFrame:
    """Like ``with_prefix_sums``, but add the maximum preceding value, or null if there is none."""
    return _scan(df, group_cols, order_cols, maxima, F.max, F.greatest)


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    outputs: dict[str, str],
    agg_fn: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range bounds are sampled, so materialize to ensure both passes see the same partitions.
    ranged = df.repartitionByRange(*group_cols, *order_cols)
    partitioned = materialize(ranged.withColumn("_slice", F.spark_partition_id()))
    join_key = F.struct("_slice", *group_cols)

    partial_aggs = partitioned.groupBy("_slice", *group_cols).agg(
        *(agg_fn(column).alias(name) for name, column in outputs.items())
    )
    preceding_partitions = _preceding_rows_window(group_cols, ["_slice"])
    carries = partial_aggs.select(
        join_key.alias("_place"),
        F.struct(
            *(agg_fn(name).over(preceding_partitions).alias(name) for name in outputs)
        ).alias("_from"),
        F.count("*").over(preceding_partitions).alias("_earlier"),
    )
    # Only a partition's first group can start in an earlier partition, so this broadcasts at most
    # one row per partition.
    carry_lookup = F.broadcast(carries.where("_earlier > 0"))

    preceding_rows = _preceding_rows_window(["_slice", *group_cols], order_cols)
    results = (
        combine(F.col("_from")[name], agg_fn(column).over(preceding_rows)).alias(name)
        for name, column in outputs.items()
    )
    return partitioned.join(carry_lookup, join_key == F.col("_place"), "left").select(
        *df.columns, *results
    )


def _preceding_rows_window(group_cols: Sequence[str], order_cols: Sequence[str]):
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
