"""Skew-safe window functions for groups that may be too large for one task.

A standard window sorts each group in a single task. Here a skewed group is range-partitioned into
slices using sampled boundaries, and the window runs within each slice. Values that cross slice
boundaries come from one summary row per slice, which is broadcast and joined back to the rows.
Skewed groups are split off and materialized once; all other groups use a standard window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.compare import as_struct
from tillwater.operators.skew import SAMPLED_ROWS_PER_SLICE, sample_for_skew
from tillwater.runtime import fits_broadcast_threshold, materialize, union_all

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows created by ``group_and_sort``. Chained operations share one shuffle.

    ``light`` holds the rows of non-skewed groups. If any groups are skewed, ``heavy`` holds their
    rows and ``slices`` lists their slices.
    """

    light: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    heavy: DataFrame | None = None
    slices: DataFrame | None = None

    def previous(self, value: str, output_column: str) -> OrderedGroups:
        """Add the last non-null ``value`` among the preceding rows of the group."""
        return self._add(
            output_column,
            inside=f"last({value}, true)",
            summary=f"max_by({value}, {as_struct(self._sliced_order)})",
            outside="last(_summary, true)",
            combine="coalesce(_inside, _outside)",
            frame=_PRECEDING_ROWS_FRAME,
            summarised=f"{value} IS NOT NULL",
        )

    def following(self, value: str, output_column: str) -> OrderedGroups:
        """Add the next row's ``value``, which must be non-null. A group's last row gets null."""
        return self._add(
            output_column,
            inside=f"lead({value})",
            summary=f"min_by({value}, {as_struct(self._sliced_order)})",
            outside="lead(_summary) IGNORE NULLS",
            combine="coalesce(_inside, _outside)",
        )

    def greatest_before(self, value: str, output_column: str) -> OrderedGroups:
        """Add the maximum ``value`` over the preceding rows of the group."""
        return self._add(
            output_column,
            inside=f"max({value})",
            summary=f"max({value})",
            outside="max(_summary)",
            combine="greatest(_inside, _outside)",
            frame=_PRECEDING_ROWS_FRAME,
        )

    def position(self, output_column: str) -> OrderedGroups:
        """Add the 1-based row number within the group."""
        return self._add(
            output_column,
            inside="count(*)",
            summary="count(*)",
            outside="sum(_summary)",
            combine="1 + _inside + coalesce(_outside, 0)",
            frame=_PRECEDING_ROWS_FRAME,
        )

    def where(self, condition: str) -> OrderedGroups:
        """Filter by ``condition``; subsequent operations see only the matching rows."""
        skewed_df = None if self.heavy is None else self.heavy.where(condition)
        return replace(self, light=self.light.where(condition), heavy=skewed_df)

    def rows(self) -> DataFrame:
        if self.heavy is None:
            return self.light
        return self.light.unionByName(self.heavy.drop("_slice", "_copy"))

    @property
    def _sliced_order(self) -> list[str]:
        return [*self.order, "_copy"]

    def _add(
        self,
        output_column: str,
        inside: str,
        summary: str,
        outside: str,
        combine: str,
        frame: str = "",
        summarised: str = "true",
    ) -> OrderedGroups:
        """Combine a per-slice window (``inside``) with one over slice summaries (``outside``)."""
        window_expr = (
            f"{inside} {_over_clause(self.keys, self.order, frame)} AS _inside"
        )
        non_skewed_df = self.light.selectExpr("*", window_expr, "NULL AS _outside")
        non_skewed_df = non_skewed_df.selectExpr(
            *self.light.columns, f"{combine} AS {output_column}"
        )
        if self.heavy is None:
            return replace(self, light=non_skewed_df)

        slice_keys = [*self.keys, "_slice"]
        summaries_df = (
            self.heavy.where(summarised)
            .groupBy(slice_keys)
            .agg(F.expr(f"{summary} AS _summary"))
        )
        # Left join: a slice with no summary of its own still needs those of its neighbours.
        cross_slice_df = self.slices.join(summaries_df, slice_keys, "left").selectExpr(
            *slice_keys,
            f"{outside} {_over_clause(self.keys, ['_slice'], frame)} AS _outside",
        )
        window_expr = (
            f"{inside} {_over_clause(slice_keys, self._sliced_order, frame)} AS _inside"
        )
        # One row per slice, bounded by the sample size. Materialize to avoid doubling the plan.
        cross_slice_df = F.broadcast(materialize(cross_slice_df))
        skewed_df = self.heavy.selectExpr("*", window_expr).join(
            cross_slice_df, slice_keys, "left"
        )
        skewed_df = skewed_df.selectExpr(
            *self.heavy.columns, f"{combine} AS {output_column}"
        )
        return replace(self, light=non_skewed_df, heavy=skewed_df)


def group_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    like: DataFrame | None = None,
) -> OrderedGroups:
    """Group ``df`` by the non-null ``keys`` and sort each group by ``order_by``, nulls first.

    If ``df`` is expensive to compute, pass a plain scan with a similar key distribution as
    ``like``; it is sampled for skew instead.
    """
    profile_df = df if like is None else like
    if fits_broadcast_threshold(profile_df):
        return OrderedGroups(df, keys, order_by)

    sample_df = sample_for_skew(profile_df.select(*keys))
    hot_counts_df = materialize(
        sample_df.groupBy(*keys).count().where(f"count >= {SAMPLED_ROWS_PER_SLICE}")
    )
    if hot_counts_df.isEmpty():
        return OrderedGroups(df, keys, order_by)

    hot_keys_df = F.broadcast(hot_counts_df.select(*keys))
    # A row ID lets boundaries fall between tied rows; materializing keeps it stable across passes.
    skewed_df = df.join(hot_keys_df, list(keys), "left_semi")
    total_order = [*order_by, "_copy"]
    skewed_df = materialize(
        skewed_df.withColumn("_copy", F.monotonically_increasing_id())
    )
    split_points_df = _compute_slice_boundaries(skewed_df, keys, total_order)
    boundaries_df = materialize(
        hot_counts_df.select(*keys).join(split_points_df, list(keys), "left")
    )
    (max_boundaries,) = boundaries_df.selectExpr(
        "max(coalesce(array_size(_cuts), 0))"
    ).first()

    sliced_df = skewed_df.join(F.broadcast(boundaries_df), list(keys)).selectExpr(
        "*", "0 AS _slice"
    )
    # Binary search for the number of boundaries at or before the row, one bit per step.
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        reached_boundary = (
            f"get(_cuts, _slice + {step - 1}) <= {as_struct(total_order)}"
        )
        sliced_df = sliced_df.withColumn(
            "_slice", F.expr(f"_slice + if({reached_boundary}, {step}, 0)")
        )
    slices_df = boundaries_df.selectExpr(
        *keys, "explode(sequence(0, coalesce(array_size(_cuts), 0))) _slice"
    )
    non_skewed_df = df.join(hot_keys_df, list(keys), "left_anti").select(df.columns)
    return OrderedGroups(
        non_skewed_df, keys, order_by, sliced_df.drop("_cuts"), slices_df
    )


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_time: str,
    valid_from: str,
    output_column: str,
    like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Add a struct column with the key's latest version where ``valid_from <= event_time``.

    ``versions_df`` must have one row per key and timestamp. Both inputs are unioned and sorted
    into one timeline, so a row is only ever paired with its matching version. ``like`` provides
    cheap sampling proxies for both inputs, as in ``group_and_sort``.
    """

    def build_timeline(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return union_all(
            [
                right_df.selectExpr(
                    key, f"{valid_from} AS _time", "0 AS _side", "struct(*) AS _version"
                ),
                left_df.selectExpr(
                    key, f"{event_time} AS _time", "1 AS _side", "struct(*) AS _row"
                ),
            ]
        )

    profile_df = build_timeline(*like) if like else None
    groups = group_and_sort(
        build_timeline(df, versions_df), [key], ["_time", "_side"], profile_df
    )
    return (
        groups.previous("_version", output_column)
        .rows()
        .where("_side = 1")
        .select("_row.*", output_column)
    )


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return, for each skewed group, the sorted ``order_by`` values at which a new slice begins."""
    sample_df = sample_for_skew(df.select(*keys, *order_by))
    ranked_df = sample_df.selectExpr(
        "*", f"row_number() {_over_clause(keys, order_by)} AS _rank"
    )
    split_points_df = ranked_df.where(f"_rank % {SAMPLED_ROWS_PER_SLICE} = 0")
    return split_points_df.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list({as_struct(order_by)})) AS _cuts")
    )


def _over_clause(keys: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} {frame})"
    )
