"""Slowly changing dimension (SCD) Type 2 history: each key's versions and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.compare import changed_columns, differs, as_struct
from tillwater.functions.literals import timestamp_literal
from tillwater.functions.times import OPEN_END
from tillwater.operators.joins import skew_safe_join
from tillwater.operators.ordered import OrderedGroups, group_and_sort
from tillwater.operators.versions import latest_per_key
from tillwater.runtime import materialize_if_expensive, union_all

INTERVAL_COLUMNS = {
    "effective_from": "timestamp_ntz",
    "effective_to": "timestamp_ntz",
    "is_current": "boolean",
}


@dataclass(frozen=True)
class Scd2History:
    """Operations on an SCD Type 2 dimension.

    Each key's versions are sorted ascending by ``time``, with ``ties`` as tie-breakers. In the
    history, ``time`` becomes ``effective_from``. ``attributes`` are the columns tracked for changes.
    """

    key: str
    time: str
    attributes: Sequence[str]
    ties: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """The key, attribute and validity columns used by consumers of the dimension."""
        return [self.key, *self.attributes, *INTERVAL_COLUMNS]

    def build(self, versions: DataFrame) -> DataFrame:
        """Build one history row per version. Equal timestamps produce zero-length intervals."""
        return _close_intervals(self._ordered(versions))

    def build_collapsed(self, versions: DataFrame) -> DataFrame:
        """Build the history, dropping unchanged versions and numbering the rest by ``version_no``."""
        attributes_expr = as_struct(self.attributes)
        with_previous = self._ordered(versions).previous(attributes_expr, "_before")
        numbered = with_previous.where(f"NOT ({attributes_expr} <=> _before)").position(
            "version_no"
        )
        return _close_intervals(numbered).drop("_before")

    def classify(self, history: DataFrame, versions: DataFrame) -> DataFrame:
        """Classify each key's latest version as new, stale, changed or unchanged."""
        return self._pair_with_current(history, versions).selectExpr(
            self.key,
            f"new.effective_from AS {self.time}",
            f"""CASE WHEN old IS NULL THEN 'new'
                     WHEN new.effective_from < old.effective_from THEN 'stale'
                     WHEN {differs("old", "new", self.attributes)} THEN 'changed'
                     ELSE 'unchanged' END AS change_type""",
            f"""if(old IS NULL, NULL, {changed_columns("old", "new", self.attributes)})
                AS changed_columns""",
        )

    def advance(self, history: DataFrame, versions: DataFrame) -> DataFrame:
        """Return the rows to upsert so that each key's latest version becomes current.

        A changed key yields its expired row and a new row; a new key yields only a new row.
        ``versions`` must include all of a key's versions so far, so that late-arriving data cannot
        replace newer data. Columns found only in ``history``, such as a row id, are null in new rows.
        """
        incoming_columns = self._dated(versions).columns
        expired_row = {name: f"old.{name}" for name in history.columns}
        expired_row |= {"effective_to": "new.effective_from", "is_current": "false"}
        new_row = {
            name: f"new.{name}" if name in incoming_columns else "NULL"
            for name in history.columns
        }
        new_row |= {"effective_to": timestamp_literal(OPEN_END), "is_current": "true"}
        row_structs = ", ".join(
            as_struct(f"{value} AS {name}" for name, value in row.items())
            for row in (expired_row, new_row)
        )
        pairs = self._pair_with_current(history, versions)
        changed_df = pairs.where(
            f"old IS NULL OR {differs('old', 'new', self.attributes)}"
        )
        return changed_df.selectExpr(f"inline(array({row_structs}))").where(
            f"{self.key} IS NOT NULL"
        )

    def close(self, history: DataFrame, expirations: DataFrame) -> DataFrame:
        """Return the rows to upsert to expire each key in ``expirations`` at its given time."""
        expiring_df = history.where("is_current").join(
            expirations.select(self.key, self.time), self.key
        )
        expiry_columns = {"effective_to": F.col(self.time), "is_current": F.lit(False)}
        return expiring_df.withColumns(expiry_columns).select(history.columns)

    def splice(self, history: DataFrame, versions: DataFrame) -> DataFrame:
        """Return the rows to upsert to merge all ``versions``, including late-arriving ones.

        The result contains the new rows and the existing rows whose intervals they shorten. Only
        keys with new versions are re-sorted. ``history`` must include the ``ties`` columns.
        """
        incoming_df = self._dated(versions)
        existing_df = history.withColumnsRenamed(
            {"effective_to": "_was_to", "is_current": "_was_last"}
        )
        affected_keys = materialize_if_expensive(
            incoming_df.select(self.key).distinct()
        )
        combined_df = union_all(
            [
                skew_safe_join(existing_df, affected_keys, self.key, "left_semi"),
                incoming_df,
            ]
        )
        # Sort the existing current row last among duplicates to avoid rewriting it unnecessarily.
        sort_columns = ["effective_from", *self.ties, "_was_last", "_was_to"]
        rebuilt_df = _close_intervals(
            group_and_sort(
                materialize_if_expensive(combined_df), [self.key], sort_columns
            )
        )
        changed_df = rebuilt_df.where(
            "NOT (effective_to <=> _was_to AND is_current <=> _was_last)"
        )
        return changed_df.select(history.columns)

    def audit(self, history: DataFrame) -> DataFrame:
        """Return one row with counts of keys, versions and keys failing each integrity check."""
        intervals = history.select(self.key, *INTERVAL_COLUMNS)
        ordered = group_and_sort(intervals, [self.key], list(INTERVAL_COLUMNS))
        lagged_df = ordered.previous("effective_to", "_last_end").rows()
        key_stats = lagged_df.groupBy(self.key).agg(
            F.expr("count(*) AS versions"),
            F.expr("count_if(is_current) AS current_rows"),
            F.expr("count_if(effective_from > _last_end) AS gaps"),
            F.expr("count_if(effective_from < _last_end) AS overlapping"),
        )
        return key_stats.selectExpr(
            "count(*) AS key_count",
            "coalesce(sum(versions), 0) AS version_count",
            "count_if(current_rows = 0) AS keys_without_current",
            "count_if(current_rows > 1) AS keys_with_several_current",
            "count_if(gaps > 0) AS keys_with_gaps",
            "count_if(overlapping > 0) AS keys_with_overlaps",
        )

    def _dated(self, versions: DataFrame) -> DataFrame:
        return versions.withColumnRenamed(self.time, "effective_from")

    def _ordered(self, versions: DataFrame) -> OrderedGroups:
        return group_and_sort(
            self._dated(versions), [self.key], ["effective_from", *self.ties]
        )

    def _pair_with_current(self, history: DataFrame, versions: DataFrame) -> DataFrame:
        """Left join each key's latest version (struct ``new``) to its current row (``old``)."""
        latest_df = latest_per_key(
            self._dated(versions), [self.key], ["effective_from", *self.ties]
        )
        current_df = history.where("is_current").selectExpr(
            self.key, "struct(*) AS old"
        )
        return latest_df.selectExpr(self.key, "struct(*) AS new").join(
            current_df, self.key, "left"
        )


def _close_intervals(versions: OrderedGroups) -> DataFrame:
    df = versions.following("effective_from", "_next").rows()
    return df.selectExpr(
        "*",
        f"coalesce(_next, {timestamp_literal(OPEN_END)}) AS effective_to",
        "_next IS NULL AS is_current",
    ).drop("_next")
