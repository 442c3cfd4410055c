"""Referential integrity checks against parent tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillwater.functions.literals import quoted
from tillwater.operators.joins import skew_safe_join
from tillwater.operators.versions import get_rows_to_insert
from tillwater.runtime import fits_broadcast_threshold, materialize

MISSING_PARENTS_COLUMN = "_missing_parents"
IS_ORPHAN = f"size({MISSING_PARENTS_COLUMN}) > 0"
ORPHAN_COLUMNS = {"error_type": "string", "error_reason": "string"}


def with_missing_parents(
    df: DataFrame, parents: Mapping[str, DataFrame], source_df: DataFrame | None = None
) -> DataFrame:
    """Add ``_missing_parents``, an array with one error reason per missing parent.

    ``parents`` maps an error reason to the parent's distinct keys: one column, named as in ``df``.
    Flagging instead of filtering yields valid rows and orphans in a single pass. If ``df`` is a
    subset of a plain scan, pass that scan as ``source_df`` to use it for hot key detection.
    """
    profile_df = df if source_df is None else source_df
    flagged_df = df
    reason_exprs = ["CAST(array() AS array<string>)"]
    for reason, parent_keys_df in parents.items():
        (key,) = parent_keys_df.columns
        lookup_df = parent_keys_df
        parent_exists = f"_listed_{key}"
        if not fits_broadcast_threshold(parent_keys_df):
            # Look up the few missing keys instead; the anti-join avoids shuffling the parent.
            lookup_df = materialize(
                get_rows_to_insert(profile_df.select(key), parent_keys_df, [key])
            )
            parent_exists = f"{key} IS NOT NULL AND _listed_{key} IS NULL"
        lookup_df = lookup_df.selectExpr(key, f"true AS _listed_{key}")
        flagged_df = skew_safe_join(flagged_df, lookup_df, key, like=profile_df)
        reason_exprs.append(f"if({parent_exists}, array(), array({quoted(reason)}))")
    return flagged_df.selectExpr(
        *df.columns, f"concat({', '.join(reason_exprs)}) AS {MISSING_PARENTS_COLUMN}"
    )


def build_orphan_errors(flagged_df: DataFrame) -> DataFrame:
    """Return one error record per flagged row and missing parent."""
    errors_df = flagged_df.selectExpr(
        "*",
        "'REFERENTIAL_INTEGRITY' AS error_type",
        f"explode({MISSING_PARENTS_COLUMN}) AS error_reason",
    )
    return errors_df.drop(MISSING_PARENTS_COLUMN)
