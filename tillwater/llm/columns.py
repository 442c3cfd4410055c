"""Helpers for adding result columns without colliding with arbitrary input column names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark regexes, whitespace is only the ASCII space and the controls from tab to carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return F.transform(F.array(value), body)[0]


def select_with_aliased_inputs(df: DataFrame, *derived_cols: Column) -> DataFrame:
    """Select the input columns under reserved aliases, followed by ``derived_cols``."""
    combined_df = df.select("*", *derived_cols)
    n_inputs = len(df.columns)
    return combined_df.toDF(
        *map(_input_alias, range(n_inputs)), *combined_df.columns[n_inputs:]
    )


def restore(
    aliased_df: DataFrame, input_df: DataFrame, *result_cols: str, **updates: Column
) -> DataFrame:
    """Undo ``select_with_aliased_inputs(input_df)`` and append ``result_cols``.

    Result columns replace input columns of the same name. ``updates`` provides new values for
    columns of ``input_df``; names not present in it are ignored.
    """
    replaced_names = {name.lower() for name in result_cols}
    restored_cols = (
        updates.get(name, F.col(_input_alias(index))).alias(name)
        for index, name in enumerate(input_df.columns)
        if name.lower() not in replaced_names
    )
    return aliased_df.select(*restored_cols, *result_cols)


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, replacing existing columns of the same name.

    The struct passes through a generator so Spark evaluates it once per row. With a plain
    projection, it would be inlined into every downstream filter that references one of its fields.
    """
    aliased_df = select_with_aliased_inputs(df, F.inline(F.array(struct_col)))
    return restore(aliased_df, df, *aliased_df.columns[len(df.columns) :])


def _input_alias(place: int) -> str:
    return f"_input_{place}"
