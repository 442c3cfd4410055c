"""Conform DataFrames to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], fill_missing: bool = False
) -> DataFrame:
    """Select and cast ``columns`` in the declared order, matching names case-insensitively.

    Extra columns are dropped. Missing columns raise an error, or are null with ``fill_missing``.
    """
    available_columns = (
        {name.lower() for name in df.columns} if fill_missing else columns
    )
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in available_columns else 'NULL'} AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
    )
