"""SQL expressions for comparing and hashing rows and values."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

# Used to serialize a row before hashing. Stored record IDs depend on both values.
FINGERPRINT_SEPARATOR = "||"
FINGERPRINT_NULL = "<NULL>"


def as_struct(columns: Iterable[str]) -> str:
    """Build a struct of the columns. Structs sort by field, nulls first, strings by code point."""
    return f"struct({', '.join(columns)})"


def fingerprint(columns: Iterable[str]) -> str:
    """Compute the hex SHA-256 hash of the columns, cast to strings and concatenated."""
    exprs = ", ".join(
        f"coalesce(CAST({name} AS string), '{FINGERPRINT_NULL}')" for name in columns
    )
    return f"sha2(concat_ws('{FINGERPRINT_SEPARATOR}', {exprs}), 256)"


def differs(old: str, new: str, columns: Iterable[str]) -> str:
    """Check whether two structs or aliased DataFrames differ in any of the columns (null-safe)."""
    return (
        "NOT ("
        + " AND ".join(f"{old}.{name} <=> {new}.{name}" for name in columns)
        + ")"
    )


def changed_columns(old: str, new: str, columns: Iterable[str]) -> str:
    """List the changed column names as a comma-separated string, empty if none changed."""
    exprs = ", ".join(
        f"if({old}.{name} <=> {new}.{name}, NULL, '{name}')" for name in columns
    )
    return f"concat_ws(',', {exprs})"


def ascii_lower(expr: str) -> str:
    """Lowercase ASCII letters only. Unlike ``lower``, this is locale-independent."""
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_text(expr: str) -> str:
    """Normalize a value for comparison by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(f"trim(CAST({expr} AS string))")
