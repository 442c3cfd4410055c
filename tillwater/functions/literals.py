"""Format Python values as SQL literals and identifiers."""

from __future__ import annotations

from datetime import datetime


def quoted(value: str) -> str:
    """Return a SQL string literal with backslashes and single quotes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def timestamp_literal(value: datetime) -> str:
    """Return a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
