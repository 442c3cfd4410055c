"""SQL expressions for splitting raw CSV lines into fields and casting them to their types.

Spark's casts are more lenient than the source formats: "2025" would parse as January 1 and "1e3"
as a price. A string is therefore cast only if it matches the expected format, and is null otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from tillwater.functions.compare import ascii_lower
from tillwater.functions.literals import quoted

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d+)?"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)?"

_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": DECIMAL_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}
_QUOTED_FIELD = r'"(?:[^"\\]|\\.)*+"'


def parse(expr: str, sql_type: str) -> str:
    """Cast the string ``expr`` to ``sql_type``, or null if malformed, invalid or out of range.

    Surrounding spaces are ignored, decimals rounded to scale and times truncated to microseconds.
    """
    if sql_type == "string":
        return expr
    if sql_type == "date":
        return f"CAST({parse(expr, 'timestamp_ntz')} AS date)"
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    return rf"if({expr} RLIKE r'\A *{pattern} *\z', try_cast(trim({expr}) AS {sql_type}), NULL)"


def split_fields(line: str) -> str:
    """Split a CSV line with any number of fields into an array.

    Double quotes may enclose a field; inside them a backslash escapes a quote or a backslash.
    """
    fields = f"regexp_extract_all(concat({line}, ','), r'(?s)({_QUOTED_FIELD}|[^,]*),')"
    unquoted = rf"""if(
        field RLIKE r'(?s)\A{_QUOTED_FIELD}\z',
        regexp_replace(substr(field, 2, length(field) - 2), r'\\(["\\])', '$1'),
        field)"""
    return f"""if(
        contains({line}, '"'), transform({fields}, field -> {unquoted}), split({line}, ','))"""


def parse_header(line: str) -> str:
    """Parse a header line into lowercase column names."""
    return split_fields(ascii_lower(line))


def header_matches(header: str, columns: Iterable[str]) -> str:
    """Check whether the ``header`` array equals ``columns`` exactly; false if it is null."""
    return f"{header} <=> array({', '.join(map(quoted, columns))})"


def field_at(fields: str, position: int | str) -> str:
    """Get the field at a 1-based position, or null if it is empty or missing."""
    return f"nullif(get({fields}, CAST({position} AS int) - 1), '')"
