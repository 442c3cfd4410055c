"""Time arithmetic that doesn't depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

# Sentinels: the watermark before a source's first load, and the end of a current SCD2 version.
INITIAL_WATERMARK = datetime(1900, 1, 1)
OPEN_END = datetime(9999, 12, 31)


def seconds_between(start: str, end: str) -> str:
    """Compute elapsed seconds with microsecond precision."""
    return f"CAST({end} - {start} AS decimal(18,6))"


def seconds_to_hours(seconds: str) -> str:
    """Convert seconds to fractional hours."""
    return f"CAST({seconds} AS double) / 3600"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(CAST({timestamp} AS date), 'MM')"
