"""SQL expressions for wall-clock timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` literal, dropping any time zone."""
    return f"TIMESTAMP_NTZ '{dt.replace(tzinfo=None).isoformat(' ')}'"
