"""Per-bar price arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def daily_change(open_: str = "Open", close: str = "Close") -> Column:
    """Open-to-close move in percent; NULL when Open is 0 (never inf or NaN)."""
    o = F.col(open_)
    return F.when(o != 0, (F.col(close) - o) / o * 100.0)


def daily_range(high: str = "High", low: str = "Low") -> Column:
    """High minus Low; negative or infinite when the bar itself is inconsistent."""
    return F.col(high) - F.col(low)
