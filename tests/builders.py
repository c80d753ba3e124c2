"""Small hand-made bar tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from candela.schema import BAR_SCHEMA, FEED_SCHEMA

D = dt.date


def bars_df(spark, rows):
    """Rows of (Date, Open, High, Low, Close, Volume, Ticker)."""
    return spark.createDataFrame(rows, BAR_SCHEMA)


def feed_df(spark, rows):
    """Rows of (Date, Open, High, Low, Close, Volume, Ticker, batch_id, fetched_at)."""
    return spark.createDataFrame(rows, FEED_SCHEMA)


def closes(spark, ticker, values, start=D(2024, 1, 1)):
    """One bar per value on consecutive days; every price equals the close."""
    rows = []
    for i, c in enumerate(values):
        c = float(c)
        rows.append((start + dt.timedelta(days=i), c, c, c, c, 100, ticker))
    return rows


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)
