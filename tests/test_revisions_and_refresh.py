"""Revised bars, metrics refreshed from a day on, and the recorded layout of the bar store."""

import tempfile

import pytest

from builders import D, feed_df, ts
from candela.operators.current import bar_revisions

FIRST, SECOND, THIRD = (ts(f"2024-03-0{k} 21:00:00") for k in (4, 5, 6))


def row(ticker, close, volume, landed, day=D(2024, 3, 1)):
    return (day, close, close + 100, 1.0, close, volume, ticker, landed.day, landed)


def test_revised_bars_with_first_and_latest_values(spark):
    rows = [
        row("CHANGED", 10.0, 5, FIRST), row("CHANGED", 11.0, 5, SECOND),
        row("BACK", 10.0, 5, FIRST), row("BACK", 12.0, 5, SECOND), row("BACK", 10.0, 5, THIRD),
        row("SAME", 10.0, 5, FIRST), row("SAME", 10.0, 5, SECOND),
        row("NOVOLUME", 10.0, None, FIRST), row("NOVOLUME", 10.0, 7, THIRD),
        row("ONCE", 10.0, 5, FIRST), row("ONCE", 9.0, 5, FIRST),
    ]
    out = {r.Ticker: tuple(r)[2:] for r in bar_revisions(feed_df(spark, rows)).collect()}
    assert {k: (v[0], v[1], v[3], v[4]) for k, v in out.items()} == {
        "CHANGED": (10.0, 5, 11.0, 5),
        "BACK": (10.0, 5, 10.0, 5),
        "NOVOLUME": (10.0, None, 10.0, 7),
    }
