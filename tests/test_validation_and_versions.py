"""Validation rules and the choice of the current version of a bar."""

import datetime as dt

import pytest

from builders import bars_df, feed_df, ts
from candela.operators import current

BASE = (dt.date(2024, 1, 2), 10.0, 12.0, 9.0, 11.0, 100, "AAA")
INF = float("inf")
NAN = float("nan")


def _with(**changes):
    names = ["Date", "Open", "High", "Low", "Close", "Volume", "Ticker"]
    row = dict(zip(names, BASE))
    row.update(changes)
    return tuple(row[n] for n in names)


KEPT = [
    _with(),
    _with(Open=0.0),
    _with(High=INF),
    _with(Volume=None),
    _with(Volume=-5),
    _with(High=1.0, Low=5.0),
]
DROPPED = [
    _with(Date=None),
    _with(Ticker="aaa"),
    _with(Ticker="BRK.B"),
    _with(Ticker="A1"),
    _with(Ticker=""),
    _with(Ticker=None),
    _with(Ticker="AAA\n"),
    _with(Ticker=" AAA"),
    _with(Ticker="ＡＡＡ"),  # full-width letters, made up for the test
    _with(Low=-1.0),
    _with(Close=None),
    _with(Open=NAN),
]


@pytest.mark.parametrize("row", KEPT)
def test_row_is_kept(spark, row):
    assert current.valid_rows(bars_df(spark, [row])).count() == 1


@pytest.mark.parametrize("row", DROPPED)
def test_row_is_dropped(spark, row):
    assert current.valid_rows(bars_df(spark, [row])).count() == 0


def test_first_broken_rule_is_reported(spark):
    rows = [
        _with(Date=None, Ticker="bad", Close=None),
        _with(Ticker="bad", Close=None),
        _with(Close=None),
        _with(),
    ]
    got = sorted(
        (r.reject_reason for r in current.rejected_rows(bars_df(spark, rows)).collect())
    )
    assert got == ["date", "price", "ticker"]


def test_validation_is_idempotent(spark):
    df = bars_df(spark, KEPT + DROPPED)
    once = current.valid_rows(df)
    assert sorted(map(str, once.collect())) == sorted(map(str, current.valid_rows(once).collect()))


def _feed(rows):
    return [
        (d, o, h, lo, c, v, t, b, ts(f))
        for (d, o, h, lo, c, v, t, b, f) in rows
    ]


def test_latest_delivery_wins_then_tie_breaks(spark):
    d = dt.date(2024, 1, 2)
    rows = _feed(
        [
            (d, 1.0, 1.0, 1.0, 10.0, 5, "AAA", 1, "2024-01-02 21:00:00"),
            (d, 1.0, 1.0, 1.0, 12.0, 5, "AAA", 2, "2024-01-03 21:00:00"),
            (d, 1.0, 1.0, 1.0, 11.0, 9, "AAA", 3, "2024-01-03 21:00:00"),
            (d, 1.0, 1.0, 1.0, 12.0, None, "AAA", 4, "2024-01-03 21:00:00"),
            (d, 1.0, 1.0, 1.0, 99.0, 5, "AAA", 5, "2024-01-01 21:00:00"),
            (d, 1.0, 1.0, 1.0, -1.0, 5, "AAA", 6, "2024-01-09 21:00:00"),  # invalid
        ]
    )
    out = current.current_bars(feed_df(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0].Close, out[0].Volume, out[0].batch_id) == (12.0, 5, 2)


def test_known_at_never_removes_a_key(spark):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    rows = _feed(
        [
            (d1, 1.0, 1.0, 1.0, 10.0, 5, "AAA", 1, "2024-01-02 21:00:00"),
            (d2, 1.0, 1.0, 1.0, 11.0, 5, "AAA", 2, "2024-01-03 21:00:00"),
            (d1, 1.0, 1.0, 1.0, 10.5, 5, "AAA", 2, "2024-01-03 21:00:00"),
        ]
    )
    feed = feed_df(spark, rows)
    early = current.bars_as_known_at(feed, "2024-01-02 23:00:00Z").collect()
    late = current.bars_as_known_at(feed, "2024-01-04 00:00:00Z").collect()
    assert [(r.Date, r.Close) for r in early] == [(d1, 10.0)]
    assert sorted((r.Date, r.Close) for r in late) == [(d1, 10.5), (d2, 11.0)]


def test_dedup_keeps_conflicts_and_treats_nan_as_equal(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (d, 10.0, 10.0, 10.0, 10.0, None, "AAA"),
        (d, 10.0, 10.0, 10.0, 10.0, None, "AAA"),
        (d, NAN, 10.0, 10.0, 10.0, 1, "AAA"),
        (d, NAN, 10.0, 10.0, 10.0, 1, "AAA"),
        (d, 10.0, 10.0, 10.0, 13.0, None, "AAA"),
    ]
    out = current.dedup_rows(bars_df(spark, rows))
    assert out.count() == 3
    assert current.dedup_rows(out).count() == 3


def test_key_conflicts_counts_versions_and_deliveries(spark):
    d = dt.date(2024, 1, 1)
    rows = _feed(
        [
            (d, 1.0, 1.0, 1.0, 10.0, None, "AAA", 1, "2024-01-01 21:00:00"),
            (d, 1.0, 1.0, 1.0, 10.0, None, "AAA", 2, "2024-01-02 21:00:00"),
            (d, 1.0, 1.0, 1.0, 11.0, None, "AAA", 3, "2024-01-03 21:00:00"),
            (d, 1.0, 1.0, 1.0, 10.0, None, "BBB", 1, "2024-01-01 21:00:00"),
            (d, 1.0, 1.0, 1.0, 10.0, None, "BBB", 1, "2024-01-01 21:00:00"),
        ]
    )
    out = current.key_conflicts(feed_df(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.Ticker, r.versions, r.deliveries, r.min_close, r.max_close) == ("AAA", 2, 3, 10.0, 11.0)
