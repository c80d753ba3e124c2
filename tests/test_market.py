"""Periods, gaps, breadth, trades, track records, risk and sources compared, with values worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from builders import D, bars_df, closes, feed_df, ts
from candela.operators import indicators as ind
from candela.operators import market, sources_compared, stats, strategy

CSV = "file_name string, line_no long, Date date, Open double, High double, Low double, Close double, Volume long, Ticker string"


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_weeks_run_across_the_end_of_a_year_and_months_do_not(spark):
    rows = [
        (D(2025, 1, 3), 7.0, 8.0, 6.0, 7.5, None, "AAA"),
        (D(2024, 12, 30), 5.0, 9.0, 5.0, 6.0, 10, "AAA"),
        (D(2024, 12, 31), 6.0, 7.0, 4.0, 7.0, 20, "AAA"),
        (D(2025, 1, 6), 7.0, 7.0, 7.0, 7.0, None, "AAA"),
    ]
    bars = bars_df(spark, rows)
    assert rows_of(market.period_bars(bars, "week"), "period_start") == [
        ("AAA", D(2024, 12, 30), 5.0, 9.0, 4.0, 7.5, 30, 3),
        ("AAA", D(2025, 1, 6), 7.0, 7.0, 7.0, 7.0, 0, 1),
    ]
    assert rows_of(market.period_bars(bars), "period_start") == [
        ("AAA", D(2024, 12, 1), 5.0, 9.0, 4.0, 7.0, 30, 2),
        ("AAA", D(2025, 1, 1), 7.0, 8.0, 6.0, 7.0, 0, 2),
    ]
    with pytest.raises(ValueError, match="period"):
        market.period_bars(bars, "year")


def test_gaps_and_bars_add_up_to_market_days(spark):
    # No ticker trades on the 3rd, so that isn't a market day.
    every = [D(2024, 1, k) for k in (1, 2, 4, 5, 8, 9)]
    days = {"AAA": every, "BBB": [every[0], every[3], every[4]], "CCC": [every[1], every[3], every[5]], "ONE": [every[2]]}
    bars = bars_df(spark, [(day, 1.0, 1.0, 1.0, 1.0, 1, t) for t, own in days.items() for day in own])
    gaps = rows_of(market.trading_gaps(bars, bars), "Ticker", "gap_start")
    assert gaps == [("BBB", every[1], every[2], 2), ("CCC", every[2], every[2], 1), ("CCC", every[4], every[4], 1)]
    for t, own in days.items():
        missing = sum(g[3] for g in gaps if g[0] == t)
        assert len(own) + missing == every.index(own[-1]) - every.index(own[0]) + 1


def test_breadth_of_each_day(spark):
    rows = closes(spark, "UPP", [10, 11]) + closes(spark, "DWN", [10, 5]) + closes(spark, "FLT", [3, 3])
    rows += closes(spark, "ZER", [0, 4]) + closes(spark, "NEW", [1], D(2024, 1, 2))
    first, second = rows_of(market.market_breadth(bars_df(spark, rows)), "Date")
    assert first == (D(2024, 1, 1), 4, 0, 0, 0, 0, None)
    assert second[:6] == (D(2024, 1, 2), 5, 2, 1, 1, 2)
    assert second[6] == pytest.approx((0.1 - 0.5 + 0) / 3)


def test_trades_open_and_close_with_the_averages(spark):
    # With equal closes the averages are equal. 20 lifts the short one above the long one, the second 1 takes it below, 50 above again.
    bars = bars_df(spark, closes(spark, "AAA", [10] * 5 + [20, 10, 1, 1, 50]) + closes(spark, "FLT", [5] * 9) + closes(spark, "DWN", [9, 8, 7, 6, 5, 4, 3]))
    assert rows_of(strategy.crossover_trades(bars), "entry_date") == [
        ("AAA", D(2024, 1, 6), 20.0, D(2024, 1, 9), 1.0, pytest.approx(-0.95)),
        ("AAA", D(2024, 1, 10), 50.0, None, None, None),
    ]


def test_lists_count_tickers_from_the_day_after_they_joined(spark):
    bars = bars_df(spark, closes(spark, "AAA", [10, 11, 11, 22]) + closes(spark, "BBB", [10, 20, 0, 5]))
    entries = [("L", "AAA", 1), ("L", "AAA", 3), ("L", "BBB", 2), ("L", "BBB", 2), ("L", "aaa", 1), ("M", "GONE", 1)]
    lists = spark.createDataFrame([(n, t, D(2024, 1, k)) for n, t, k in entries], "list_name string, Ticker string, added_on date")
    # BBB falls to 0 on the third day and has no return on the fourth.
    assert rows_of(strategy.list_performance(bars, lists), "Date") == [
        ("L", D(2024, 1, 2), 1, pytest.approx(0.1), pytest.approx(1.1)),
        ("L", D(2024, 1, 3), 2, pytest.approx(-0.5), pytest.approx(0.55)),
        ("L", D(2024, 1, 4), 1, pytest.approx(1.0), pytest.approx(1.1)),
    ]


def test_groups_of_an_indicator_and_their_later_returns(spark):
    rows = [(D(2024, 1, 1 + k), 1.0, 1.0, 1.0, float(c), 1, t) for t, own in {"AAA": [1, 2], "BBB": [1, 3], "CCC": [2, 1], "ZER": [0, 1]}.items() for k, c in enumerate(own)]
    value = {"AAA": 5.0, "BBB": 5.0000000001, "CCC": 7.0, "ZER": 1.0}
    metrics = bars_df(spark, rows).join(spark.createDataFrame(list(value.items()), "Ticker string, score double"), "Ticker")
    # Two of three tickers share the lowest value; ZER has no return.
    assert rows_of(strategy.indicator_backtest(metrics, "score", 1), "bucket") == [
        (D(2024, 1, 1), 1, 2, pytest.approx(1.5)), (D(2024, 1, 1), 7, 1, pytest.approx(-0.5))
    ]


def test_risk_of_a_ticker_beside_its_benchmark(spark):
    market_closes = [100, 110, 99, 108.9, 108.9]
    bars = closes(spark, "MKT", market_closes) + closes(spark, "TWO", [100, 120, 96, 115.2, 115.2]) + closes(spark, "ZER", [0, 0])
    out = {r.Ticker: r for r in strategy.risk_report(bars_df(spark, bars), "2024-01-02", "2024-12-31", "MKT").collect()}
    two = out["TWO"]
    assert (two.n, two.trough_date) == (4, D(2024, 1, 3))
    assert (two.bad_day, two.beta, two.max_drawdown) == (pytest.approx(-0.2), pytest.approx(2.0), pytest.approx(-0.2))
    assert out["MKT"].beta == pytest.approx(1.0)
    assert tuple(out["ZER"])[1:] == (0, None, None, None, None)


def test_files_complete_the_feed_but_never_change_it(spark):
    day, landed = D(2024, 3, 1), ts("2024-03-02 21:00:00")
    feed = feed_df(spark, [(day, 1.0, 1.0, 1.0, 1.0, None, "FED", 1, landed), (day, -1.0, 1.0, 1.0, 1.0, 5, "BAD", 1, landed)])
    files = [("b", 2, "FED", 9.0), ("a", 9, "BAD", 2.0), ("b", 1, "BAD", 3.0), ("b", 2, "BAD", 4.0), ("c", 1, "BAD", None), ("c", 1, "low", 5.0)]
    files = spark.createDataFrame([(f, n, day, c, c, c, c, None, t) for f, n, t, c in files], CSV)
    out = rows_of(sources_compared.backfill(feed, files), "Ticker")
    assert out == [(day, 4.0, 4.0, 4.0, 4.0, None, "BAD", "csv"), (day, 1.0, 1.0, 1.0, 1.0, None, "FED", "feed")]


def test_contradictions_between_sources(spark):
    day = D(2024, 3, 1)

    def source(**closes_and_volumes):
        return bars_df(spark, [(day, 1.0, 1.0, 1.0, c, v, t) for t, (c, v) in closes_and_volumes.items()])

    a = source(SAME=(5.0, 1), NEAR=(5.0, 1), CLOSE=(5.0, 1), VOLUME=(5.0, 1), ALONE=(5.0, 1))
    b = source(SAME=(5.0, 1), NEAR=(5.000001, 1), CLOSE=(5.1, 1), VOLUME=(5.0, None))
    out = rows_of(sources_compared.reconcile({"a": (a, []), "b": (b, []), "c": (source(CLOSE=(5.0, 1)), [])}), "Ticker")
    assert out == [("CLOSE", day, 5.0, 5.1, 5.0, 1, 1, 1), ("VOLUME", day, 5.0, 5.0, None, 1, None, None)]


def test_correlation_over_several_blocks_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(stats, "BLOCK", 4)
    rng = np.random.default_rng(1)
    names = ["T" + chr(65 + k) for k in range(13)]
    values = rng.normal(100, 5, (13, 40)).round(3)
    values[11] = 0.1
    values[12, :] = 1e6 + rng.normal(0, 1e-3, 40)
    traded = rng.random((13, 40)) < 0.7
    traded[5, 20:], traded[6, :20] = False, False
    days = [D(2024, 1, 1) + dt.timedelta(days=k) for k in range(40)]
    rows = [(days[j], 1.0, 1.0, 1.0, float(values[i, j]), 1, names[i]) for i, j in np.argwhere(traded)]
    members = spark.createDataFrame([(t,) for t in [*names, "NONE"]], "Ticker string")
    out = {(r.Ticker_A, r.Ticker_B): r for r in stats.close_correlation(bars_df(spark, rows), members).collect()}
    assert len(out) == 169
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            both, r = traded[i] & traded[j], out[a, b]
            assert r.N == both.sum()
            if 11 in (i, j) or both.sum() < 2:
                assert r.Correlation is None
            else:
                assert r.Correlation == pytest.approx(np.corrcoef(values[i, both], values[j, both])[0, 1], abs=1e-6)


def test_no_indicator_is_nan_after_infinite_closes(spark):
    infinite = float("inf")
    bars = bars_df(spark, closes(spark, "AAA", [10, 12, infinite, infinite, 11, 9, 10] + [9, 10] * 12))
    out = ind.financial_metrics(bars).orderBy("Date").collect()
    assert not any(isinstance(v, float) and v != v for r in out for v in r)
    assert all(r.RSI is None or 0 <= r.RSI <= 100 for r in out)
    assert [r.Daily_Return for r in out[:6]] == [None, pytest.approx(0.2), None, None, None, pytest.approx(-2 / 11)]
    assert out[2].Change == infinite and out[3].Change is None and out[3].RSI is None
    # The last row's 14 changes are finite again.
    assert out[-1].RSI == pytest.approx(50.0)
