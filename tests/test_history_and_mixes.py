"""Indicators as they stood at past deliveries, and the best mix of a list's tickers."""

import datetime as dt

import numpy as np
import pytest

from builders import D, bars_df, closes, feed_df, ts
from candela.operators import indicators as ind
from candela.operators.current import bars_as_known_at
from candela.operators.history import signal_history
from candela.operators.mixes import best_mix, best_weights

SHOWN = ["Date", "Close", "MA_5", "MA_20", "RSI", "Sharpe_Ratio"]


def _row(day, close, ticker, landed):
    return (day, 1.0, 1.0, 1.0, float(close), None, ticker, landed, ts("2024-01-01 00:00:00") + dt.timedelta(days=landed))


def test_history_equals_the_metrics_of_what_was_known(spark):
    # Made-up deliveries of 60 days: one bar a day, some of them 3 to 50 days late, some revised, and one full repeat.
    rng = np.random.default_rng(3)
    rows = []
    for k in range(60):
        late = int(rng.choice([0, 0, 0, 3, 30, 50]))
        rows.append(_row(D(2024, 1, 1) + dt.timedelta(days=k), rng.integers(50, 150), "AAA", k + late))
        if k % 7 == 0:
            rows.append(_row(D(2024, 1, 1) + dt.timedelta(days=k), rng.integers(50, 150), "AAA", k + 12))
    rows += [_row(r[0], r[4] + 1, "AAA", 45) for r in rows if r[7] < 45]
    rows += [_row(D(2024, 1, 1), 7, "ONE", 5), _row(D(2024, 1, 1), -7, "BAD", 5)]
    feed = feed_df(spark, rows).persist()
    got = {(r.Ticker, r.fetched_at): tuple(r[c] for c in SHOWN) for r in signal_history(feed).collect()}
    moments = [r[0] for r in feed.select("fetched_at").where("Ticker = 'AAA'").distinct().collect()]
    assert {moment for ticker, moment in got if ticker == "AAA"} == set(moments)
    assert len(got) == len(moments) + 1
    for moment in sorted(moments)[::6]:
        metrics = ind.financial_metrics(bars_as_known_at(feed, moment)).where("Ticker = 'AAA'")
        want = metrics.orderBy("Date", ascending=False).select(*SHOWN).first()
        own = got["AAA", moment]
        assert own[0] == want[0]
        for a, b in zip(own[1:], want[1:]):
            assert a == pytest.approx(b) if b is not None else a is None


def test_history_deals_out_each_version_once(spark):
    plan = signal_history(feed_df(spark, [_row(D(2024, 1, 1), 7, "ONE", 5)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Repartition") == 1
    assert not any(step in plan for step in ("Generate", "Window", "Aggregate"))


def test_equal_returns_and_zero_closes_have_no_sharpe_ratio(spark):
    closes = {"DOUBLE": [2.0**k for k in range(25)], "ZERO": [0.0] * 25, "REST": [0.1] * 25}
    rows = [_row(D(2024, 1, 1) + dt.timedelta(days=k), c, t, k) for t, own in closes.items() for k, c in enumerate(own)]
    got = signal_history(feed_df(spark, rows)).collect()
    assert len(got) == 75
    assert all(r.Sharpe_Ratio is None and r.RSI is None for r in got)


def test_best_weights_beat_every_mix_on_a_grid():
    rng = np.random.default_rng(5)
    steps = [(i / 40, j / 40, (40 - i - j) / 40) for i in range(41) for j in range(41 - i)]
    for _ in range(20):
        returns = rng.normal(0.01, 0.05, (3, 60)) + rng.normal(0, 0.05, 60)
        if returns.mean(axis=1).max() <= 0:
            continue
        weights = best_weights(returns)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        mixed = np.array([weights, *steps]) @ returns
        ratios = mixed.mean(axis=1) / mixed.std(axis=1, ddof=1)
        assert ratios[0] >= ratios[1:].max() - 1e-9
    twice = np.vstack([returns, returns])
    both = best_weights(twice)
    assert both[:3] + both[3:] == pytest.approx(weights, abs=1e-6)


def test_only_members_that_can_be_held_throughout_take_part(spark):
    up, wave = [10, 11, 12, 11, 13, 14, 13, 15], [10, 12, 9, 13, 10, 14, 11, 12]
    rows = closes(spark, "UP", up) + closes(spark, "WAVE", wave) + closes(spark, "ZERO", [*up[:3], 0, *up[4:]])
    rows += closes(spark, "GONE", up[:5]) + closes(spark, "NEW", up[2:], D(2024, 1, 3)) + closes(spark, "DOWN", up[::-1])
    # A member without bars for some days keeps its close.
    rows += [r for r in closes(spark, "REST", up, D(2023, 12, 31)) if r[0].day not in (1, 3)]
    rows += closes(spark, "REST", [16], D(2024, 1, 8)) + closes(spark, "ONCE", [5])
    lists = {"all": ["UP", "UP", "WAVE", "ZERO", "GONE", "NEW", "REST", "ONCE", "NONE"], "falling": ["DOWN"], "empty": ["GONE"]}
    lists = spark.createDataFrame([(k, t) for k, own in lists.items() for t in own], "list_name string, Ticker string")
    got = best_mix(bars_df(spark, rows), lists, "2024-01-01", "2024-01-31").collect()
    assert sorted((r.list_name, r.Ticker) for r in got) == [("all", "REST"), ("all", "UP"), ("all", "WAVE")]
    held = np.array([[10, 12, 12, 13, 14, 13, 15, 16], up, wave], float)
    returns = held[:, 1:] / held[:, :-1] - 1
    weights = np.array([r.weight for r in sorted(got, key=lambda r: r.Ticker)])
    mixed = weights @ returns
    assert got[0].Sharpe_Ratio == pytest.approx(mixed.mean() / mixed.std(ddof=1))
    assert weights == pytest.approx(best_weights(returns))
    # Three returns are too few for the five members of the first list. GONE still trades then.
    short = best_mix(bars_df(spark, rows), lists, "2024-01-01", "2024-01-04").collect()
    assert [(r.list_name, r.Ticker, r.weight) for r in short] == [("empty", "GONE", 1.0)]
    assert best_mix(bars_df(spark, rows), lists, "2030-01-01", "2030-01-04").count() == 0
