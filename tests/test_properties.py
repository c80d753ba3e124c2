"""Properties of the indicator layer on random bar sets."""

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import bars_df
from candela.operators import indicators as ind


def random_bars(seed, tickers=3, days=60):
    rnd = random.Random(seed)
    rows = []
    for t in ["AAA", "BBB", "CCC"][:tickers]:
        day = dt.date(2024, 1, 1)
        price = 50.0
        for _ in range(rnd.randint(1, days)):
            day += dt.timedelta(days=rnd.randint(1, 4))
            price = max(0.0, price + rnd.choice([-2.0, -1.0, 0.0, 1.0, 3.0]))
            vol = None if rnd.random() < 0.3 else rnd.randint(0, 1000)
            rows.append((day, price, price + 1, max(0.0, price - 1), price, vol, t))
    return rows


def _rows(df):
    cols = sorted(df.columns)
    return {(r.Ticker, r.Date): tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def _same(a, b):
    return all(
        (x is None and y is None)
        or (x is not None and y is not None and (x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)))
        for x, y in zip(a, b)
    )


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(0, 10_000), offset=st.integers(0, 120))
def test_bounded_history_gives_the_same_rows(spark, seed, offset):
    df = bars_df(spark, random_bars(seed))
    start = dt.date(2024, 1, 1) + dt.timedelta(days=offset)
    full = {k: v for k, v in _rows(ind.financial_metrics(df)).items() if k[1] >= start}
    bounded = _rows(ind.metrics_since(df, start))
    assert full.keys() == bounded.keys()
    assert all(_same(full[k], bounded[k]) for k in full)


@settings(max_examples=2, deadline=None)
@given(seed=st.integers(0, 10_000))
def test_results_ignore_input_order_and_partitioning(spark, seed):
    rows = random_bars(seed)
    a = _rows(ind.financial_metrics(bars_df(spark, rows)))
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    b = _rows(ind.financial_metrics(bars_df(spark, shuffled).repartition(5)))
    assert a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)


@settings(max_examples=2, deadline=None)
@given(seed=st.integers(0, 10_000))
def test_one_ticker_never_changes_another(spark, seed):
    rows = random_bars(seed)
    base = _rows(ind.financial_metrics(bars_df(spark, rows)))
    changed = [r if r[6] != "AAA" else (r[0], r[1] * 2, r[2], r[3], r[4] * 2, r[5], r[6]) for r in rows]
    other = _rows(ind.financial_metrics(bars_df(spark, changed)))
    for k, v in base.items():
        if k[0] != "AAA":
            assert _same(v, other[k])
    rsi = [r.RSI for r in ind.financial_metrics(bars_df(spark, rows)).select("RSI").collect()]
    assert all(x is None or 0 <= x <= 100 for x in rsi)


def test_later_bars_never_change_earlier_rows(spark):
    rows = sorted(random_bars(11), key=lambda r: r[0])
    cut = rows[len(rows) // 2][0]
    early = _rows(ind.financial_metrics(bars_df(spark, [r for r in rows if r[0] <= cut])))
    full = _rows(ind.financial_metrics(bars_df(spark, rows)))
    assert all(_same(v, full[k]) for k, v in early.items())
