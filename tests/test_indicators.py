"""Indicator definitions on hand-made series with known values."""

import math

import pytest

from builders import bars_df, closes
from candela.operators import indicators as ind

MIX = [10, 12, 11, 14, 13, 13, 16, 15, 18, 17, 20, 18, 21, 22, 20, 23, 25, 24, 27, 26, 29, 28]

# Expected values at chosen rows (1-based), computed exactly by hand/fractions:
# (MA_5, Volatility, MA_20, RSI, Daily_Return, Sharpe_Ratio)
EXPECTED = {
    ("MIX", 1): (10, None, 10, None, None, None),
    ("MIX", 2): (11, 1.414214, 11, None, 0.2, None),
    ("MIX", 3): (11, 1, 11, 66.666667, -0.083333, 0.291162),
    ("MIX", 5): (12, 1.581139, 12, 71.428571, -0.071429, 0.432907),
    ("MIX", 6): (12.6, 1.140175, 12.166667, 71.428571, 0, 0.39027),
    ("MIX", 14): (19.6, 2.073644, 15.714286, 75, 0.047619, 0.50916),
    ("MIX", 15): (20.2, 1.48324, 16, 69.230769, -0.090909, 0.422039),
    ("MIX", 16): (20.8, 1.923538, 16.4375, 70.37037, 0.15, 0.475548),
    ("MIX", 20): (25, 1.581139, 18.25, 72.413793, -0.037037, 0.463082),
    ("MIX", 21): (26.2, 1.923538, 19.2, 72.413793, 0.115385, 0.496128),
    ("MIX", 22): (26.8, 1.923538, 20, 72.413793, -0.034483, 0.410629),
    ("UP", 1): (1, None, 1, None, None, None),
    ("UP", 2): (1.5, 0.707107, 1.5, None, 1, None),
    ("UP", 3): (2.333333, 1.527525, 2.333333, None, 1, None),
    ("DOWN", 1): (10, None, 10, None, None, None),
    ("DOWN", 2): (9, 1.414214, 9, 0, -0.2, None),
    ("DOWN", 3): (8.333333, 1.527525, 8.333333, 0, -0.125, -3.064129),
    ("FLAT", 1): (5, None, 5, None, None, None),
    ("FLAT", 2): (5, 0, 5, None, 0, None),
    ("FLAT", 3): (5, 0, 5, None, 0, None),
    ("ZERO", 1): (2, None, 2, None, None, None),
    ("ZERO", 2): (1, 1.414214, 1, 0, -1, None),
    ("ZERO", 3): (1.666667, 1.527525, 1.666667, 60, None, None),
    ("ONE", 1): (7, None, 7, None, None, None),
}


@pytest.fixture(scope="module")
def metrics(spark):
    rows = (
        closes(spark, "MIX", MIX)
        + closes(spark, "UP", [1, 2, 4])
        + closes(spark, "DOWN", [10, 8, 7])
        + closes(spark, "FLAT", [5, 5, 5])
        + closes(spark, "ZERO", [2, 0, 3])
        + closes(spark, "ONE", [7])
    )
    out = ind.financial_metrics(bars_df(spark, rows)).orderBy("Ticker", "Date").collect()
    numbered = {}
    counts = {}
    for r in out:
        counts[r.Ticker] = counts.get(r.Ticker, 0) + 1
        numbered[(r.Ticker, counts[r.Ticker])] = r
    return numbered


def _same(actual, expected):
    if expected is None:
        return actual is None
    return actual is not None and math.isclose(actual, expected, abs_tol=1e-6)


@pytest.mark.parametrize("key", sorted(EXPECTED))
def test_indicator_values(metrics, key):
    row = metrics[key]
    got = (row.MA_5, row.Volatility, row.MA_20, row.RSI, row.Daily_Return, row.Sharpe_Ratio)
    for name, a, e in zip(
        ["MA_5", "Volatility", "MA_20", "RSI", "Daily_Return", "Sharpe_Ratio"], got, EXPECTED[key]
    ):
        assert _same(a, e), f"{key} {name}: {a} != {e}"


def test_rsi_is_null_or_in_range(metrics):
    for row in metrics.values():
        assert row.RSI is None or 0 <= row.RSI <= 100


def test_first_row_counts_as_zero_gain_and_loss(metrics):
    first = metrics[("MIX", 1)]
    assert first.Change is None and first.Gain == 0 and first.Loss == 0


def test_frames_count_rows_not_days(spark):
    import datetime as dt

    rows = [
        (dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, "GAP"),
        (dt.date(2024, 6, 1), 3.0, 3.0, 3.0, 3.0, 1, "GAP"),
    ]
    out = ind.moving_average(bars_df(spark, rows), 5).orderBy("Date").collect()
    assert [r.moving_average for r in out] == [1.0, 2.0]


def test_volume_fill_stays_within_ticker(spark):
    import datetime as dt

    d = dt.date
    rows = [
        (d(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 10, "AAA"),
        (d(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, None, "AAA"),
        (d(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, None, "BBB"),
    ]
    out = {(r.Ticker, r.Date): r.Volume for r in ind.clean_bars(bars_df(spark, rows)).collect()}
    assert out[("AAA", d(2024, 1, 2))] == 10
    assert out[("BBB", d(2024, 1, 1))] is None
