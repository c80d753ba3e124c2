"""Report, ranking, trend and correlation queries on hand-made bars."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from builders import bars_df
from candela.operators import indicators as ind
from candela.operators import report, stats

d = dt.date
# One ticker with a weekend gap, ties, a zero open and a volume total beyond 32 bits.
T1 = [
    (d(2024, 1, 3), 10.0, 12.0, 9.0, 11.0, 100, "AAA"),
    (d(2024, 1, 4), 20.0, 23.0, 19.0, 22.0, 300, "AAA"),
    (d(2024, 1, 5), 20.0, 21.0, 14.0, 15.0, 300, "AAA"),
    (d(2024, 1, 8), 16.0, 21.0, 15.0, 20.0, 200, "AAA"),
    (d(2024, 1, 9), 20.0, 20.0, 17.0, 18.0, 50, "AAA"),
    (d(2024, 1, 10), 18.0, 19.0, 17.0, 18.0, 2000000000, "AAA"),
    (d(2024, 1, 11), 0.0, 25.0, 0.0, 24.0, 2000000000, "AAA"),
]
LO, HI = "2024-01-01", "2024-12-31"


@pytest.fixture(scope="module")
def bars(spark):
    return bars_df(spark, T1)


def test_daily_change_is_null_on_zero_open(bars):
    out = {r.Date.day: r.Daily_Change for r in report.intraday_change(bars).collect()}
    assert out == {3: 10.0, 4: 10.0, 5: -25.0, 8: 25.0, 9: -10.0, 10: 0.0, 11: None}


def test_top_days(bars):
    def days(df):
        return [r.Date.day for r in df.orderBy("rank").collect()]

    assert days(report.top_gainers(bars, LO, HI)) == [8, 3, 4]
    assert days(report.top_losers(bars, LO, HI)) == [5, 9, 10]
    assert days(report.top_volume_days(bars, LO, HI)) == [10, 11, 4, 5, 8]


def test_ticker_report(spark, bars):
    metrics = ind.financial_metrics(bars.withColumn("Raw_Volume", F.col("Volume")), keep=["Raw_Volume"])
    r = report.ticker_report(metrics, LO, HI).collect()[0]
    assert r.bar_count == 7 and r.latest_close == 24.0
    assert math.isclose(r.average_close, 18.285714, abs_tol=1e-6)
    assert r.total_volume == 4000000950
    assert math.isclose(r.average_daily_range, 7.142857, abs_tol=1e-6)


def test_total_volume_is_zero_when_all_missing(spark):
    rows = [(d(2024, 1, 3), 1.0, 1.0, 1.0, 1.0, None, "AAA")]
    metrics = ind.financial_metrics(
        bars_df(spark, rows).withColumn("Raw_Volume", F.col("Volume")), keep=["Raw_Volume"]
    )
    assert report.ticker_report(metrics, LO, HI).collect()[0].total_volume == 0


def test_trend_uses_calendar_days(bars):
    r = stats.trend_fit(bars).collect()[0]
    assert math.isclose(r.slope, 0.81068, abs_tol=1e-5)
    assert math.isclose(r.intercept, 14.927184, abs_tol=1e-6)
    assert math.isclose(r.r2, 0.341016, abs_tol=1e-6)
    last = stats.trend_line(bars).orderBy(F.desc("Date")).first()
    assert math.isclose(last.fitted, 21.412621, abs_tol=1e-6)


def test_trend_single_bar_and_flat(spark):
    rows = [
        (d(2024, 1, 3), 1.0, 1.0, 1.0, 5.0, 1, "ONE"),
        (d(2024, 1, 3), 1.0, 1.0, 1.0, 5.0, 1, "FLT"),
        (d(2024, 1, 4), 1.0, 1.0, 1.0, 5.0, 1, "FLT"),
    ]
    out = {r.Ticker: r for r in stats.trend_fit(bars_df(spark, rows)).collect()}
    assert out["ONE"].slope is None and out["ONE"].r2 is None
    assert out["FLT"].slope == 0.0 and out["FLT"].r2 is None
    fitted = {r.Ticker: r.fitted for r in stats.trend_line(bars_df(spark, rows)).collect()}
    assert fitted["ONE"] is None


def test_slices(bars):
    m = ind.financial_metrics(bars)
    assert report.slice_bars(m, "AAA", "2024-01-04", "2024-01-08").count() == 3
    assert report.slice_bars(m, "AAA", "2024-01-06", "2024-01-07").count() == 0
    assert report.slice_bars(m, "AAA", "2024-01-08", "2024-01-04").count() == 0


def test_indicators_are_computed_before_slicing(bars):
    m = ind.financial_metrics(bars)
    sliced = report.slice_bars(m, "AAA", "2024-01-08", "2024-01-11").orderBy("Date").first()
    assert math.isclose(sliced.MA_5, (11 + 22 + 15 + 20) / 4)


CLOSES = {
    "A": [1, 2, 3, 4],
    "B": [2, 4, None, 5],
    "C": [8, 6, 4, 2],
    "K": [5, 5, 5, 5],
    "S": [None, None, 9, None],
}


def test_correlation_matrix(spark):
    rows = []
    for t, values in CLOSES.items():
        for i, c in enumerate(values):
            if c is not None:
                rows.append((d(2024, 1, 1 + i), 1.0, 1.0, 1.0, float(c), 1, t))
    bars = bars_df(spark, rows)
    members = spark.createDataFrame(
        [("L", t) for t in [*CLOSES, "NOBARS"]], "list_name string, Ticker string"
    )
    out = {
        (r.Ticker_A, r.Ticker_B): (r.N, r.Correlation)
        for r in stats.close_correlation(bars, members).collect()
    }
    assert len(out) == 25
    assert out[("A", "A")][1] == pytest.approx(1.0)
    assert out[("A", "C")][1] == pytest.approx(-1.0)
    assert out[("A", "B")] == (3, pytest.approx(0.928571, abs=1e-6))
    assert out[("B", "A")] == out[("A", "B")]
    assert out[("B", "C")][1] == pytest.approx(-0.928571, abs=1e-6)
    for t in CLOSES:
        assert out[("K", t)][1] is None and out[(t, "K")][1] is None
        assert out[("S", t)][1] is None
    assert out[("B", "S")] == (0, None)


def test_profile_counts_nulls_not_nan(spark):
    from builders import feed_df, ts

    rows = [
        (d(2024, 1, 3), float("nan"), float("inf"), 1.0, None, 5, "AAA", 1, ts("2024-01-03 21:00:00")),
        (None, 2.0, 3.0, 1.0, 4.0, None, "ZZ", 2, ts("2024-01-04 21:00:00.123456")),
    ]
    prof = {r.column_name: r for r in report.table_profile(feed_df(spark, rows)).collect()}
    assert len(prof) == 9
    assert prof["Open"].null_count == 0 and prof["Open"].min_num == 2.0 and prof["Open"].max_num == 2.0
    assert prof["High"].max_num == float("inf")
    assert prof["Close"].null_count == 1
    assert prof["Date"].min_text == "2024-01-03" and prof["Date"].null_count == 1
    assert prof["fetched_at"].max_text == "2024-01-04 21:00:00.123456"
    assert prof["Ticker"].min_text == "AAA" and prof["Ticker"].min_num is None
