"""Dashboard questions as jobs over the valid bar set and its metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import indicators as ind
from candela.operators import report, stats
from candela.operators.current import bars as valid_bar_set
from candela.operators.reshape import list_members, select_universe as semi_join_members
from candela.operators.reshape import trailing_window
from candela.plans.common import (
    CORE_LIST,
    SLICE_TICKER,
    bars,
    feed,
)
from candela.schema import BAR_COLUMNS
from candela.sources.landed import landed_table


def metrics_for_range(spark: SparkSession, root: str, lo: str, hi: str, keep=None) -> DataFrame:
    """Exact metrics rows for ``lo <= Date <= hi``, computed from a bounded history.

    Frames only look back, so bars after ``hi`` are dropped before the
    windows (the Date bound reaches the scan), and bars before ``lo`` enter
    only as 20 rows of context per ticker and a carried volume.
    """
    b = bars(spark, root).where(F.col("Date") <= F.lit(hi).cast("date"))
    if keep:
        b = b.withColumns(keep)
    return ind.metrics_since(b, lo, keep=list(keep or []))


def ticker_report(
    spark: SparkSession, root: str, lo: str, hi: str
) -> DataFrame:
    metrics = metrics_for_range(spark, root, lo, hi, keep={"Raw_Volume": F.col("Volume")})
    return report.ticker_report(metrics, lo, hi)


def slice_bars(
    spark: SparkSession,
    root: str,
    lo: str,
    hi: str,
    ticker: str = SLICE_TICKER,
) -> DataFrame:
    return report.slice_bars(metrics_for_range(spark, root, lo, hi), ticker, lo, hi)


def indicator_series(
    spark: SparkSession, root: str, lo: str, hi: str
) -> DataFrame:
    return report.indicator_series(metrics_for_range(spark, root, lo, hi), lo, hi)


def volume_series(
    spark: SparkSession, root: str, lo: str, hi: str
) -> DataFrame:
    return report.volume_series(bars(spark, root), lo, hi)


def distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    return report.distinct_tickers(bars(spark, root))


def ticker_count(spark: SparkSession, root: str) -> DataFrame:
    return report.ticker_count(bars(spark, root))


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return report.date_bounds(bars(spark, root))


def top_gainers(spark: SparkSession, root: str, lo: str, hi: str):
    return report.top_gainers(bars(spark, root), lo, hi)


def top_losers(spark: SparkSession, root: str, lo: str, hi: str):
    return report.top_losers(bars(spark, root), lo, hi)


def top_volume_days(spark: SparkSession, root: str, lo: str, hi: str):
    return report.top_volume_days(bars(spark, root), lo, hi)


def intraday_change(spark: SparkSession, root: str) -> DataFrame:
    return report.intraday_change(bars(spark, root))


def trend_fit(spark: SparkSession, root: str, lo: str, hi: str):
    return stats.trend_fit(bars(spark, root).where(report.in_range(lo, hi)))


def trend_line(spark: SparkSession, root: str, lo: str, hi: str):
    return stats.trend_line(bars(spark, root).where(report.in_range(lo, hi)))


def close_correlation(spark: SparkSession, root: str, list_name: str = CORE_LIST) -> DataFrame:
    """Pairwise close correlation over the tickers of one list that have bars."""
    lists = landed_table(spark, root, "ticker_lists")
    members = list_members(lists, list_name)
    return stats.close_correlation(valid_bar_set(semi_join_members(feed(spark, root), members)), members)


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    return report.universe_coverage(landed_table(spark, root, "ticker_lists"), bars(spark, root))


def select_universe(spark: SparkSession, root: str, list_name: str, as_of: str) -> DataFrame:
    """Bars of one list's tickers over the trailing 730 days before ``as_of``."""
    members = list_members(landed_table(spark, root, "ticker_lists"), list_name)
    window = trailing_window("Date", F.lit(as_of).cast("date"))
    # Ticker and Date are the key of a bar, so other bars can go before versions are chosen.
    rows = semi_join_members(feed(spark, root).where(window), members)
    return valid_bar_set(rows).select(*BAR_COLUMNS)
