"""The market as a whole: longer periods, missing days and each day's breadth.

All take the valid bar set: one bar per ticker and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.indicators import finite, last_rows, ticker_window, with_changes

PERIODS = ("month", "week")
# An average counts as passed only beyond the rounding of a mean.
ABOVE, BELOW = 1.000000001, 0.999999999


def period_bars(bars: DataFrame, period: str = "month") -> DataFrame:
    """One bar per ticker and calendar ``period``: months, or weeks from Monday to Sunday.

    The first bar gives the open and the last one the close, by date. ``period_start`` is the period's first calendar day.
    Each task reduces its own bars before the shuffle. Periods without bars have no row.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    return (
        bars.groupBy("Ticker", F.trunc("Date", period).alias("period_start"))
        .agg(
            F.min_by("Open", "Date").alias("Open"),
            F.max("High").alias("High"),
            F.min("Low").alias("Low"),
            F.max_by("Close", "Date").alias("Close"),
            F.coalesce(F.sum("Volume"), F.lit(0)).cast("long").alias("Volume"),
            F.count(F.lit(1)).alias("trading_days"),
        )
    )


def market_calendar(days: DataFrame) -> DataFrame:
    """The distinct dates of ``days``, numbered in order, each with the market day before and after it.

    There are about 250 market days a year however many tickers trade, so one window holds them all.
    """
    order = Window.orderBy("Date")
    return days.select("Date").where(F.col("Date").isNotNull()).distinct().select(
        "Date",
        F.row_number().over(order).alias("day_no"),
        F.lag("Date").over(order).alias("day_before"),
        F.lead("Date").over(order).alias("day_after"),
    )


def trading_gaps(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Runs of market days on which a ticker has no bar, between two on which it has.

    ``days`` holds the dates on which any ticker has a bar. With days as numbers, the days missing before a bar are
    the step from the ticker's last bar less one.
    """
    numbered = bars.select("Ticker", "Date").join(market_calendar(days), "Date")
    own = ticker_window()
    return (
        numbered.select(
            "Ticker",
            F.lag("day_after").over(own).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_no") - F.lag("day_no").over(own) - 1).cast("long").alias("missing_days"),
        )
        .where("missing_days > 0")
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per day, how many tickers trade, rise, fall, stand still or stand above their 20-row average, and the mean return.

    A ticker moves against its own bar before, however long ago; its first bar counts in ``tickers`` only.
    """
    before = F.lag("Close").over(ticker_window())
    rows = with_changes(bars).select(
        "Date",
        F.when(F.col("Close") > before, 1).when(F.col("Close") < before, -1).when(before.isNotNull(), 0).alias("move"),
        (F.col("Close") > ABOVE * F.avg("Close").over(last_rows(20))).alias("above"),
        finite(F.col("Daily_Return")).alias("return"),
    )
    return rows.groupBy("Date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(F.col("move") == 1).alias("rising"),
        F.count_if(F.col("move") == -1).alias("falling"),
        F.count_if(F.col("move") == 0).alias("unchanged"),
        F.count_if("above").alias("above_average"),
        F.avg("return").alias("mean_return"),
    )
