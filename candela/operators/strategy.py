"""What following a rule or holding a list would have brought: trades, track records, tests of indicators, risk.

All take the valid bar set: one bar per ticker and date. Returns are against the ticker's bar before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.indicators import finite, last_rows, ticker_window, with_changes
from candela.operators.market import ABOVE, BELOW


def crossover_trades(bars: DataFrame) -> DataFrame:
    """Trades that buy when the 5-row average rises above the 20-row one and sell when it falls below.

    Between the two averages' rounding a ticker keeps the state it had. Only bars that change the state are kept; the one
    after an entry is its exit. A trade still open has no exit and no return.
    """
    own = ticker_window()
    short, long = (F.avg("Close").over(last_rows(n)) for n in (5, 20))
    signal = F.when(short > ABOVE * long, True).when(short < BELOW * long, False)
    carried = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = (
        bars.select("Ticker", "Date", "Close", signal.alias("signal"))
        .withColumn("up", F.last("signal", ignorenulls=True).over(carried))
        .withColumn("was_up", F.lag("up").over(own))
        .where("up and not coalesce(was_up, false) or not up and was_up")
    )
    trades = changes.select(
        "Ticker",
        "up",
        F.col("Date").alias("entry_date"),
        F.col("Close").alias("entry_close"),
        F.lead("Date").over(own).alias("exit_date"),
        F.lead("Close").over(own).alias("exit_close"),
    ).where("up")
    gain = F.col("exit_close") - F.col("entry_close")
    return trades.drop("up").withColumn("trade_return", F.try_divide(gain, F.col("entry_close")))


def list_performance(bars: DataFrame, lists: DataFrame) -> DataFrame:
    """Per list and day, the mean return of the tickers that joined it on an earlier day, and the compounded level.

    ``lists`` has ``list_name``, ``Ticker`` and ``added_on``; a ticker joins on the first day it was added. The level starts at 1
    and multiplies along the list's days, of which there are about 250 a year.
    """
    joined = lists.groupBy("list_name", "Ticker").agg(F.min("added_on").alias("joined_on"))
    returns = with_changes(bars).select("Ticker", "Date", finite(F.col("Daily_Return")).alias("return"))
    daily = (
        returns.where(F.col("return").isNotNull())
        .join(joined, "Ticker")
        .where(F.col("Date") > F.col("joined_on"))
        .groupBy("list_name", "Date")
        .agg(F.count(F.lit(1)).alias("members"), F.avg("return").alias("mean_return"))
    )
    so_far = Window.partitionBy("list_name").orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("level", F.product(1 + F.col("mean_return")).over(so_far))


def indicator_backtest(metrics: DataFrame, indicator: str = "Sharpe_Ratio", horizon: int = 20) -> DataFrame:
    """Each day's tickers in ten groups by an indicator, with the mean return of each group ``horizon`` bars later.

    Indicators are compared after rounding to six decimals, and equal ones share a group. Bars without a finite indicator or
    later return don't count. A day's window holds one row per ticker.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    later = F.lead("Close", horizon).over(ticker_window())
    rows = metrics.select(
        "Date",
        F.round(finite(F.col(indicator)), 6).alias("value"),
        finite(F.try_divide(later - F.col("Close"), F.col("Close"))).alias("return"),
    ).where("value is not null and return is not null")
    day = Window.partitionBy("Date")
    smaller = F.rank().over(day.orderBy("value")) - 1
    bucket = (1 + F.floor(10 * smaller / F.count(F.lit(1)).over(day))).cast("int")
    return (
        rows.withColumn("bucket", bucket)
        .groupBy("Date", "bucket")
        .agg(F.count(F.lit(1)).alias("tickers"), F.avg("return").alias("mean_return"))
    )


def risk_report(bars: DataFrame, lo: str, hi: str, benchmark: str) -> DataFrame:
    """Per ticker with a bar from ``lo`` to ``hi``: the return of a bad day, sensitivity to a benchmark ticker, deepest fall.

    ``bad_day`` is the largest of the worst twentieth of the ``n`` returns. ``beta`` is the least-squares slope on the benchmark's
    returns, over days on which both returns run from the same day. ``max_drawdown`` is the deepest fall from the
    highest close so far, first reached on ``trough_date``; closes under a peak of zero or infinity don't count.
    """
    own = ticker_window()
    rows = (
        with_changes(bars.select("Ticker", "Date", "Close"))
        .select("Ticker", "Date", "Close", finite(F.col("Daily_Return")).alias("return"), F.lag("Date").over(own).alias("since"))
        .where(F.col("Date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    )
    market = rows.where((F.col("Ticker") == benchmark) & F.col("return").isNotNull())
    market = market.select("Date", "since", F.col("return").alias("market"))
    peak = F.max("Close").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Returns that are not set sort last, so that the others are numbered from 1.
    by_return = Window.partitionBy("Ticker").orderBy(F.col("return").asc_nulls_last())
    ranked = (
        rows.withColumn("fall", finite(F.try_divide(F.col("Close"), finite(peak))) - 1)
        .withColumns({"place": F.row_number().over(by_return), "n": F.count("return").over(Window.partitionBy("Ticker"))})
        .join(market, ["Date", "since"], "left")
    )
    both = F.when(F.col("return").isNotNull(), F.col("market"))
    deepest = F.min(F.when(F.col("fall").isNotNull(), F.struct("fall", "Date")))
    return (
        ranked.groupBy("Ticker")
        .agg(
            F.count("return").alias("n"),
            F.max(F.when(F.col("place") == F.ceil(F.col("n") / 20), F.col("return"))).alias("bad_day"),
            F.when(F.min(both) < F.max(both), F.regr_slope(F.col("return"), both)).alias("beta"),
            deepest.alias("deepest"),
        )
        .select("Ticker", "n", "bad_day", "beta", F.col("deepest.fall").alias("max_drawdown"), F.col("deepest.Date").alias("trough_date"))
    )
