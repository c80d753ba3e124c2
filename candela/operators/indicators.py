"""Rolling indicators per ticker, in date order.

Frames count rows, not days: calendar gaps do not shorten a window and
missing dates are never inserted. There is no warm-up: a short frame at a
ticker's start uses the rows it has.

All indicators share one window specification (partition by Ticker, order by
Date), so Spark sorts each ticker's rows once and evaluates every frame in the
same Window operators; the layered ``withColumns`` calls only separate values
that depend on earlier ones. One ticker's history is one window partition:
daily bars give about 250 rows a year per ticker, so a partition stays small
however many tickers the table holds, and the shuffle that feeds the windows
is hash-partitioned by ticker across all executors.

Definitions (simple means, not the smoothed ones of some textbooks):

* ``MA_n``: mean Close of the current and up to n - 1 preceding rows.
* ``Volatility``: sample standard deviation of the same closes (levels, not
  returns); NULL on a ticker's first row.
* ``Change``: Close minus the previous Close; NULL on the first row.
* ``Gain`` / ``Loss``: the positive / negated negative part of Change, 0 for
  a NULL Change. ``Avg_Gain`` / ``Avg_Loss``: their simple n-row means.
* ``RS = Avg_Gain / Avg_Loss`` and ``RSI = 100 - 100 / (1 + RS)``, both NULL
  when Avg_Loss is 0, so RSI is NULL or within 0 to 100.
* ``Daily_Return``: Change over the previous Close, NULL after a zero close.
* ``Mean_Return`` / ``Std_Dev_Return``: mean and sample deviation of the
  non-NULL returns of the last n rows; ``Sharpe_Ratio`` their ratio, NULL on a
  zero or NULL deviation. No risk-free rate, no annualising.

Divisions use ``try_divide`` or an explicit zero guard, so the operators run
unchanged with ANSI mode on. A close may be infinite: changes and averages then are too, while ratios and
deviations that have no finite value are NULL. No indicator is ever NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candela.schema import BAR_COLUMNS, CLEAN_COLUMNS, METRIC_COLUMNS


def ticker_window(ticker: str = "Ticker", order: list[str] | None = None) -> WindowSpec:
    return Window.partitionBy(ticker).orderBy(*(order or ["Date"]))


def last_rows(n: int, ticker: str = "Ticker") -> WindowSpec:
    """Frame of the current row and up to ``n - 1`` preceding rows."""
    if n < 1:
        raise ValueError("a frame needs at least one row")
    return ticker_window(ticker).rowsBetween(-(n - 1), Window.currentRow)


def finite(value: Column) -> Column:
    """The value, or NULL if it is infinite or NaN."""
    return F.when(F.abs(value) < float("inf"), value)


def defined(value: Column) -> Column:
    """The value, or NULL if it is NaN, as the difference of two infinite closes is."""
    return F.when(~F.isnan(value), value)


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL or the result isn't finite."""
    return F.when(den != 0, finite(num / den))


def moving_average(df: DataFrame, n: int = 20, out: str = "moving_average") -> DataFrame:
    return df.withColumn(out, F.avg("Close").over(last_rows(n)))


def rolling_volatility(df: DataFrame, n: int = 5, out: str = "volatility") -> DataFrame:
    if n < 2:
        raise ValueError("a sample deviation needs a frame of at least two rows")
    return df.withColumn(out, defined(F.stddev_samp("Close").over(last_rows(n))))


def with_changes(df: DataFrame) -> DataFrame:
    """Add Change and Daily_Return against the ticker's previous bar."""
    prev = F.lag("Close").over(ticker_window())
    return (
        df.withColumn("_prev_close", prev)
        .withColumns(
            {
                "Change": defined(F.col("Close") - F.col("_prev_close")),
                "Daily_Return": ratio(
                    F.col("Close") - F.col("_prev_close"), F.col("_prev_close")
                ),
            }
        )
        .drop("_prev_close")
    )


def with_rsi(df: DataFrame, n: int = 14) -> DataFrame:
    """Add Gain, Loss, Avg_Gain, Avg_Loss, RS and RSI; needs Change."""
    frame = last_rows(n)
    change = F.col("Change")
    return (
        df.withColumns(
            {
                "Gain": F.when(change > 0, change).otherwise(F.lit(0.0)),
                "Loss": F.when(change < 0, -change).otherwise(F.lit(0.0)),
            }
        )
        .withColumns(
            {
                "Avg_Gain": F.avg("Gain").over(frame),
                "Avg_Loss": F.avg("Loss").over(frame),
            }
        )
        .withColumn("RS", ratio(F.col("Avg_Gain"), F.col("Avg_Loss")))
        .withColumn("RSI", 100.0 - 100.0 / (1.0 + F.col("RS")))
    )


def with_sharpe(df: DataFrame, n: int = 20) -> DataFrame:
    """Add Mean_Return, Std_Dev_Return and Sharpe_Ratio; needs Daily_Return."""
    if n < 2:
        raise ValueError("a sample deviation needs a frame of at least two rows")
    frame = last_rows(n)
    return df.withColumns(
        {
            "Mean_Return": F.avg("Daily_Return").over(frame),
            "Std_Dev_Return": F.stddev_samp("Daily_Return").over(frame),
        }
    ).withColumn("Sharpe_Ratio", ratio(F.col("Mean_Return"), F.col("Std_Dev_Return")))


def fill_volume(df: DataFrame, column: str = "Volume") -> DataFrame:
    """Fill a NULL Volume with the ticker's latest earlier non-NULL Volume."""
    frame = ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(column, F.last(column, ignorenulls=True).over(frame))


def clean_indicators(df: DataFrame) -> DataFrame:
    """Add MA_5 and Volatility (5-row sample deviation of closes)."""
    frame = last_rows(5)
    return df.withColumns(
        {"MA_5": F.avg("Close").over(frame), "Volatility": defined(F.stddev_samp("Close").over(frame))}
    )


def clean_bars(bars: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned layer over a valid bar set with one row per (Ticker, Date).

    Fills missing volumes per ticker and adds MA_5 and Volatility. ``keep``
    names extra input columns to carry through (for example the unfilled
    volume a report needs).
    """
    extra = [c for c in (keep or []) if c not in BAR_COLUMNS]
    out = clean_indicators(fill_volume(bars))
    return out.select(*BAR_COLUMNS, *CLEAN_COLUMNS, *extra)


def financial_metrics(bars: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Metrics layer: cleaned columns plus MA_20, RSI and Sharpe inputs.

    Every window shares one partitioning and ordering, so the whole layer
    costs one shuffle by ticker and one sort.
    """
    extra = [c for c in (keep or []) if c not in BAR_COLUMNS]
    out = clean_indicators(fill_volume(bars))
    out = out.withColumn("MA_20", F.avg("Close").over(last_rows(20)))
    out = with_sharpe(with_rsi(with_changes(out)))
    return out.select(*BAR_COLUMNS, *CLEAN_COLUMNS, *METRIC_COLUMNS, *extra)


# Rows of context a metrics row needs before it: the widest frame (20 rows of
# returns) plus the previous close of its first return.
CONTEXT_ROWS = 20


def metrics_since(bars: DataFrame, since, keep: list[str] | None = None) -> DataFrame:
    """Metrics rows of each ticker from a start date on, from a bounded history.

    ``since`` is either a frame with one row per ticker (``Ticker``,
    ``_since``), restricting the result to those tickers, or one date for all
    tickers. The result equals
    :func:`financial_metrics` over all of the ticker's bars, restricted to
    ``Date >= _since``, but the windows only see the rows from ``_since`` on
    plus the last ``CONTEXT_ROWS`` rows before it (a per-ticker top-k that Spark
    limits map-side). The volume fill carries the last non-NULL volume from
    before the context through a one-row-per-ticker aggregate.
    """
    if isinstance(since, DataFrame):
        joined = bars.join(since.select("Ticker", "_since"), "Ticker")
    else:
        joined = bars.withColumn("_since", F.lit(since).cast("date"))
    after = joined.where(F.col("Date") >= F.col("_since"))
    before = joined.where(F.col("Date") < F.col("_since"))
    recent_first = Window.partitionBy("Ticker").orderBy(F.col("Date").desc())
    context = (
        before.withColumn("_k", F.row_number().over(recent_first))
        .where(F.col("_k") <= CONTEXT_ROWS)
        .drop("_k")
    )
    carry = (
        before.where(F.col("Volume").isNotNull())
        .groupBy("Ticker")
        .agg(F.max_by("Volume", "Date").alias("_carry"))
    )
    out = financial_metrics(after.unionByName(context), keep=["_since", *(keep or [])])
    out = out.where(F.col("Date") >= F.col("_since")).join(carry, "Ticker", "left")
    return out.withColumn("Volume", F.coalesce("Volume", "_carry")).select(
        *BAR_COLUMNS, *CLEAN_COLUMNS, *METRIC_COLUMNS, *[c for c in (keep or []) if c not in BAR_COLUMNS]
    )
