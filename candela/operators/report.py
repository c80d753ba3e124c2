"""Reporting queries over the valid bar set and the metrics table.

Per-ticker questions are answered for every ticker in one grouped job; a
single-ticker view is the same plan with a ticker filter, which Catalyst
pushes below the windows into the scan. Date ranges are applied after the
indicators, because filtering dates first would shorten the frames of the
first rows in range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.prices import daily_change, daily_range
from candela.functions.validation import is_valid_bar
from candela.schema import BAR_COLUMNS, FEED_COLUMNS


def in_range(lo, hi, date: str = "Date") -> Column:
    """``lo <= Date <= hi``, both ends included; empty when lo > hi."""
    return F.col(date).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))


def slice_bars(metrics: DataFrame, ticker: str, lo, hi) -> DataFrame:
    """One ticker's rows between two dates, indicators computed beforehand.

    The Ticker predicate commutes with the per-ticker windows, so Catalyst
    pushes it into the scan; the Date predicate correctly stays above them.
    """
    return metrics.where((F.col("Ticker") == F.lit(ticker)) & in_range(lo, hi))


def intraday_change(bars: DataFrame) -> DataFrame:
    return bars.select(
        "Ticker",
        "Date",
        daily_change().alias("Daily_Change"),
        daily_range().alias("Daily_Volatility"),
    )


def top_days(df: DataFrame, key: Column, k: int) -> DataFrame:
    """The first ``k`` rows of each ticker by ``key``, ties to the earlier Date.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle (WindowGroupLimit), so each map task sends at most ``k`` rows per
    ticker.
    """
    w = Window.partitionBy("Ticker").orderBy(key, F.col("Date").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_gainers(bars: DataFrame, lo, hi, k: int = 3) -> DataFrame:
    ranked = top_days(
        bars.where(in_range(lo, hi)).withColumn("Daily_Change", daily_change()),
        F.col("Daily_Change").desc_nulls_last(),
        k,
    )
    return ranked.select("Ticker", "rank", "Date", "Daily_Change")


def top_losers(bars: DataFrame, lo, hi, k: int = 3) -> DataFrame:
    ranked = top_days(
        bars.where(in_range(lo, hi)).withColumn("Daily_Change", daily_change()),
        F.col("Daily_Change").asc_nulls_last(),
        k,
    )
    return ranked.select("Ticker", "rank", "Date", "Daily_Change")


def top_volume_days(bars: DataFrame, lo, hi, k: int = 5) -> DataFrame:
    ranked = top_days(
        bars.where(in_range(lo, hi)), F.col("Volume").desc_nulls_last(), k
    )
    return ranked.select(
        "rank",
        *BAR_COLUMNS,
        daily_range().alias("Daily_Volatility"),
        daily_change().alias("Daily_Change"),
    )


def ticker_report(metrics: DataFrame, lo, hi, raw_volume: str = "Raw_Volume") -> DataFrame:
    """One summary row per ticker with a bar in range.

    ``metrics`` carries the unfilled volume as ``raw_volume``: totals use the
    volumes as delivered. The aggregate groups by the window's own partition
    key, so it reuses the windows' shuffle. "Latest" values come from
    ``max_by(value, Date)``, which keeps a NULL RSI or Sharpe on the last day.
    """
    return (
        metrics.where(in_range(lo, hi))
        .groupBy("Ticker")
        .agg(
            F.count(F.lit(1)).alias("bar_count"),
            F.max_by("Close", "Date").alias("latest_close"),
            F.avg("Close").alias("average_close"),
            F.coalesce(F.sum(raw_volume), F.lit(0)).cast("bigint").alias("total_volume"),
            F.max_by("RSI", "Date").alias("latest_rsi"),
            F.max_by("Sharpe_Ratio", "Date").alias("latest_sharpe"),
            F.avg(daily_range()).alias("average_daily_range"),
        )
    )


def indicator_series(metrics: DataFrame, lo, hi) -> DataFrame:
    return metrics.where(in_range(lo, hi)).select("Ticker", "Date", "RSI", "Sharpe_Ratio", "MA_20")


def volume_series(bars: DataFrame, lo, hi) -> DataFrame:
    return bars.where(in_range(lo, hi)).select("Ticker", "Date", "Volume")


def distinct_tickers(bars: DataFrame) -> DataFrame:
    return bars.select("Ticker").distinct()


def ticker_count(bars: DataFrame) -> DataFrame:
    """Exact count of distinct tickers, one row, 0 when there are none.

    Planned as a partial distinct aggregate (each map task sends its distinct
    tickers once), then a single count.
    """
    return bars.agg(F.count_distinct("Ticker").cast("bigint").alias("ticker_count"))


def date_bounds(bars: DataFrame) -> DataFrame:
    return bars.agg(F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))


def approx_distinct_tickers(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ticker texts.

    Each task keeps a fixed-size sketch, so memory does not grow with the
    data; at ``rsd`` = 1% the estimate is within 5% with high probability.
    """
    return feed.agg(F.approx_count_distinct("Ticker", rsd).cast("double").alias("distinct_estimate"))


def universe_coverage(lists: DataFrame, bars: DataFrame) -> DataFrame:
    """Per distinct (list_name, Ticker): how many bars and over which days.

    Bars are first reduced to one summary row per ticker (a partial aggregate),
    so the join to the lists only moves one row per ticker.
    """
    per_ticker = bars.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )
    entries = lists.select("list_name", "Ticker").distinct()
    return entries.join(per_ticker, "Ticker", "left").select(
        "list_name",
        "Ticker",
        F.coalesce(F.col("n_bars"), F.lit(0)).cast("bigint").alias("n_bars"),
        "first_date",
        "last_date",
    )


_NUMERIC_PROFILE = ["Open", "High", "Low", "Close", "Volume", "batch_id"]


def table_profile(feed: DataFrame) -> DataFrame:
    """Row count and per-column NULL count, minimum and maximum, in one pass.

    All 9 columns are profiled by a single global aggregate (partial per task,
    one tiny final merge), then unpivoted to one row per column. NaN is not
    NULL and is left out of the extremes; +infinity counts. Dates print as
    ``yyyy-MM-dd`` and timestamps as UTC ``yyyy-MM-dd HH:mm:ss.SSSSSS``
    whatever the session time zone.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in FEED_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c in _NUMERIC_PROFILE:
            v = F.col(c).cast("double")
            clean = F.when(~F.isnan(v), v)
            aggs += [F.min(clean).alias(f"{c}__min"), F.max(clean).alias(f"{c}__max")]
        else:
            aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    one = feed.agg(*aggs)

    def as_text(c: str, side: str) -> Column:
        v = F.col(f"{c}__{side}")
        if c == "Date":
            return F.date_format(v, "yyyy-MM-dd")
        if c == "fetched_at":
            utc = F.to_utc_timestamp(v, F.current_timezone())
            return F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return v.cast("string")

    entries = []
    for c in FEED_COLUMNS:
        numeric = c in _NUMERIC_PROFILE
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col(f"{c}__nulls").cast("bigint").alias("null_count"),
                (F.col(f"{c}__min") if numeric else F.lit(None)).cast("double").alias("min_num"),
                (F.col(f"{c}__max") if numeric else F.lit(None)).cast("double").alias("max_num"),
                (F.lit(None).cast("string") if numeric else as_text(c, "min")).alias("min_text"),
                (F.lit(None).cast("string") if numeric else as_text(c, "max")).alias("max_text"),
            )
        )
    return one.select(F.inline(F.array(*entries)))


def delivery_health(feed: DataFrame) -> DataFrame:
    """Per delivery: size, validity, tickers, date span and how far behind it ran.

    One grouped aggregate by ``batch_id``, partial before the shuffle, so a
    delivery holding a large share of the feed is reduced map-side.
    ``max_days_behind`` is the largest gap in calendar days between the
    delivery's landing day (UTC) and the date of a valid bar it carried.
    """
    valid = is_valid_bar()
    landed_day = F.to_date(F.to_utc_timestamp(F.col("fetched_at"), F.current_timezone()))
    return feed.groupBy("batch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col("Ticker"))).alias("tickers"),
        F.min(F.when(valid, F.col("Date"))).alias("first_date"),
        F.max(F.when(valid, F.col("Date"))).alias("last_date"),
        F.max(F.when(valid, F.datediff(landed_day, F.col("Date")))).alias("max_days_behind"),
    )
