"""Jobs over the whole market: periods, gaps, breadth, track records, trades, risk, and sources compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import history, market, mixes, sources_compared, strategy
from candela.operators.current import valid_rows
from candela.operators.indicators import financial_metrics
from candela.operators.reshape import wide_to_long
from candela.plans.common import bars, feed
from candela.session import work_dir
from candela.sources.csv_text import parse_csv_lines
from candela.sources.landed import landed_table
from candela.sources.sinks import write_parquet


def period_bars(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    """Monthly or weekly bars of every ticker."""
    return market.period_bars(bars(spark, root), period)


def trading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Market days missing inside each ticker's history."""
    # Every valid row's date is a market day, so the calendar needs no choice of versions.
    return market.trading_gaps(bars(spark, root), valid_rows(feed(spark, root)))


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """How many tickers rose, fell or stood above their average on each day."""
    return market.market_breadth(bars(spark, root))


def crossover_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades on crossings of the 5-row and 20-row averages."""
    return strategy.crossover_trades(bars(spark, root))


def list_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily return and level of every ticker list."""
    return strategy.list_performance(bars(spark, root), landed_table(spark, root, "ticker_lists"))


def indicator_backtest(
    spark: SparkSession, root: str, indicator: str = "Sharpe_Ratio", horizon: int = 20
) -> DataFrame:
    """Mean later return of ten groups of tickers a day, by an indicator."""
    return strategy.indicator_backtest(financial_metrics(bars(spark, root)), indicator, horizon)


def risk_report(spark: SparkSession, root: str, lo: str, hi: str, benchmark: str) -> DataFrame:
    """Bad-day loss, beta and deepest fall of every ticker over a date range."""
    return strategy.risk_report(bars(spark, root), lo, hi, benchmark)


def best_mix(spark: SparkSession, root: str, lo: str, hi: str) -> DataFrame:
    """Per ticker list, the weights that had the highest Sharpe ratio over a date range."""
    return mixes.best_mix(bars(spark, root), landed_table(spark, root, "ticker_lists"), lo, hi)


def signal_history(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's indicators as they stood after each delivery."""
    return history.signal_history(feed(spark, root))


def backfill_bars(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the current bars, completed from landed CSV files, and read them back."""
    out_path = out_path or work_dir(spark, "backfilled")
    files = parse_csv_lines(landed_table(spark, root, "csv_lines"))
    write_parquet(sources_compared.backfill(feed(spark, root), files), out_path)
    return spark.read.parquet(out_path)


def reconcile_sources(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days on which feed, CSV files and wide downloads contradict each other."""
    wide = landed_table(spark, root, "wide_quotes")
    return sources_compared.reconcile(
        {
            "feed": (feed(spark, root), ["fetched_at"]),
            "csv": (parse_csv_lines(landed_table(spark, root, "csv_lines")), ["file_name", "line_no"]),
            "wide": (wide_to_long(wide), ["as_of", "request_id"]),
        }
    )
