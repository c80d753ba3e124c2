"""Keep a per-ticker summary current from the streamed feed.

A ticker's summary (latest close, bar count, average close, total volume) is put together from partial figures, one
row per ticker and period. Each micro-batch merges into the bar store, then recomputes the partial figures of the
periods that it touched from their stored bars, so that a revised bar replaces its earlier version in every figure
and no batch reads a ticker's whole history. The few partial rows of a ticker combine when the summary is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators.current import valid_rows
from candela.plans.cells import CellTable
from candela.plans.store import BarStore
from candela.streaming.feed import feed_stream, run_batches

PARTIAL_SCHEMA = (
    T.StructType()
    .add("Ticker", "string")
    .add("last_date", "date")
    .add("latest_close", "double")
    .add("bar_count", "long")
    .add("close_sum", "double")
    .add("total_volume", "long")
    .add("period", "string")
    .add("bucket", "integer")
)


def ticker_snapshot(bars: DataFrame) -> DataFrame:
    """Per-ticker summary of a bar set with one row per (Ticker, Date)."""
    return bars.groupBy("Ticker").agg(
        F.max("Date").alias("last_date"),
        F.max_by("Close", "Date").alias("latest_close"),
        F.count(F.lit(1)).cast("bigint").alias("bar_count"),
        F.avg("Close").alias("average_close"),
        F.coalesce(F.sum("Volume"), F.lit(0)).cast("bigint").alias("total_volume"),
    )


def partial_figures(stored: DataFrame) -> DataFrame:
    """One row per ticker and period of stored bars, with figures that combine over periods."""
    return stored.groupBy("Ticker", "period", "bucket").agg(
        F.max("Date").alias("last_date"),
        F.max_by("Close", "Date").alias("latest_close"),
        F.count(F.lit(1)).alias("bar_count"),
        F.sum("Close").alias("close_sum"),
        F.coalesce(F.sum("Volume"), F.lit(0)).alias("total_volume"),
    )


def combined(partial: DataFrame) -> DataFrame:
    """The summary of each ticker from its partial figures."""
    return partial.groupBy("Ticker").agg(
        F.max("last_date").alias("last_date"),
        F.max_by("latest_close", "last_date").alias("latest_close"),
        F.sum("bar_count").alias("bar_count"),
        (F.sum("close_sum") / F.sum("bar_count")).alias("average_close"),
        F.sum("total_volume").alias("total_volume"),
    )


def refresh_partials(store: BarStore, table: CellTable, batch: DataFrame, update_id: str) -> bool:
    """Recompute the partial figures of every cell that ``batch`` has bars for."""
    if update_id in table.committed_ids():
        return False
    touched = store.with_cells(valid_rows(batch)).select("period", "bucket").distinct()
    cells = [tuple(cell) for cell in touched.collect()]
    return table.replace_cells(update_id, partial_figures(store.cells.read_cells(cells)))


def stream_ticker_snapshot(
    spark: SparkSession,
    landing: str,
    work: str,
    files_per_trigger: int = 2,
    buckets: int | None = None,
    period: str | None = None,
) -> DataFrame:
    """Stream the landed feed into the bar store and the per-ticker summary."""
    work = f"{work}/ticker-snapshot"
    store = BarStore(spark, f"{work}/store", buckets, period)
    table = CellTable(spark, f"{work}/figures", ["period", "bucket"], PARTIAL_SCHEMA)

    def each(batch: DataFrame, update_id: str) -> None:
        batch = batch.persist()
        try:
            store.merge(batch, update_id)
            table.recover()
            refresh_partials(store, table, batch, update_id)
        finally:
            batch.unpersist()

    run_batches(feed_stream(spark, landing, files_per_trigger), each, f"{work}/checkpoint")
    return combined(table.read())
