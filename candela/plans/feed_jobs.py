"""Jobs over the landed feed as delivered: validation, dedup, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import current, report
from candela.operators.reshape import union_feeds as union_by_name
from candela.plans.common import feed
from candela.schema import FEED_SCHEMA
from candela.session import work_dir
from candela.sources.csv_text import parse_csv_lines
from candela.sources.landed import landed_table
from candela.sources.parquet_folder import read_parquet_folder
from candela.sources.sinks import write_parquet


def validate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows passing the date, ticker-format and price checks."""
    return current.valid_rows(feed(spark, root))


def quarantine_bars(
    spark: SparkSession, root: str, kept_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Write valid rows and rejected rows (with the first broken rule) apart.

    Both tables come from one scan each; the rule is deterministic, so every
    input row lands in exactly one of them. Returns the quarantine table.
    """
    base = None if kept_path and quarantine_path else work_dir(spark, "quarantine")
    kept_path = kept_path or f"{base}/kept"
    quarantine_path = quarantine_path or f"{base}/quarantine"
    src = feed(spark, root)
    write_parquet(current.valid_rows(src), kept_path)
    write_parquet(current.rejected_rows(src), quarantine_path)
    return spark.read.parquet(quarantine_path)


def dedup_feed(spark: SparkSession, root: str) -> DataFrame:
    return current.dedup_rows(feed(spark, root))


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return current.key_conflicts(feed(spark, root))


def bars_as_known_at(spark: SparkSession, root: str, instant: str) -> DataFrame:
    return current.bars_as_known_at(feed(spark, root), instant)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return report.table_profile(feed(spark, root))


def approx_distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    return report.approx_distinct_tickers(feed(spark, root))


def delivery_health(spark: SparkSession, root: str) -> DataFrame:
    """Per-delivery monitoring figures of the landed feed."""
    return report.delivery_health(feed(spark, root))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Revised bars of the landed feed, with first and latest values."""
    return current.bar_revisions(feed(spark, root))


def csv_read(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars of the landed CSV files."""
    return parse_csv_lines(landed_table(spark, root, "csv_lines"))


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows and parsed CSV rows in one bar set, aligned by name."""
    return union_by_name(feed(spark, root), csv_read(spark, root))


def read_table_folder(spark: SparkSession, path: str) -> DataFrame:
    """A feed-shaped Parquet table spread over files and plain subfolders."""
    return read_parquet_folder(spark, path, FEED_SCHEMA)


__all__ = [
    "approx_distinct_tickers",
    "bar_revisions",
    "bars_as_known_at",
    "csv_read",
    "dedup_feed",
    "delivery_health",
    "key_conflicts",
    "quarantine_bars",
    "read_table_folder",
    "table_profile",
    "union_feeds",
    "validate_bars",
]
