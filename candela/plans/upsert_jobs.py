"""Merging landed deliveries into the stored current-bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.plans.common import feed
from candela.plans.store import BarStore, merge_feed
from candela.session import work_dir


def upsert_bars(
    spark: SparkSession,
    root: str,
    store_path: str | None = None,
    deliveries_per_merge: int | None = None,
    buckets: int | None = None,
    period: str | None = None,
) -> DataFrame:
    """Merge every unmerged delivery of the landed feed; return the stored table."""
    store = BarStore(spark, store_path or work_dir(spark, "bar-store"), buckets, period)
    merge_feed(store, feed(spark, root), deliveries_per_merge)
    return store.current()
