"""Keep the current-bar table up to date from the landed feed read as a stream.

Late and revised bars need no watermark: the stored table is merged with the
preference rule (latest delivery, then the tie-breaks), so a bar arriving 90
trading days late, or revised later still, replaces its key whatever the
arrival order, and no bar is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.plans.store import BarStore
from candela.streaming.feed import feed_stream, run_batches


def stream_bar_upsert(
    spark: SparkSession,
    landing: str,
    work: str,
    files_per_trigger: int = 2,
    buckets: int | None = None,
    period: str | None = None,
) -> DataFrame:
    """Merge every micro-batch of the landed feed into ``<work>/bar-upsert/store``."""
    work = f"{work}/bar-upsert"
    store = BarStore(spark, f"{work}/store", buckets, period)

    def merge_batch(batch: DataFrame, update_id: str) -> None:
        store.merge(batch, update_id)

    run_batches(
        feed_stream(spark, landing, files_per_trigger), merge_batch, f"{work}/checkpoint"
    )
    return store.current()
