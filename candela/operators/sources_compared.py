"""Bars of one ticker and day from several sources: which one counts, and where they contradict each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.validation import is_valid_bar
from candela.operators.current import KEY, VERSION_ORDER
from candela.schema import BAR_COLUMNS

CLOSE_TOLERANCE = 1e-6


def backfill(feed: DataFrame, files: DataFrame) -> DataFrame:
    """The current bars of ``feed``, completed with bars that only the landed ``files`` hold.

    A valid feed row always wins over file rows; among file rows the last line of the newest file does. Both sources meet in one
    aggregate that keeps a single row per ticker and day in each task before the shuffle. ``source`` tells where a bar is from.
    """
    newest = ["_from_feed", "fetched_at", "file_name", "line_no", *VERSION_ORDER[1:]]
    rows = feed.withColumn("_from_feed", F.lit(True)).unionByName(
        files.withColumn("_from_feed", F.lit(False)), allowMissingColumns=True
    )
    best = rows.where(is_valid_bar()).groupBy(*KEY).agg(F.max(F.struct(*newest)).alias("best"))
    return best.select(
        *(F.col(c) if c in KEY else F.col(f"best.{c}").alias(c) for c in BAR_COLUMNS),
        F.when(F.col("best._from_feed"), "feed").otherwise("csv").alias("source"),
    )


def _differ(a: str, b: str) -> Column:
    """Whether two sources have a bar and disagree; rounded prices may be a millionth apart."""
    x, y = F.col(f"{a}.Close"), F.col(f"{b}.Close")
    apart = (x != y) & ~F.coalesce(F.abs(x - y) <= CLOSE_TOLERANCE * F.least(x, y), F.lit(False))
    volume = ~F.col(f"{a}.Volume").eqNullSafe(F.col(f"{b}.Volume"))
    return F.col(a).isNotNull() & F.col(b).isNotNull() & (apart | volume)


def reconcile(sources: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Ticker-days on which two sources have bars that differ in Close or Volume.

    ``sources`` names each table of bars and the columns that tell its newest row. Returns each source's close and volume,
    null where it has no valid bar. One aggregate compares them all, with one row per source and key after each task.
    """
    rows = None
    for name, (bars, newest) in sources.items():
        own = bars.where(is_valid_bar()).select(*KEY, F.struct(*newest, "Close", "Volume").alias(name))
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    one = rows.groupBy(*KEY).agg(*(F.max(name).alias(name) for name in sources))
    names = list(sources)
    pairs = [_differ(a, b) for i, a in enumerate(names) for b in names[:i]]
    return one.where(reduce(lambda a, b: a | b, pairs)).select(
        *KEY,
        *(F.col(f"{name}.{field}").alias(f"{name}_{field.lower()}") for field in ("Close", "Volume") for name in names),
    )
