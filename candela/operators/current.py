"""Choosing the current version of each bar from a feed of deliveries.

A bar is keyed by ``(Ticker, Date)`` and may arrive many times: late, again
with equal values, or revised. The current version is the valid row with the
latest ``fetched_at``; ties go to the highest Close, then Volume (NULL
lowest), Open, High and Low. Because that choice is a maximum over a total
order, it is associative and commutative: merging deliveries in any order, in
any grouping, any number of times gives the same table.

The choice is one aggregate, ``max(struct(order keys..., payload...))`` per
key, which Spark plans with a partial (map-side) aggregate before the shuffle.
A ticker that is re-delivered in full every day therefore shrinks to one row
per bar and map task before anything crosses the network, instead of sending
every copy to the task that owns the ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.validation import is_valid_bar, reject_reason
from candela.schema import BAR_COLUMNS, FEED_COLUMNS

KEY = ["Ticker", "Date"]
# Order of preference among versions of one bar, most significant first.
VERSION_ORDER = ["fetched_at", "Close", "Volume", "Open", "High", "Low"]


def valid_rows(feed: DataFrame) -> DataFrame:
    """Rows passing validation; repeats stay repeated."""
    return feed.where(is_valid_bar())


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Rows failing validation, with the first rule each broke."""
    return feed.withColumn("reject_reason", reject_reason()).where(
        F.col("reject_reason").isNotNull()
    )


def latest_versions(
    rows: DataFrame, extra: list[str] | None = None, with_delivery: bool = True
) -> DataFrame:
    """One row per (Ticker, Date): the preferred version among ``rows``.

    ``rows`` must be valid feed rows. Struct comparison orders fields left to
    right with NULL lowest, which is exactly the tie-break rule. ``extra``
    columns ride along in the struct and come from the chosen row. Without
    ``with_delivery`` the result has only the bar columns, and ``batch_id``
    is not carried through the shuffle.
    """
    payload = ["batch_id"] if with_delivery and "batch_id" in rows.columns else []
    payload += [c for c in (extra or []) if c in rows.columns]
    best = F.max(F.struct(*VERSION_ORDER, *payload)).alias("_v")
    out = rows.groupBy(*KEY).agg(best)
    names = FEED_COLUMNS if with_delivery else BAR_COLUMNS
    cols = [F.col(f"_v.{c}").alias(c) if c not in KEY else F.col(c) for c in names]
    extras = [F.col(f"_v.{c}").alias(c) for c in (extra or []) if c in rows.columns]
    return out.select(*cols, *extras)


def current_bars(feed: DataFrame) -> DataFrame:
    """The valid bar set: validated, then one preferred version per key.

    Columns: the bar columns plus ``batch_id`` and ``fetched_at`` of the
    chosen delivery.
    """
    return latest_versions(valid_rows(feed))


def bars(feed: DataFrame) -> DataFrame:
    """The valid bar set with only the seven bar columns."""
    return latest_versions(valid_rows(feed), with_delivery=False)


def bars_as_known_at(feed: DataFrame, instant) -> DataFrame:
    """Current bars as known at ``instant``: deliveries landed by then only.

    The ``fetched_at`` bound is a plain comparison, so it reaches the Parquet
    scan as a pushed filter and skips row groups landed later.
    """
    ts = F.lit(instant).cast("timestamp") if not hasattr(instant, "_jc") else instant
    return current_bars(feed.where(F.col("fetched_at") <= ts))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column.

    Spark's grouping treats NULL as equal to NULL and normalises NaN so that
    NaN equals NaN; text compares exactly. The aggregate runs partially before
    the shuffle, so exact repeats collapse map-side.
    """
    return df.dropDuplicates()


def key_conflicts(feed: DataFrame) -> DataFrame:
    """Keys that keep two or more different versions after whole-row dedup.

    One aggregate per key counts distinct versions (the seven bar columns)
    and all deliveries, so conflicts and repeats are measured in one pass.
    ``count(DISTINCT struct)`` counts a NULL Volume equal to another NULL
    Volume, because the struct itself is never NULL.
    """
    rows = valid_rows(feed)
    version = F.struct(*BAR_COLUMNS)
    return (
        rows.groupBy(*KEY)
        .agg(
            F.count_distinct(version).alias("versions"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min("Close").alias("min_close"),
            F.max("Close").alias("max_close"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "Ticker",
            "Date",
            "versions",
            "deliveries",
            "first_fetched_at",
            "last_fetched_at",
            "min_close",
            "max_close",
        )
    )


def bar_revisions(feed: DataFrame) -> DataFrame:
    """Bars whose Close or Volume changed between landings, with first and latest values.

    The valid rows of one bar that landed at the same time count as one landing, with the
    preferred row's values. A value that changed and changed back counts; NULL is a value.
    """
    landings = valid_rows(feed).groupBy(*KEY, "fetched_at").agg(F.max(F.struct("Close", "Volume")).alias("v"))
    spans = landings.groupBy(*KEY).agg(
        F.min(F.struct("fetched_at", "v")).alias("first"),
        F.max(F.struct("fetched_at", "v")).alias("last"),
        F.min("v").alias("low"),
        F.max("v").alias("high"),
    )
    return spans.where(~F.col("low").eqNullSafe(F.col("high"))).select(
        *KEY,
        *(
            F.col(f"{side}.{field}").alias(f"{side}_{name}")
            for side in ("first", "last")
            for field, name in (("v.Close", "close"), ("v.Volume", "volume"), ("fetched_at", "fetched_at"))
        ),
    )
