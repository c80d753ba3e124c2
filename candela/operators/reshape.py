"""Reshaping download frames and choosing universes of tickers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.validation import valid_prices
from candela.schema import FEED_COLUMNS, PRICE_COLUMNS

QUOTE_FIELDS = ["Open", "High", "Low", "Close", "Volume"]
_WIDE_KEYS = ["request_id", "as_of", "Date"]


def watchlist_columns(wide: DataFrame) -> list[str]:
    """The per-ticker struct columns of a wide download frame, in order.

    Read from the schema, so no job runs to discover the watchlist.
    """
    return [
        f.name
        for f in wide.schema.fields
        if isinstance(f.dataType, T.StructType)
        and {s.name for s in f.dataType.fields} >= set(QUOTE_FIELDS)
    ]


def wide_to_long(wide: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """One long row per wide row and watchlist column; empty bars are kept.

    ``inline`` over an array of per-ticker structs expands each row in place
    (a Generate node inside the scan's stage), so the reshape is one pass with
    no shuffle. A NULL struct gives NULL in all five fields; NaN stays NaN.
    """
    names = tickers if tickers is not None else watchlist_columns(wide)
    keys = [c for c in _WIDE_KEYS if c in wide.columns]
    entries = [
        F.struct(
            F.lit(name).alias("Ticker"),
            *[F.col(f"`{name}`").getField(f).alias(f) for f in QUOTE_FIELDS],
        )
        for name in names
    ]
    if not entries:
        raise ValueError("the download frame has no per-ticker quote columns")
    return wide.select(*keys, F.inline(F.array(*entries)))


def trailing_window(date: str, as_of: Column | str, days: int = 730) -> Column:
    """``as_of - days <= date < as_of``: the trailing window, end day excluded."""
    end = F.col(as_of) if isinstance(as_of, str) else as_of
    return (F.col(date) >= F.date_sub(end, days)) & (F.col(date) < end)


def list_members(lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct tickers of one list, as typed (exact text)."""
    return lists.where(F.col("list_name") == list_name).select("Ticker").distinct()


def select_universe(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Bars whose Ticker equals, as exact text, a member of the list.

    A left-semi join: each bar is kept at most once however often its ticker
    is listed. Spark broadcasts the member list when its measured size is
    under the broadcast threshold (AQE checks it at run time); a long list is
    shuffled instead.
    """
    return bars.join(members.select("Ticker"), "Ticker", "left_semi")


def close_matrix(long_bars: DataFrame, tickers: list[str]) -> DataFrame:
    """Date-by-ticker closes from validated long bars of one download.

    A grouped pivot over an explicit ticker list (no job to discover values);
    duplicated download rows carry equal values, so ``max`` collapses them.
    """
    return (
        long_bars.groupBy("Date")
        .pivot("Ticker", tickers)
        .agg(F.max("Close"))
        .select("Date", *[F.col(f"`{t}`").cast("double").alias(t) for t in tickers])
    )


def valid_long_quote() -> Column:
    """Validation of a long quote row without the ticker rule."""
    return F.col("Date").isNotNull() & valid_prices(PRICE_COLUMNS)


def union_feeds(feed: DataFrame, parsed_csv: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing on one side are NULL."""
    cols = FEED_COLUMNS + ["file_name", "line_no"]
    return (
        feed.unionByName(parsed_csv, allowMissingColumns=True)
        .select(*cols)
    )


__all__ = [
    "close_matrix",
    "list_members",
    "select_universe",
    "trailing_window",
    "union_feeds",
    "valid_long_quote",
    "watchlist_columns",
    "wide_to_long",
]
