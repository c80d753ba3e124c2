"""Shared inputs of the jobs: landed tables and the valid bar set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.current import bars as valid_bar_set
from candela.sources.landed import landed_table

# The dates of the SQL restatements of the report jobs, the benchmark ticker for
# single-ticker views, and the core watchlist.
REPORT_FROM = "2023-01-01"
REPORT_TO = "2024-12-31"
SLICE_TICKER = "ZQIX"
CORE_LIST = "core"
UNIVERSE_DAY = "2024-07-01"
REFRESH_FROM = "2024-07-01"
KNOWN_AT = "2022-06-30 00:00:00Z"


def feed(spark: SparkSession, root: str) -> DataFrame:
    return landed_table(spark, root, "bar_feed")


def bars(spark: SparkSession, root: str) -> DataFrame:
    """The valid bar set: validated feed rows, one preferred version per key."""
    return valid_bar_set(feed(spark, root))


def latest_request(wide: DataFrame) -> int:
    """The request with the latest ``as_of`` (highest id among equals).

    A one-row aggregate; only that scalar reaches the driver.
    """
    row = wide.agg(F.max_by("request_id", F.struct("as_of", "request_id")).alias("r")).first()
    if row is None or row["r"] is None:
        raise ValueError("no download request found")
    return int(row["r"])
