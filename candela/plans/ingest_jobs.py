"""Ingestion jobs: download frames to long bars, CSV landing and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.calendar import with_calendar_parts
from candela.functions.validation import is_valid_bar
from candela.operators.fill import ffill_by_ticker as fill_per_ticker
from candela.operators.fill import ffill_in_file_order
from candela.operators.reshape import (
    close_matrix as pivot_closes,
    list_members,
    trailing_window,
    valid_long_quote,
    watchlist_columns,
    wide_to_long as reshape_long,
)
from candela.plans.common import CORE_LIST, latest_request
from candela.schema import BAR_COLUMNS, CALENDAR_COLUMNS
from candela.session import work_dir
from candela.sources.csv_text import parse_csv_lines, read_csv_folder
from candela.sources.landed import landed_table
from candela.sources.sinks import write_csv, write_parquet

FILL_COLUMNS = ["Open", "High", "Low", "Close", "Volume"]


def wide_to_long(spark: SparkSession, root: str) -> DataFrame:
    """Every download row as one long row per watchlist ticker."""
    return reshape_long(landed_table(spark, root, "wide_quotes"))


def request_bars(wide: DataFrame, request_id: int) -> DataFrame:
    """Long bars of one request inside its trailing 730-day window."""
    one = wide.where(F.col("request_id") == F.lit(request_id))
    return reshape_long(one).where(trailing_window("Date", "as_of"))


def quotes_for_list(
    spark: SparkSession, root: str, request_id: int | None = None, list_name: str = CORE_LIST
) -> DataFrame:
    """Validated long bars of one request for the tickers of one list.

    Keeping only the list's tickers is a left-semi join on exact text, so a
    ticker named twice in the list adds nothing; copies of a download row
    collapse to one bar per (Ticker, Date).
    """
    wide = landed_table(spark, root, "wide_quotes")
    rid = latest_request(wide) if request_id is None else request_id
    members = list_members(landed_table(spark, root, "ticker_lists"), list_name)
    long = request_bars(wide, rid).join(members, "Ticker", "left_semi")
    return long.where(is_valid_bar()).select(*BAR_COLUMNS).dropDuplicates()


def ingest_quotes(
    spark: SparkSession,
    root: str,
    request_id: int | None = None,
    list_name: str = CORE_LIST,
    out_path: str | None = None,
) -> DataFrame:
    """Write one request's validated bars as a CSV folder and read it back."""
    out_path = out_path or work_dir(spark, "landing-csv")
    write_csv(quotes_for_list(spark, root, request_id, list_name), out_path)
    return read_csv_folder(spark, out_path)


def close_matrix(spark: SparkSession, root: str, request_id: int | None = None) -> DataFrame:
    """Date-by-ticker closes of the watchlist from one download."""
    wide = landed_table(spark, root, "wide_quotes")
    rid = latest_request(wide) if request_id is None else request_id
    tickers = watchlist_columns(wide)
    long = request_bars(wide, rid).where(valid_long_quote())
    return pivot_closes(long, tickers)


def parsed_csv(spark: SparkSession, root: str) -> DataFrame:
    return parse_csv_lines(landed_table(spark, root, "csv_lines"))


def ffill_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Parsed CSV bars with prices and volume filled forward within each ticker."""
    rows = parsed_csv(spark, root)
    return fill_per_ticker(rows, FILL_COLUMNS, order=["file_name", "line_no"]).select(
        "file_name", "line_no", *BAR_COLUMNS
    )


def ffill_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Parsed CSV bars filled forward in whole-table (file, line) order."""
    rows = parsed_csv(spark, root)
    return ffill_in_file_order(rows, BAR_COLUMNS).select("file_name", "line_no", *BAR_COLUMNS)


def staged_bars(rows: DataFrame) -> DataFrame:
    """Dated rows, filled forward per ticker, with calendar columns."""
    dated = rows.where(F.col("Date").isNotNull())
    filled = fill_per_ticker(dated, FILL_COLUMNS, order=["file_name", "line_no"])
    return with_calendar_parts(filled, year_month=False)


def stage_bars(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Load landed CSV bars into an unpartitioned, typed Parquet table."""
    out_path = out_path or work_dir(spark, "staged")
    staged = staged_bars(parsed_csv(spark, root)).select(
        "file_name", "line_no", *BAR_COLUMNS, *CALENDAR_COLUMNS
    )
    write_parquet(staged, out_path)
    return spark.read.parquet(out_path)
