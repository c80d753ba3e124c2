"""Daily full refresh: one download through every layer to the metrics table.

Layers, each at its own path under the output folder and each rebuilt whole
from the layer before it:

1. ``csv``: the request's validated long bars for the watchlist, as CSV;
2. ``staged``: the CSV read back by header name, gaps filled per ticker,
   calendar columns added, as Parquet;
3. ``partitioned``: the staged bars laid out by Ticker and YearMonth;
4. ``cleaned``: deduplicated, volume filled, MA_5 and Volatility added;
5. ``metrics``: every indicator column, calendar columns kept.

Every write replaces its folder and refuses a target that overlaps what the
step reads. Because each layer is a pure function of the previous one, a rerun
for the same request leaves identical tables, and a rerun after a stop at any
layer rebuilds the remaining layers with no row lost or doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.calendar import with_calendar_parts
from candela.operators.indicators import clean_bars, financial_metrics
from candela.plans.common import CORE_LIST
from candela.plans.ingest_jobs import FILL_COLUMNS, quotes_for_list
from candela.schema import BAR_COLUMNS, BAR_SCHEMA, CALENDAR_COLUMNS, CLEAN_COLUMNS, METRIC_COLUMNS
from candela.session import work_dir
from candela.sources.csv_text import read_csv_folder
from candela.sources.sinks import write_csv, write_parquet, write_partitioned

CALENDAR_OUT = CALENDAR_COLUMNS + ["YearMonth"]


@dataclass(frozen=True)
class Layers:
    root: str

    @property
    def csv(self) -> str:
        return f"{self.root}/csv"

    @property
    def staged(self) -> str:
        return f"{self.root}/staged"

    @property
    def partitioned(self) -> str:
        return f"{self.root}/partitioned"

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"


def _fill_per_ticker(df: DataFrame) -> DataFrame:
    """Fill NULL prices and volume from the ticker's previous bar (one row per key)."""
    upto = Window.partitionBy("Ticker").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in FILL_COLUMNS})


def _partitioned_schema() -> T.StructType:
    fields = list(BAR_SCHEMA.fields) + [T.StructField(c, T.IntegerType()) for c in CALENDAR_COLUMNS]
    return T.StructType(fields + [T.StructField("YearMonth", T.StringType())])


def daily_refresh(
    spark: SparkSession,
    root: str,
    request_id: int | None = None,
    list_name: str = CORE_LIST,
    out: str | None = None,
) -> DataFrame:
    """Run the full refresh for one request (the latest by default)."""
    layers = Layers((out or work_dir(spark, "refresh")).rstrip("/"))

    write_csv(quotes_for_list(spark, root, request_id, list_name), layers.csv)

    staged = with_calendar_parts(_fill_per_ticker(read_csv_folder(spark, layers.csv)), year_month=False)
    write_parquet(staged, layers.staged, sources=[layers.csv], sort_within=["Ticker", "Date"])

    partitioned = with_calendar_parts(spark.read.parquet(layers.staged))
    write_partitioned(
        partitioned, layers.partitioned, ["Ticker", "YearMonth"], sources=[layers.staged],
        sort_within=["Date"],
    )

    laid_out = spark.read.schema(_partitioned_schema()).parquet(layers.partitioned)
    cleaned = clean_bars(laid_out.dropDuplicates(), keep=CALENDAR_OUT)
    write_parquet(cleaned, layers.cleaned, sources=[layers.partitioned], sort_within=["Ticker", "Date"])

    metrics = financial_metrics(spark.read.parquet(layers.cleaned), keep=CALENDAR_OUT)
    write_parquet(metrics, layers.metrics, sources=[layers.cleaned], sort_within=["Ticker", "Date"])

    return spark.read.parquet(layers.metrics).select(
        *BAR_COLUMNS, *CLEAN_COLUMNS, *METRIC_COLUMNS, *CALENDAR_OUT
    )
