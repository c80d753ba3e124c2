"""Column names and schemas of the bar tables."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_COLUMNS = ["Open", "High", "Low", "Close"]
BAR_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Volume", "Ticker"]
FEED_COLUMNS = BAR_COLUMNS + ["batch_id", "fetched_at"]
CALENDAR_COLUMNS = ["Year", "Month", "Day", "DayOfWeek"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Ticker", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    list(BAR_SCHEMA.fields)
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

QUOTE_STRUCT = T.StructType(
    [
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
    ]
)

# Columns added by the indicator layer, in output order.
CLEAN_COLUMNS = ["MA_5", "Volatility"]
METRIC_COLUMNS = [
    "MA_20",
    "Change",
    "Gain",
    "Loss",
    "Avg_Gain",
    "Avg_Loss",
    "RS",
    "RSI",
    "Daily_Return",
    "Mean_Return",
    "Std_Dev_Return",
    "Sharpe_Ratio",
]
