"""DuckDB restatements for the valid bar set and its metrics.

These statements restate, over the landed tables registered as views, what
the jobs compute; the test suite runs them in DuckDB and compares results.
They are shared building blocks of the per-job restatements.
"""

# Validation rule over the landed feed as a WHERE clause. A NaN is neither
# finite nor infinite; that test also catches NaN bit patterns that DuckDB's
# isnan() does not report.
VALID_BAR_PREDICATE = """
    Date IS NOT NULL
    AND coalesce(regexp_full_match(Ticker, '[A-Z]+'), false)
    AND (isfinite(Open) OR isinf(Open)) AND Open >= 0
    AND (isfinite(High) OR isinf(High)) AND High >= 0
    AND (isfinite(Low) OR isinf(Low)) AND Low >= 0
    AND (isfinite(Close) OR isinf(Close)) AND Close >= 0
"""

# The current version of every valid bar, with its delivery.
CURRENT_BARS_CTE = f"""
current_bars AS (
    SELECT Date, Open, High, Low, Close, Volume, Ticker, batch_id, fetched_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Ticker, Date
            ORDER BY fetched_at DESC, Close DESC, Volume DESC NULLS LAST,
                     Open DESC, High DESC, Low DESC) AS rn
        FROM bar_feed
        WHERE {VALID_BAR_PREDICATE}
    ) WHERE rn = 1
),
bars AS (
    SELECT Date, Open, High, Low, Close, Volume, Ticker FROM current_bars
)
"""


def metrics_cte(source: str = "bars", name: str = "metrics") -> str:
    """Every indicator column over ``source`` (one row per Ticker, Date)."""
    return f"""
{name}_m0 AS (
    SELECT Date, Open, High, Low, Close,
        last_value(Volume IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Volume,
        Volume AS Raw_Volume,
        Ticker,
        avg(Close) OVER (PARTITION BY Ticker ORDER BY Date
            ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS MA_5,
        stddev_samp(Close) OVER (PARTITION BY Ticker ORDER BY Date
            ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS Volatility,
        avg(Close) OVER (PARTITION BY Ticker ORDER BY Date
            ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS MA_20,
        Close - lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS Change,
        (Close - lag(Close) OVER (PARTITION BY Ticker ORDER BY Date))
            / nullif(lag(Close) OVER (PARTITION BY Ticker ORDER BY Date), 0) AS Daily_Return
    FROM {source}
),
{name}_m1 AS (
    SELECT *,
        CASE WHEN Change > 0 THEN Change ELSE 0.0 END AS Gain,
        CASE WHEN Change < 0 THEN -Change ELSE 0.0 END AS Loss
    FROM {name}_m0
),
{name}_m2 AS (
    SELECT *,
        avg(Gain) OVER (PARTITION BY Ticker ORDER BY Date
            ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS Avg_Gain,
        avg(Loss) OVER (PARTITION BY Ticker ORDER BY Date
            ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS Avg_Loss,
        avg(Daily_Return) OVER (PARTITION BY Ticker ORDER BY Date
            ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS Mean_Return,
        stddev_samp(Daily_Return) OVER (PARTITION BY Ticker ORDER BY Date
            ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS Std_Dev_Return
    FROM {name}_m1
),
{name} AS (
    SELECT Date, Open, High, Low, Close, Volume, Ticker, MA_5, Volatility, MA_20,
        Change, Gain, Loss, Avg_Gain, Avg_Loss,
        Avg_Gain / nullif(Avg_Loss, 0) AS RS,
        100 - 100 / (1 + Avg_Gain / nullif(Avg_Loss, 0)) AS RSI,
        Daily_Return, Mean_Return, Std_Dev_Return,
        Mean_Return / nullif(Std_Dev_Return, 0) AS Sharpe_Ratio,
        Raw_Volume
    FROM {name}_m2
)
"""


METRIC_COLUMNS_SQL = """Date, Open, High, Low, Close, Volume, Ticker, MA_5, Volatility, MA_20,
    Change, Gain, Loss, Avg_Gain, Avg_Loss, RS, RSI, Daily_Return, Mean_Return,
    Std_Dev_Return, Sharpe_Ratio"""

BARS_AND_METRICS = f"WITH {CURRENT_BARS_CTE}, {metrics_cte()}"
