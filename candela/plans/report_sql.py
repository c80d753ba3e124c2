"""DuckDB restatements for the report and indicator jobs at their defaults."""

from candela.plans.bars_sql import BARS_AND_METRICS, CURRENT_BARS_CTE, METRIC_COLUMNS_SQL
from candela.plans.common import (
    CORE_LIST,
    REPORT_FROM,
    REPORT_TO,
    SLICE_TICKER,
    UNIVERSE_DAY,
)

_RANGE = f"Date BETWEEN DATE '{REPORT_FROM}' AND DATE '{REPORT_TO}'"
_CHANGE = "CASE WHEN Open <> 0 THEN (Close - Open) / Open * 100 END"

MOVING_AVERAGE_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT Ticker, Date, Close, avg(Close) OVER (PARTITION BY Ticker ORDER BY Date
    ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS moving_average
FROM bars"""

ROLLING_VOLATILITY_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT Ticker, Date, Close, stddev_samp(Close) OVER (PARTITION BY Ticker ORDER BY Date
    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS volatility
FROM bars"""

DAILY_RETURN_SQL = f"""{BARS_AND_METRICS}
SELECT Ticker, Date, Close, Change, Daily_Return FROM metrics"""

RSI_SQL = f"""{BARS_AND_METRICS}
SELECT Ticker, Date, Avg_Gain, Avg_Loss, RS, RSI FROM metrics"""

SHARPE_RATIO_SQL = f"""{BARS_AND_METRICS}
SELECT Ticker, Date, Mean_Return, Std_Dev_Return, Sharpe_Ratio FROM metrics"""

CALENDAR_PARTS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT Ticker, Date, CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
    CAST(day(Date) AS INTEGER) AS Day, CAST(isodow(Date) - 1 AS INTEGER) AS DayOfWeek,
    strftime(Date, '%Y-%m') AS YearMonth
FROM bars"""

CLEAN_BARS_SQL = f"""{BARS_AND_METRICS}
SELECT Date, Open, High, Low, Close, Volume, Ticker, MA_5, Volatility FROM metrics"""

FINANCIAL_METRICS_SQL = f"""{BARS_AND_METRICS}
SELECT {METRIC_COLUMNS_SQL} FROM metrics"""

PARTITION_BARS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT Date, Open, High, Low, Close, Volume, Ticker,
    CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
    CAST(day(Date) AS INTEGER) AS Day, CAST(isodow(Date) - 1 AS INTEGER) AS DayOfWeek,
    strftime(Date, '%Y-%m') AS YearMonth
FROM bars"""

TICKER_REPORT_SQL = f"""{BARS_AND_METRICS}
SELECT Ticker, count(*) AS bar_count, arg_max(Close, Date) AS latest_close,
    avg(Close) AS average_close, CAST(coalesce(sum(Raw_Volume), 0) AS BIGINT) AS total_volume,
    arg_max_null(RSI, Date) AS latest_rsi, arg_max_null(Sharpe_Ratio, Date) AS latest_sharpe,
    avg(High - Low) AS average_daily_range
FROM metrics WHERE {_RANGE} GROUP BY Ticker"""

SLICE_BARS_SQL = f"""{BARS_AND_METRICS}
SELECT {METRIC_COLUMNS_SQL} FROM metrics WHERE Ticker = '{SLICE_TICKER}' AND {_RANGE}"""

INDICATOR_SERIES_SQL = f"""{BARS_AND_METRICS}
SELECT Ticker, Date, RSI, Sharpe_Ratio, MA_20 FROM metrics WHERE {_RANGE}"""

VOLUME_SERIES_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT Ticker, Date, Volume FROM bars WHERE {_RANGE}"""

DISTINCT_TICKERS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT DISTINCT Ticker FROM bars"""

TICKER_COUNT_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT CAST(count(DISTINCT Ticker) AS BIGINT) AS ticker_count FROM bars"""

DATE_BOUNDS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT min(Date) AS first_date, max(Date) AS last_date FROM bars"""

TOP_GAINERS_SQL = f"""WITH {CURRENT_BARS_CTE},
ranked AS (
    SELECT Ticker, Date, {_CHANGE} AS Daily_Change FROM bars WHERE {_RANGE}
)
SELECT Ticker, CAST(rank AS INTEGER) AS rank, Date, Daily_Change FROM (
    SELECT *, row_number() OVER (PARTITION BY Ticker
        ORDER BY Daily_Change DESC NULLS LAST, Date ASC) AS rank FROM ranked
) WHERE rank <= 3"""

TOP_LOSERS_SQL = f"""WITH {CURRENT_BARS_CTE},
ranked AS (
    SELECT Ticker, Date, {_CHANGE} AS Daily_Change FROM bars WHERE {_RANGE}
)
SELECT Ticker, CAST(rank AS INTEGER) AS rank, Date, Daily_Change FROM (
    SELECT *, row_number() OVER (PARTITION BY Ticker
        ORDER BY Daily_Change ASC NULLS LAST, Date ASC) AS rank FROM ranked
) WHERE rank <= 3"""

TOP_VOLUME_DAYS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT CAST(rank AS INTEGER) AS rank, Date, Open, High, Low, Close, Volume, Ticker,
    High - Low AS Daily_Volatility, {_CHANGE} AS Daily_Change
FROM (
    SELECT *, row_number() OVER (PARTITION BY Ticker
        ORDER BY Volume DESC NULLS LAST, Date ASC) AS rank
    FROM bars WHERE {_RANGE}
) WHERE rank <= 5"""

INTRADAY_CHANGE_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT Ticker, Date, {_CHANGE} AS Daily_Change, High - Low AS Daily_Volatility FROM bars"""

TREND_FIT_SQL = f"""WITH {CURRENT_BARS_CTE},
ranged AS (
    SELECT Ticker, Date, Close, min(Date) OVER (PARTITION BY Ticker) AS first_date
    FROM bars WHERE {_RANGE}
),
fit AS (
    SELECT Ticker, first_date, count(*) AS n,
        regr_slope(Close, CAST(Date - first_date AS DOUBLE)) AS slope,
        regr_intercept(Close, CAST(Date - first_date AS DOUBLE)) AS intercept,
        regr_r2(Close, CAST(Date - first_date AS DOUBLE)) AS r2,
        min(Close) AS lo, max(Close) AS hi
    FROM ranged GROUP BY Ticker, first_date
)
SELECT Ticker, first_date, CAST(n AS BIGINT) AS n,
    CASE WHEN n >= 2 THEN slope END AS slope,
    CASE WHEN n >= 2 THEN intercept END AS intercept,
    CASE WHEN n >= 2 AND hi > lo THEN r2 END AS r2
FROM fit"""

TREND_LINE_SQL = f"""WITH {CURRENT_BARS_CTE},
ranged AS (
    SELECT Ticker, Date, Close, min(Date) OVER (PARTITION BY Ticker) AS first_date
    FROM bars WHERE {_RANGE}
),
fit AS (
    SELECT Ticker, count(*) AS n,
        regr_slope(Close, CAST(Date - first_date AS DOUBLE)) AS slope,
        regr_intercept(Close, CAST(Date - first_date AS DOUBLE)) AS intercept
    FROM ranged GROUP BY Ticker
)
SELECT r.Ticker, r.Date, r.Close,
    CASE WHEN f.n >= 2 THEN f.intercept + f.slope * CAST(r.Date - r.first_date AS DOUBLE) END
        AS fitted
FROM ranged r JOIN fit f USING (Ticker)"""

CLOSE_CORRELATION_SQL = f"""WITH {CURRENT_BARS_CTE},
scope AS (
    SELECT DISTINCT Ticker FROM ticker_lists
    WHERE list_name = '{CORE_LIST}' AND Ticker IN (SELECT Ticker FROM bars)
),
sb AS (SELECT Ticker, Date, Close FROM bars WHERE Ticker IN (SELECT Ticker FROM scope)),
pairs AS (
    SELECT a.Ticker AS Ticker_A, b.Ticker AS Ticker_B, count(*) AS n,
        covar_samp(a.Close, b.Close) AS cov, stddev_samp(a.Close) AS sa,
        stddev_samp(b.Close) AS sb
    FROM sb a JOIN sb b USING (Date) GROUP BY a.Ticker, b.Ticker
)
SELECT s1.Ticker AS Ticker_A, s2.Ticker AS Ticker_B, CAST(coalesce(p.n, 0) AS BIGINT) AS N,
    CASE WHEN p.n >= 2 AND p.sa > 0 AND p.sb > 0
        THEN greatest(-1.0, least(1.0, p.cov / (p.sa * p.sb))) END AS Correlation
FROM scope s1 JOIN scope s2 ON true
LEFT JOIN pairs p ON p.Ticker_A = s1.Ticker AND p.Ticker_B = s2.Ticker"""

UNIVERSE_COVERAGE_SQL = f"""WITH {CURRENT_BARS_CTE},
per AS (SELECT Ticker, count(*) AS n, min(Date) AS lo, max(Date) AS hi FROM bars GROUP BY Ticker)
SELECT l.list_name, l.Ticker, CAST(coalesce(per.n, 0) AS BIGINT) AS n_bars,
    per.lo AS first_date, per.hi AS last_date
FROM (SELECT DISTINCT list_name, Ticker FROM ticker_lists) l LEFT JOIN per USING (Ticker)"""

SELECT_UNIVERSE_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT Date, Open, High, Low, Close, Volume, Ticker FROM bars
WHERE Ticker IN (SELECT Ticker FROM ticker_lists WHERE list_name = '{CORE_LIST}')
    AND Date >= DATE '{UNIVERSE_DAY}' - 730 AND Date < DATE '{UNIVERSE_DAY}'"""
