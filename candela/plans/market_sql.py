"""DuckDB restatements for the jobs over the whole market."""

from candela.plans.bars_sql import BARS_AND_METRICS, CURRENT_BARS_CTE, VALID_BAR_PREDICATE, metrics_cte
from candela.plans.common import REPORT_FROM, REPORT_TO, SLICE_TICKER
from candela.plans.feed_sql import CSV_READ_SQL
from candela.plans.ingest_sql import WIDE_TO_LONG_SQL


def period_bars_sql(period: str) -> str:
    return f"""WITH {CURRENT_BARS_CTE}
SELECT Ticker, CAST(date_trunc('{period}', Date) AS DATE) AS period_start,
    arg_min(Open, Date) AS Open, max(High) AS High, min(Low) AS Low, arg_max(Close, Date) AS Close,
    CAST(coalesce(sum(Volume), 0) AS BIGINT) AS Volume, count(*) AS trading_days
FROM bars GROUP BY ALL"""


PERIOD_BARS_SQL = period_bars_sql("month")

TRADING_GAPS_SQL = f"""WITH {CURRENT_BARS_CTE},
days AS (SELECT DISTINCT Date AS day FROM bars),
steps AS (SELECT Ticker, lag(Date) OVER (PARTITION BY Ticker ORDER BY Date) AS since, Date AS till FROM bars)
SELECT Ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM steps JOIN days ON day > since AND day < till GROUP BY Ticker, since, till"""

MARKET_BREADTH_SQL = f"""{BARS_AND_METRICS},
moves AS (SELECT *, lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS before FROM metrics)
SELECT Date, count(*) AS tickers, count(*) FILTER (WHERE Close > before) AS rising,
    count(*) FILTER (WHERE Close < before) AS falling, count(*) FILTER (WHERE Close = before) AS unchanged,
    count(*) FILTER (WHERE Close > 1.000000001 * MA_20) AS above_average,
    avg(Daily_Return) FILTER (WHERE isfinite(Daily_Return)) AS mean_return
FROM moves GROUP BY Date"""

CROSSOVER_TRADES_SQL = f"""{BARS_AND_METRICS},
signals AS (
    SELECT Ticker, Date, Close, last_value(
        CASE WHEN MA_5 > 1.000000001 * MA_20 THEN 1 WHEN MA_5 < 0.999999999 * MA_20 THEN 0 END IGNORE NULLS)
        OVER (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS up
    FROM metrics
),
entries AS (
    SELECT * FROM signals
    QUALIFY up = 1 AND coalesce(lag(up) OVER (PARTITION BY Ticker ORDER BY Date), 0) = 0
),
exits AS (
    SELECT e.Ticker, e.Date, min(s.Date) AS exit_date FROM entries e
    JOIN signals s ON s.Ticker = e.Ticker AND s.Date > e.Date AND s.up = 0 GROUP BY ALL
)
SELECT e.Ticker, e.Date AS entry_date, e.Close AS entry_close, x.exit_date, s.Close AS exit_close,
    (s.Close - e.Close) / nullif(e.Close, 0) AS trade_return
FROM entries e LEFT JOIN exits x ON x.Ticker = e.Ticker AND x.Date = e.Date
LEFT JOIN signals s ON s.Ticker = e.Ticker AND s.Date = x.exit_date"""

LIST_PERFORMANCE_SQL = f"""{BARS_AND_METRICS},
joined AS (SELECT list_name, Ticker, min(added_on) AS joined_on FROM ticker_lists GROUP BY ALL),
daily AS (
    SELECT list_name, Date, count(*) AS members, avg(Daily_Return) AS mean_return
    FROM metrics JOIN joined USING (Ticker) WHERE Date > joined_on AND isfinite(Daily_Return) GROUP BY ALL
)
SELECT *, product(1 + mean_return) OVER (PARTITION BY list_name ORDER BY Date) AS level FROM daily"""

INDICATOR_BACKTEST_SQL = f"""{BARS_AND_METRICS},
later AS (
    SELECT Date, round(Sharpe_Ratio, 6) AS value,
        (lead(Close, 20) OVER (PARTITION BY Ticker ORDER BY Date) - Close) / nullif(Close, 0) AS later_return
    FROM metrics
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY Date ORDER BY value) - 1 AS smaller, count(*) OVER (PARTITION BY Date) AS n
    FROM later WHERE isfinite(value) AND isfinite(later_return)
)
SELECT Date, CAST(1 + 10 * smaller // n AS INTEGER) AS bucket, count(*) AS tickers, avg(later_return) AS mean_return
FROM ranked GROUP BY ALL"""

RISK_REPORT_SQL = f"""{BARS_AND_METRICS},
own AS (
    SELECT Ticker, Date, Close, CASE WHEN isfinite(Daily_Return) THEN Daily_Return END AS ret,
        lag(Date) OVER (PARTITION BY Ticker ORDER BY Date) AS since
    FROM metrics
),
ranged AS (
    SELECT *, max(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS peak
    FROM own WHERE Date BETWEEN DATE '{REPORT_FROM}' AND DATE '{REPORT_TO}'
),
falls AS (
    SELECT Ticker, min(Close / peak - 1) AS max_drawdown, arg_min(Date, (Close / peak - 1, Date)) AS trough_date
    FROM ranged WHERE peak > 0 AND isfinite(peak) GROUP BY Ticker
),
slopes AS (
    SELECT r.Ticker, CASE WHEN min(m.ret) < max(m.ret) THEN regr_slope(r.ret, m.ret) END AS beta
    FROM ranged r JOIN ranged m ON m.Ticker = '{SLICE_TICKER}' AND m.Date = r.Date AND m.since = r.since
    WHERE r.ret IS NOT NULL AND m.ret IS NOT NULL GROUP BY r.Ticker
),
sorted AS (SELECT Ticker, count(ret) AS n, list_sort(list(ret) FILTER (WHERE ret IS NOT NULL)) AS rets FROM ranged GROUP BY Ticker)
SELECT Ticker, n, rets[CAST(ceil(n / 20) AS INTEGER)] AS bad_day, beta, max_drawdown, trough_date
FROM sorted LEFT JOIN slopes USING (Ticker) LEFT JOIN falls USING (Ticker)"""

CSV_BARS_CTE = f"""
csv_bars AS (
    SELECT * FROM ({CSV_READ_SQL}) WHERE {VALID_BAR_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY Ticker, Date ORDER BY file_name DESC, line_no DESC) = 1
)"""

BACKFILL_BARS_SQL = f"""WITH {CURRENT_BARS_CTE}, {CSV_BARS_CTE}
SELECT *, 'feed' AS source FROM bars
UNION ALL
SELECT Date, Open, High, Low, Close, Volume, Ticker, 'csv' FROM csv_bars c
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.Ticker = c.Ticker AND b.Date = c.Date)"""


def _differ(a: str, b: str) -> str:
    return f"""(has_{a} AND has_{b} AND ({a}_volume IS DISTINCT FROM {b}_volume
        OR ({a}_close <> {b}_close AND NOT abs({a}_close - {b}_close) <= 1e-6 * least({a}_close, {b}_close))))"""


RECONCILE_SOURCES_SQL = f"""WITH {CURRENT_BARS_CTE}, {CSV_BARS_CTE},
wide_bars AS (
    SELECT * FROM ({WIDE_TO_LONG_SQL}) WHERE {VALID_BAR_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY Ticker, Date ORDER BY as_of DESC, request_id DESC) = 1
),
compared AS (
    SELECT coalesce(f.Ticker, c.Ticker, w.Ticker) AS Ticker, coalesce(f.Date, c.Date, w.Date) AS Date,
        f.Close AS feed_close, c.Close AS csv_close, w.Close AS wide_close,
        f.Volume AS feed_volume, c.Volume AS csv_volume, w.Volume AS wide_volume,
        f.Date IS NOT NULL AS has_feed, c.Date IS NOT NULL AS has_csv, w.Date IS NOT NULL AS has_wide
    FROM bars f FULL JOIN csv_bars c ON f.Ticker = c.Ticker AND f.Date = c.Date
    FULL JOIN wide_bars w ON w.Ticker = coalesce(f.Ticker, c.Ticker) AND w.Date = coalesce(f.Date, c.Date)
)
SELECT Ticker, Date, feed_close, csv_close, wide_close, feed_volume, csv_volume, wide_volume FROM compared
WHERE {_differ("feed", "csv")} OR {_differ("feed", "wide")} OR {_differ("csv", "wide")}"""

# Every delivery of a ticker is a history of its own, named by both, with all bars known by then.
SIGNAL_HISTORY_SQL = f"""WITH valid AS (SELECT * FROM bar_feed WHERE {VALID_BAR_PREDICATE}),
moments AS (SELECT DISTINCT Ticker AS own, fetched_at AS seen, Ticker || ' ' || epoch_us(fetched_at) AS name FROM valid),
known AS (
    SELECT Date, Open, High, Low, Close, Volume, name AS Ticker FROM moments JOIN valid ON Ticker = own AND fetched_at <= seen
    QUALIFY row_number() OVER (PARTITION BY name, Date ORDER BY fetched_at DESC, Close DESC) = 1
),
{metrics_cte("known")}
SELECT own AS Ticker, seen AS fetched_at, Date, Close, MA_5, MA_20, RSI, Sharpe_Ratio
FROM metrics JOIN moments ON Ticker = name
QUALIFY row_number() OVER (PARTITION BY name ORDER BY Date DESC) = 1"""
