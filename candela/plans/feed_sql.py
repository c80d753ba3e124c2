"""DuckDB restatements for the jobs over the landed feed and CSV lines."""

from candela.plans.bars_sql import CURRENT_BARS_CTE, VALID_BAR_PREDICATE
from candela.plans.common import KNOWN_AT

FEED = "Date, Open, High, Low, Close, Volume, Ticker, batch_id, fetched_at"

VALIDATE_BARS_SQL = f"SELECT {FEED} FROM bar_feed WHERE {VALID_BAR_PREDICATE}"

QUARANTINE_BARS_SQL = f"""
SELECT {FEED},
    CASE
        WHEN Date IS NULL THEN 'date'
        WHEN NOT coalesce(regexp_full_match(Ticker, '[A-Z]+'), false) THEN 'ticker'
        ELSE 'price'
    END AS reject_reason
FROM bar_feed WHERE NOT coalesce(({VALID_BAR_PREDICATE}), false)"""

DEDUP_FEED_SQL = f"SELECT DISTINCT {FEED} FROM bar_feed"

KEY_CONFLICTS_SQL = f"""
WITH v AS (SELECT * FROM bar_feed WHERE {VALID_BAR_PREDICATE})
SELECT Ticker, Date,
    CAST(count(DISTINCT (Date, Open, High, Low, Close, Volume, Ticker)) AS BIGINT) AS versions,
    CAST(count(*) AS BIGINT) AS deliveries,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    min(Close) AS min_close, max(Close) AS max_close
FROM v GROUP BY Ticker, Date
HAVING count(DISTINCT (Date, Open, High, Low, Close, Volume, Ticker)) >= 2"""

CURRENT_BARS_SQL = f"WITH {CURRENT_BARS_CTE} SELECT {FEED} FROM current_bars"

BARS_AS_KNOWN_AT_SQL = CURRENT_BARS_SQL.replace(
    "FROM bar_feed", f"FROM (SELECT * FROM bar_feed WHERE fetched_at <= TIMESTAMPTZ '{KNOWN_AT}')"
)

PARQUET_READ_SQL = f"SELECT {FEED} FROM bar_feed"


def _profile_row(column: str, kind: str) -> str:
    if kind == "num":
        v = f"CAST({column} AS DOUBLE)"
        clean = f"CASE WHEN isfinite({v}) OR isinf({v}) THEN {v} END"
        extremes = f"min({clean}) AS min_num, max({clean}) AS max_num, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text"
    elif kind == "date":
        extremes = (
            f"NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, "
            f"strftime(min({column}), '%Y-%m-%d') AS min_text, "
            f"strftime(max({column}), '%Y-%m-%d') AS max_text"
        )
    elif kind == "ts":
        fmt = "'%Y-%m-%d %H:%M:%S.%f'"
        extremes = (
            f"NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, "
            f"strftime(timezone('UTC', min({column})), {fmt}) AS min_text, "
            f"strftime(timezone('UTC', max({column})), {fmt}) AS max_text"
        )
    else:
        extremes = (
            f"NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, "
            f"min({column}) AS min_text, max({column}) AS max_text"
        )
    return (
        f"SELECT '{column}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) - count({column}) AS BIGINT) AS null_count, {extremes} FROM bar_feed"
    )


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_row(c, k)
    for c, k in [
        ("Date", "date"),
        ("Open", "num"),
        ("High", "num"),
        ("Low", "num"),
        ("Close", "num"),
        ("Volume", "num"),
        ("Ticker", "text"),
        ("batch_id", "num"),
        ("fetched_at", "ts"),
    ]
)

# Landed CSV lines parsed by header name.
CSV_READ_SQL = r"""
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM csv_lines
),
h AS (
    SELECT file_name,
        list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS hdr
    FROM l WHERE line_no = 1
),
b AS (
    SELECT l.file_name, l.line_no, string_split(l.t, ',') AS f, h.hdr
    FROM l JOIN h USING (file_name) WHERE l.line_no > 1 AND l.t <> ''
),
r AS (
    SELECT file_name, line_no,
        nullif(regexp_replace(f[list_position(hdr, 'Date')], '^"(.*)"$', '\1'), '') AS d,
        nullif(regexp_replace(f[list_position(hdr, 'Open')], '^"(.*)"$', '\1'), '') AS o,
        nullif(regexp_replace(f[list_position(hdr, 'High')], '^"(.*)"$', '\1'), '') AS hi,
        nullif(regexp_replace(f[list_position(hdr, 'Low')], '^"(.*)"$', '\1'), '') AS lo,
        nullif(regexp_replace(f[list_position(hdr, 'Close')], '^"(.*)"$', '\1'), '') AS c,
        nullif(regexp_replace(f[list_position(hdr, 'Volume')], '^"(.*)"$', '\1'), '') AS v,
        nullif(regexp_replace(f[list_position(hdr, 'Ticker')], '^"(.*)"$', '\1'), '') AS tk
    FROM b
)
SELECT file_name, line_no,
    TRY_CAST(nullif(regexp_extract(d, '^(\d{4}-\d{2}-\d{2})( 00:00:00)?$', 1), '') AS DATE) AS Date,
    TRY_CAST(o AS DOUBLE) AS Open, TRY_CAST(hi AS DOUBLE) AS High,
    TRY_CAST(lo AS DOUBLE) AS Low, TRY_CAST(c AS DOUBLE) AS Close,
    CASE WHEN TRY_CAST(v AS DECIMAL(38, 6)) = floor(TRY_CAST(v AS DECIMAL(38, 6)))
        THEN TRY_CAST(TRY_CAST(v AS DECIMAL(38, 6)) AS BIGINT) END AS Volume,
    tk AS Ticker
FROM r"""

UNION_FEEDS_SQL = f"""
SELECT {FEED}, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no FROM bar_feed
UNION ALL
SELECT Date, Open, High, Low, Close, Volume, Ticker, NULL::BIGINT, NULL::TIMESTAMPTZ,
    file_name, line_no
FROM ({CSV_READ_SQL})"""

FFILL_ORDERED_SQL = f"""
SELECT file_name, line_no,
    {", ".join(
        f"last_value({c} IGNORE NULLS) OVER (ORDER BY file_name, line_no "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
        for c in ["Date", "Open", "High", "Low", "Close", "Volume", "Ticker"])}
FROM ({CSV_READ_SQL})"""

FFILL_BY_TICKER_SQL = f"""
SELECT file_name, line_no, Date,
    {", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY Ticker "
        f"ORDER BY Date ASC NULLS FIRST, file_name, line_no "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
        for c in ["Open", "High", "Low", "Close", "Volume"])},
    Ticker
FROM ({CSV_READ_SQL})"""

STAGE_BARS_SQL = f"""
SELECT file_name, line_no, Date,
    {", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY Ticker "
        f"ORDER BY Date, file_name, line_no "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
        for c in ["Open", "High", "Low", "Close", "Volume"])},
    Ticker,
    CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
    CAST(day(Date) AS INTEGER) AS Day, CAST(isodow(Date) - 1 AS INTEGER) AS DayOfWeek
FROM ({CSV_READ_SQL}) WHERE Date IS NOT NULL"""

TICKER_SNAPSHOT_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT Ticker, max(Date) AS last_date, arg_max(Close, Date) AS latest_close,
    CAST(count(*) AS BIGINT) AS bar_count, avg(Close) AS average_close,
    CAST(coalesce(sum(Volume), 0) AS BIGINT) AS total_volume
FROM current_bars GROUP BY Ticker"""

DELIVERY_HEALTH_SQL = f"""
SELECT batch_id, min(fetched_at) AS fetched_at, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE {VALID_BAR_PREDICATE}) AS BIGINT) AS valid_rows,
    CAST(count(DISTINCT Ticker) FILTER (WHERE {VALID_BAR_PREDICATE}) AS BIGINT) AS tickers,
    min(Date) FILTER (WHERE {VALID_BAR_PREDICATE}) AS first_date,
    max(Date) FILTER (WHERE {VALID_BAR_PREDICATE}) AS last_date,
    CAST(max(CAST(timezone('UTC', fetched_at) AS DATE) - Date)
        FILTER (WHERE {VALID_BAR_PREDICATE}) AS INTEGER) AS max_days_behind
FROM bar_feed GROUP BY batch_id"""
