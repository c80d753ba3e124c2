"""DuckDB restatements for the download-frame jobs at their defaults."""

from candela.plans.bars_sql import VALID_BAR_PREDICATE
from candela.plans.common import CORE_LIST

# Every download row as one long row per watchlist column, empty bars kept.
WIDE_TO_LONG_SQL = """
SELECT request_id, as_of, Date, Ticker, q.Open AS Open, q.High AS High, q.Low AS Low,
    q.Close AS Close, q.Volume AS Volume
FROM wide_quotes UNPIVOT INCLUDE NULLS
    (q FOR Ticker IN (COLUMNS(* EXCLUDE (request_id, as_of, Date))))"""

LATEST_REQUEST_SQL = """(
    SELECT arg_max(request_id, (as_of, request_id)) FROM wide_quotes
)"""

REQUEST_BARS_SQL = f"""
SELECT * FROM ({WIDE_TO_LONG_SQL})
WHERE request_id = {LATEST_REQUEST_SQL} AND Date >= as_of - 730 AND Date < as_of"""

INGEST_QUOTES_SQL = f"""
SELECT Date, Open, High, Low, Close, Volume, Ticker FROM ({REQUEST_BARS_SQL})
WHERE Ticker IN (SELECT Ticker FROM ticker_lists WHERE list_name = '{CORE_LIST}')
    AND {VALID_BAR_PREDICATE}"""

# The watchlist columns of the download frame, in their order.
WATCHLIST = [
    "ZQIX", "QAVN", "ZORQ", "QELT", "VQMA", "ZUNK", "QIRO", "XQTA", "ZYLQ", "QOMB",
    "JQRE", "ZAVQ", "QUSK", "WZQE", "QYTR", "ZIQO", "KQNU", "QPAZ", "YZQL", "QFUX",
]

CLOSE_MATRIX_SQL = f"""
SELECT Date, {", ".join(f'CAST("{t}" AS DOUBLE) AS "{t}"' for t in WATCHLIST)} FROM (
    PIVOT (
        SELECT Date, Ticker, Close FROM ({REQUEST_BARS_SQL})
        WHERE Date IS NOT NULL
            AND (isfinite(Open) OR isinf(Open)) AND Open >= 0
            AND (isfinite(High) OR isinf(High)) AND High >= 0
            AND (isfinite(Low) OR isinf(Low)) AND Low >= 0
            AND (isfinite(Close) OR isinf(Close)) AND Close >= 0
    ) ON Ticker IN ({", ".join(f"'{t}'" for t in WATCHLIST)}) USING max(Close) GROUP BY Date
)"""
