"""DuckDB restatements for the daily refresh at its defaults."""

from candela.plans.bars_sql import METRIC_COLUMNS_SQL, metrics_cte
from candela.plans.ingest_sql import INGEST_QUOTES_SQL

DAILY_REFRESH_SQL = f"""WITH refreshed AS ({INGEST_QUOTES_SQL}),
{metrics_cte("refreshed", "metrics")}
SELECT {METRIC_COLUMNS_SQL},
    CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
    CAST(day(Date) AS INTEGER) AS Day, CAST(isodow(Date) - 1 AS INTEGER) AS DayOfWeek,
    strftime(Date, '%Y-%m') AS YearMonth
FROM metrics"""
