"""Jobs over a small landed folder, against results worked out by hand. All rows are made up."""

import datetime as dt
import math

import pytest

from builders import feed_df, ts
from candela.plans import feed_jobs, ingest_jobs, report_jobs

d = dt.date
NAN = float("nan")
FILE = "landing/2024-01-02/quotes_00_00001.csv"
RANGE = {"lo": "2024-01-01", "hi": "2024-12-31"}
JAN_2, JAN_3, JAN_4, OLD = d(2024, 1, 2), d(2024, 1, 3), d(2024, 1, 4), d(2021, 12, 31)


def flat(day, price, volume, ticker, batch, landed):
    return (day, price, price, price, price, volume, ticker, batch, landed)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    one, two, three, four = (ts(f"2024-01-0{k} 21:00:00") for k in (2, 3, 5, 4))
    feed = [
        (JAN_2, 10.0, 12.0, 9.0, 11.0, 100, "AAA", 1, one),
        flat(JAN_2, 5.0, 10, "BBB", 1, one),
        flat(None, 5.0, 10, "BBB", 1, one),
        (JAN_3, 11.0, 13.0, 10.0, 12.0, None, "AAA", 2, two),
        (JAN_2, 10.0, 12.0, 9.0, 11.5, 150, "AAA", 2, two),
        (JAN_3, 5.0, 5.0, 5.0, NAN, 10, "BBB", 2, two),
        flat(JAN_4, 5.0, 10, "bbb", 3, three),
        flat(OLD, 7.0, 1, "BBB", 3, three),
        flat(JAN_2, 10.0, 1, "CCC", 4, four),
        flat(JAN_3, 20.0, 1, "CCC", 4, four),
        flat(JAN_4, 10.0, 1, "CCC", 4, four),
    ]
    feed_df(spark, feed).write.parquet(f"{folder}/bar_feed.parquet")
    lists = [("core", "AAA"), ("core", "AAA"), ("core", "ZZZ"), ("core", " BBB"), ("other", "BBB")]
    lists = [(name, ticker, JAN_2) for name, ticker in lists]
    spark.createDataFrame(lists, "list_name string, Ticker string, added_on date").write.parquet(
        f"{folder}/ticker_lists.parquet"
    )
    quote = "struct<Open: double, High: double, Low: double, Close: double, Volume: bigint>"
    first, second = (10.0, 12.0, 9.0, 11.0, 100), (11.0, 13.0, 10.0, 12.0, 100)
    wide = [
        (1, JAN_3, JAN_2, first, None),
        (2, JAN_4, JAN_2, first, (1.0, 1.0, 1.0, 1.0, None)),
        (2, JAN_4, JAN_3, second, (1.0, 1.0, 1.0, NAN, 5)),
        (2, JAN_4, JAN_4, first, None),
    ]
    spark.createDataFrame(
        wide, f"request_id bigint, as_of date, Date date, AAA {quote}, BBB {quote}"
    ).write.parquet(f"{folder}/wide_quotes.parquet")
    lines = [
        "Date,Open,High,Low,Close,Volume,Ticker",
        "2024-01-01,1.0,1.0,1.0,2.0,12345.0,AAA",
        "2024-01-02,,3.0,3.0,,,AAA",
        "N/A,9.0,9.0,9.0,9.0,5.0,AAA",
    ]
    lines = [(FILE, number, line) for number, line in enumerate(lines, 1)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(
        f"{folder}/csv_lines.parquet"
    )
    return folder


def rows(df, *columns):
    """Sorted rows, doubles to six places and NaN as text."""

    def plain(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else round(value, 6)
        return value

    out = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(map(plain, row)) for row in out), key=str)


def test_universe_questions(spark, root):
    assert rows(report_jobs.distinct_tickers(spark, root)) == [("AAA",), ("BBB",), ("CCC",)]
    assert rows(report_jobs.ticker_count(spark, root)) == [(3,)]
    assert rows(report_jobs.date_bounds(spark, root)) == [(OLD, JAN_4)]
    assert rows(report_jobs.universe_coverage(spark, root)) == [
        ("core", " BBB", 0, None, None),
        ("core", "AAA", 2, JAN_2, JAN_3),
        ("core", "ZZZ", 0, None, None),
        ("other", "BBB", 2, OLD, JAN_2),
    ]


def test_universe_bars_end_before_the_day_and_start_730_days_earlier(spark, root):
    assert rows(report_jobs.select_universe(spark, root, "core", "2024-01-03")) == [
        (JAN_2, 10.0, 12.0, 9.0, 11.5, 150, "AAA")
    ]
    assert rows(report_jobs.select_universe(spark, root, "other", "2023-12-31")) == [
        (OLD, 7.0, 7.0, 7.0, 7.0, 1, "BBB")
    ]
    assert rows(report_jobs.select_universe(spark, root, "other", "2024-01-01")) == []


def test_series_of_a_range_use_the_history_before_it(spark, root):
    assert rows(report_jobs.volume_series(spark, root, **RANGE)) == [
        ("AAA", JAN_2, 150),
        ("AAA", JAN_3, None),
        ("BBB", JAN_2, 10),
        ("CCC", JAN_2, 1),
        ("CCC", JAN_3, 1),
        ("CCC", JAN_4, 1),
    ]
    assert rows(report_jobs.indicator_series(spark, root, **RANGE)) == [
        ("AAA", JAN_2, None, None, 11.5),
        ("AAA", JAN_3, None, None, 11.75),
        ("BBB", JAN_2, 0.0, None, 6.0),
        ("CCC", JAN_2, None, None, 10.0),
        ("CCC", JAN_3, None, None, 15.0),
        ("CCC", JAN_4, 50.0, 0.235702, 13.333333),
    ]


def test_report_keeps_missing_latest_indicators(spark, root):
    columns = ["Ticker", "bar_count", "latest_close", "average_close", "total_volume", "latest_rsi"]
    out = report_jobs.ticker_report(spark, root, **RANGE)
    assert rows(out, *columns, "latest_sharpe", "average_daily_range") == [
        ("AAA", 2, 12.0, 11.75, 150, None, None, 3.0),
        ("BBB", 1, 5.0, 5.0, 10, 0.0, None, 0.0),
        ("CCC", 3, 10.0, 13.333333, 3, 50.0, 0.235702, 0.0),
    ]


def test_delivery_health(spark, root):
    columns = ["batch_id", "rows", "valid_rows", "tickers", "first_date", "last_date", "max_days_behind"]
    assert rows(feed_jobs.delivery_health(spark, root), *columns) == [
        (1, 3, 2, 2, JAN_2, JAN_2, 0),
        (2, 3, 2, 1, JAN_2, JAN_3, 1),
        (3, 2, 1, 1, OLD, OLD, 735),
        (4, 3, 3, 1, JAN_2, JAN_4, 2),
    ]


def test_downloads_become_long_bars(spark, root):
    columns = ["request_id", "as_of", "Date", "Ticker", "Open", "High", "Low", "Close", "Volume"]
    assert rows(ingest_jobs.wide_to_long(spark, root), *columns) == [
        (1, JAN_3, JAN_2, "AAA", 10.0, 12.0, 9.0, 11.0, 100),
        (1, JAN_3, JAN_2, "BBB", None, None, None, None, None),
        (2, JAN_4, JAN_2, "AAA", 10.0, 12.0, 9.0, 11.0, 100),
        (2, JAN_4, JAN_2, "BBB", 1.0, 1.0, 1.0, 1.0, None),
        (2, JAN_4, JAN_3, "AAA", 11.0, 13.0, 10.0, 12.0, 100),
        (2, JAN_4, JAN_3, "BBB", 1.0, 1.0, 1.0, "NaN", 5),
        (2, JAN_4, JAN_4, "AAA", 10.0, 12.0, 9.0, 11.0, 100),
        (2, JAN_4, JAN_4, "BBB", None, None, None, None, None),
    ]


def test_latest_download_is_written_for_one_list(spark, root):
    columns = ["Date", "Open", "High", "Low", "Close", "Volume", "Ticker"]
    assert rows(ingest_jobs.ingest_quotes(spark, root), *columns) == [
        (JAN_2, 10.0, 12.0, 9.0, 11.0, 100, "AAA"),
        (JAN_3, 11.0, 13.0, 10.0, 12.0, 100, "AAA"),
    ]
    assert rows(ingest_jobs.close_matrix(spark, root), "Date", "AAA", "BBB") == [
        (JAN_2, 11.0, 1.0),
        (JAN_3, 12.0, None),
    ]


def test_landed_lines_are_staged_and_filled(spark, root):
    columns = ["line_no", "Date", "Open", "High", "Close", "Volume", "Year", "Month", "Day", "DayOfWeek"]
    assert rows(ingest_jobs.stage_bars(spark, root), *columns) == [
        (2, d(2024, 1, 1), 1.0, 1.0, 2.0, 12345, 2024, 1, 1, 0),
        (3, JAN_2, 1.0, 3.0, 2.0, 12345, 2024, 1, 2, 1),
    ]


def test_feeds_are_united_by_column_name(spark, root):
    out = feed_jobs.union_feeds(spark, root)
    assert out.count() == 14
    columns = ["Date", "Close", "Volume", "Ticker", "batch_id", "file_name", "line_no"]
    assert rows(out.where("file_name is not null"), *columns) == [
        (None, 9.0, 5, "AAA", None, FILE, 4),
        (d(2024, 1, 1), 2.0, 12345, "AAA", None, FILE, 2),
        (JAN_2, None, None, "AAA", None, FILE, 3),
    ]
    assert rows(out.where("batch_id = 3"), *columns) == [
        (OLD, 7.0, 1, "BBB", 3, None, None),
        (JAN_4, 5.0, 10, "bbb", 3, None, None),
    ]
