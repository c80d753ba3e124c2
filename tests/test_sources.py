"""CSV parsing, Parquet folder reading and the guards of the writers."""

import datetime as dt
import os
import tempfile

import pytest

from builders import bars_df
from candela.sources.csv_text import parse_csv_lines
from candela.sources.parquet_folder import read_parquet_folder
from candela.schema import BAR_SCHEMA


def lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_csv_lines_parse_by_header_name(spark):
    # Made-up landed lines with the defects real files show: quotes, CR, N/A, blanks.
    files = {
        "a.csv": [
            "Date,Open,High,Low,Close,Volume,Ticker",
            "2024-01-02,1.5,2,1,1.75,100,AAA",
            "2024-01-03 00:00:00,,2,1,1.75,100.0,\"aaa\"",
            "N/A,1,2,1,1,12.5,AAA",
            "",
        ],
        "b.csv": [
            "Date,Open,High,Low,Close,Adj Close,Volume,Ticker\r",
            "2024-01-02,1,2,3,4,99,7,BBB\r",
            "2024-01-02,1,2,3,4,99,7,BBB\r",
        ],
    }
    out = {(r.file_name, r.line_no): r for r in parse_csv_lines(lines_df(spark, files)).collect()}
    assert len(out) == 5
    a2, a3, a4 = out[("a.csv", 2)], out[("a.csv", 3)], out[("a.csv", 4)]
    assert (a2.Date, a2.Open, a2.Close, a2.Volume, a2.Ticker) == (dt.date(2024, 1, 2), 1.5, 1.75, 100, "AAA")
    assert (a3.Date, a3.Open, a3.Volume, a3.Ticker) == (dt.date(2024, 1, 3), None, 100, "aaa")
    assert (a4.Date, a4.Volume) == (None, None)
    b2 = out[("b.csv", 2)]
    assert (b2.Close, b2.Volume, b2.Ticker) == (4.0, 7, "BBB")
    assert out[("b.csv", 3)].Ticker == "BBB"


ROWS = [
    (dt.date(2024, 1, 3), 10.0, 12.0, 9.0, 11.0, 100, "AAA"),
    (dt.date(2024, 1, 4), 20.0, 23.0, 19.0, 22.0, None, "AAA"),
    (dt.date(2024, 1, 11), 0.0, 25.0, 0.0, 24.0, 2000000000, "0700"),
]


def test_parquet_folder_reads_every_file_once(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    df = bars_df(spark, ROWS)
    df.coalesce(1).write.parquet(f"{root}/t")
    df.coalesce(1).write.parquet(f"{root}/t/sub_a")
    df.coalesce(1).write.parquet(f"{root}/t/sub_b")
    out = read_parquet_folder(spark, f"{root}/t", BAR_SCHEMA)
    assert out.count() == 9
    assert out.columns == [f.name for f in BAR_SCHEMA.fields]


def test_parquet_folder_without_files_is_an_error(spark):
    empty = tempfile.mkdtemp(prefix="empty-")
    os.makedirs(f"{empty}/sub")
    with pytest.raises(FileNotFoundError):
        read_parquet_folder(spark, empty, BAR_SCHEMA)
