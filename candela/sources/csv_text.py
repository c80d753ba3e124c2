"""Parse landed CSV bar files into typed bars, matching columns by header name.

Landed files arrive either as a folder of CSV files or as a line table
(``file_name, line_no, line``). Both go through the same typing step:
fields are matched to the bar schema by header name, never by position, so a
file with an extra ``Adj Close`` column parses the same as one without.

Typing rules: a trailing carriage return and the double quotes around a field
are removed; an empty field is NULL; ``Date`` is the leading ``yyyy-MM-dd``
of its field, optionally followed by `` 00:00:00``, and any other text is NULL;
prices are doubles; ``Volume`` is a whole number, also when written as
``12345.0``; ``Ticker`` keeps its text and case. A field that does not parse
becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.schema import BAR_COLUMNS, PRICE_COLUMNS

_DATE_FIELD = r"^(\d{4}-\d{2}-\d{2})( 00:00:00)?$"


def _unquote(c: Column) -> Column:
    """Strip one pair of surrounding double quotes; empty text becomes NULL."""
    s = F.regexp_replace(c, r'^"(.*)"$', "$1")
    return F.when(s != "", s)


def parse_date(c: Column) -> Column:
    day = F.regexp_extract(c, _DATE_FIELD, 1)
    return F.when(day != "", day).try_cast("date")


def parse_double(c: Column) -> Column:
    return c.try_cast("double")


def parse_whole(c: Column) -> Column:
    """A whole number written as ``123`` or ``123.0``; fractions give NULL."""
    d = c.try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d).try_cast("bigint")


def type_bar_fields(raw: dict[str, Column]) -> dict[str, Column]:
    """Typed bar columns from the raw text fields of one CSV row."""
    typed = {"Date": parse_date(raw["Date"])}
    for p in PRICE_COLUMNS:
        typed[p] = parse_double(raw[p])
    typed["Volume"] = parse_whole(raw["Volume"])
    typed["Ticker"] = raw["Ticker"]
    return typed


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed bars from a line table of CSV files.

    Line 1 of each file is its header. The header table has one row per file;
    joining it to the body lines on ``file_name`` lets Spark broadcast it when
    the number of files is small (AQE measures it at run time) and otherwise
    shuffle both sides on the file name, so no file passes through one task
    beyond its own lines. Empty lines are skipped; repeated lines stay.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(F.split(text, ","), lambda h: F.regexp_replace(h, r'^"(.*)"$', "$1")).alias(
            "_header"
        ),
    )
    body = (
        lines.where(F.col("line_no") > 1)
        .select("file_name", "line_no", text.alias("_text"))
        .where(F.col("_text") != "")
        .join(headers, "file_name")
        .select("file_name", "line_no", F.split("_text", ",", -1).alias("_fields"), "_header")
    )
    raw = {}
    for name in BAR_COLUMNS:
        pos = F.array_position(F.col("_header"), name).cast("int")
        raw[name] = _unquote(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)))
    typed = type_bar_fields(raw)
    return body.select("file_name", "line_no", *[typed[c].alias(c) for c in BAR_COLUMNS])


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Typed bars from a folder of CSV files that share one header.

    Spark's CSV reader maps the header names to columns; every field is read
    as text and typed by :func:`type_bar_fields`, so the declared bar schema is
    applied by name. This suits folders written by :func:`write_csv`; landed
    files whose headers differ from file to file are parsed per file from
    their lines with :func:`parse_csv_lines`.
    """
    raw_df = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    present = set(raw_df.columns)
    raw = {
        c: _unquote(F.col(f"`{c}`")) if c in present else F.lit(None).cast("string")
        for c in BAR_COLUMNS
    }
    typed = type_bar_fields(raw)
    return raw_df.select(*[typed[c].alias(c) for c in BAR_COLUMNS])
