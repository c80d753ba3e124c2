"""Row-level validation of landed bars.

A bar is kept when its Date is set, its Ticker is made of ASCII capitals only
(checked over the whole text, with no trimming or case folding), and each of
Open, High, Low and Close is present, not NaN and not negative. Zero and
+infinity pass; Volume and High-versus-Low are not checked.

Every rule is a plain Catalyst predicate, so Spark pushes the NULL checks into
the Parquet scan and evaluates the rest inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.schema import PRICE_COLUMNS

# Whole-text match: ``\z`` anchors at the very end, so a trailing newline fails.
TICKER_PATTERN = r"^[A-Z]+\z"


def valid_date(date: str = "Date") -> Column:
    return F.col(date).isNotNull()


def valid_ticker(ticker: str = "Ticker") -> Column:
    # The explicit NULL test is pushed into the Parquet scan; coalesce keeps the
    # rule a strict boolean for the reject reasons.
    t = F.col(ticker)
    return t.isNotNull() & F.coalesce(t.rlike(TICKER_PATTERN), F.lit(False))


def valid_price(column: str) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def valid_prices(columns: list[str] | None = None) -> Column:
    return reduce(lambda a, b: a & b, [valid_price(c) for c in columns or PRICE_COLUMNS])


def is_valid_bar(date: str = "Date", ticker: str = "Ticker") -> Column:
    """The full validation rule as one boolean column (never NULL)."""
    return valid_date(date) & valid_ticker(ticker) & valid_prices()


def reject_reason(date: str = "Date", ticker: str = "Ticker") -> Column:
    """The first rule a row breaks: 'date', 'ticker' or 'price'; NULL when valid."""
    return (
        F.when(~valid_date(date), F.lit("date"))
        .when(~valid_ticker(ticker), F.lit("ticker"))
        .when(~valid_prices(), F.lit("price"))
    )
