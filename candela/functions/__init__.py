"""Column expressions: validation rules, calendar parts and price arithmetic."""
from candela.functions.prices import daily_change, daily_range
from candela.functions.validation import (
    TICKER_PATTERN,
    is_valid_bar,
    reject_reason,
    valid_date,
    valid_prices,
    valid_ticker,
)

__all__ = [
    "TICKER_PATTERN",
    "daily_change",
    "daily_range",
    "is_valid_bar",
    "reject_reason",
    "valid_date",
    "valid_prices",
    "valid_ticker",
]
