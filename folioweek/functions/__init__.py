"""Scalar Column functions built only from Spark's built-in expressions."""

from folioweek.functions.columns import (
    contribution_pct,
    dividend_yield_pct,
    iso_date,
    market_value,
    nan_to_null,
    report_window,
    return_pct,
    to_symbol,
    to_ticker,
    weekday_of,
    week_start_of,
)
from folioweek.functions.display import (
    format_brl,
    format_decimal,
    format_pct,
    html_escape,
    return_colour,
    round_half_even,
    round2,
)

__all__ = [
    "contribution_pct",
    "dividend_yield_pct",
    "format_brl",
    "format_decimal",
    "format_pct",
    "html_escape",
    "iso_date",
    "market_value",
    "nan_to_null",
    "report_window",
    "return_colour",
    "return_pct",
    "round2",
    "round_half_even",
    "to_symbol",
    "to_ticker",
    "week_start_of",
    "weekday_of",
]
