"""Column expressions for symbols, dates and return arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioweek.config import EXCHANGE_SUFFIX, as_date


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_symbol(ticker="ticker", suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Trading code as a quote symbol: the code exactly as stored plus the suffix."""
    return F.concat(_col(ticker), F.lit(suffix))


def to_ticker(symbol="symbol", suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Quote symbol as a trading code: one literal trailing suffix removed.

    Only a suffix that ends the text is removed, once; the same letters
    elsewhere (``XTSA4.SA`` -> ``XTSA4``) and other symbols (``^BVSP``) stay.
    """
    s = _col(symbol)
    return F.when(
        s.endswith(suffix), F.substring(s, F.lit(1), F.length(s) - len(suffix))
    ).otherwise(s)


def nan_to_null(c) -> Column:
    """NaN as NULL, so that sums, minima and completeness checks skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def weekday_of(ts="ts") -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(_col(ts))


def week_start_of(ts="ts") -> Column:
    """Monday of the week holding a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "week")


def return_pct(open_="open", close="close") -> Column:
    """Weekly return in percent: ``(close - open) / open * 100``; NULL for a zero open."""
    o, c = _col(open_), _col(close)
    return F.try_divide(c - o, o) * F.lit(100.0)


def market_value(quantity="quantity", close="close") -> Column:
    """Closing market value of a lot."""
    return _col(quantity) * _col(close)


def contribution_pct(ret="return_pct", weight="weight") -> Column:
    """A lot's contribution to its portfolio's return."""
    return _col(ret) * _col(weight)


def dividend_yield_pct(dividend="dividend", close="close") -> Column:
    """Dividend as a percent of the closing price, for the week, not annualised."""
    return F.try_divide(_col(dividend), _col(close)) * F.lit(100.0)


def trimmed(c) -> Column:
    """Text without white space at either end: tabs, line ends and Unicode spaces as well as plain ones."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def iso_date(d) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def report_window(run_date) -> tuple:
    """(start, end) of a weekly run: end is the day before, start four days before end.

    A Saturday run covers Monday to Friday. Dates are parameters, so this is
    plain date arithmetic.
    """
    import datetime as _dt

    d = as_date(run_date)
    end = d - _dt.timedelta(days=1)
    return end - _dt.timedelta(days=4), end
