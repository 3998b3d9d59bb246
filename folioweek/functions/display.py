"""Display formatting for the rendered report, as built-in Column expressions.

Analytics return unrounded doubles; only this module rounds, and only for
display. Rounding scales, rounds half to even and scales back, the way a
numpy double rounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters escaped in HTML text and attribute values, '&' first.
_HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x, digits: int) -> Column:
    """``rint(x * 10**digits) / 10**digits``: halves of the scaled value go to even."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def round2(x) -> Column:
    """Two-decimal display rounding: 0.125, 1.015, 2.675 give 0.12, 1.01, 2.68."""
    return round_half_even(x, 2)


def format_decimal(x, digits: int) -> Column:
    """A rounded number in plain decimal form with at least one fractional digit.

    The value is rounded half-even to ``digits`` decimals, printed with that
    many decimals, then trailing zeros are dropped down to one: ``2.5``,
    ``10.0``, ``-0.0``, ``0.38``. There is never an exponent. NULL stays NULL.
    """
    c = _col(x)
    printed = F.format_string(f"%.{digits}f", round_half_even(c, digits))
    return F.when(c.isNotNull(), F.regexp_replace(printed, r"(\.[0-9]*?[0-9])0+$", "$1"))


def format_pct(x) -> Column:
    """Rounded percent text such as ``2.5%``; NULL gives an empty string."""
    return F.coalesce(F.concat(format_decimal(x, 2), F.lit("%")), F.lit(""))


def format_brl(x, digits: int = 2) -> Column:
    """Amount in reais, ``R$ 0.38``; prices use 2 decimals, dividends 8."""
    return F.coalesce(F.concat(F.lit("R$ "), format_decimal(x, digits)), F.lit(""))


def return_colour(x) -> Column:
    """'green' above zero, 'red' below, NULL otherwise, on the unrounded value."""
    c = _col(x)
    return F.when(c > 0, F.lit("green")).when(c < 0, F.lit("red"))


def html_escape(x) -> Column:
    """Text made safe for HTML element content and attribute values."""
    c = _col(x)
    for raw, entity in _HTML_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c
