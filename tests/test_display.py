import math

import pytest
from pyspark.sql import functions as F

from folioweek.functions import (
    format_brl,
    format_pct,
    html_escape,
    return_colour,
    round2,
    to_symbol,
    to_ticker,
    return_pct,
)


def one(spark, expr, value, typ="double"):
    return spark.createDataFrame([(value,)], f"x {typ}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("x,expected", [(0.125, 0.12), (1.015, 1.01), (2.675, 2.68), (-0.004, -0.0), (2.5, 2.5)])
def test_round2_matches_half_even_on_scaled_value(spark, x, expected):
    got = one(spark, round2, x)
    assert got == expected and math.copysign(1, got) == math.copysign(1, expected)


@pytest.mark.parametrize(
    "x,text",
    [(-0.004, "-0.0%"), (0.0, "0.0%"), (25000000.0, "25000000.0%"), (2.5, "2.5%"), (10.0, "10.0%"),
     (-1.59375, "-1.59%"), (1.015, "1.01%"), (None, "")],
)
def test_format_pct(spark, x, text):
    assert one(spark, format_pct, x) == text


def test_format_brl_prices_and_dividends(spark):
    assert one(spark, lambda c: format_brl(c, 2), 19.0) == "R$ 19.0"
    assert one(spark, lambda c: format_brl(c, 2), 102.456) == "R$ 102.46"
    assert one(spark, lambda c: format_brl(c, 8), 0.38) == "R$ 0.38"
    assert one(spark, lambda c: format_brl(c, 8), 0.123456789) == "R$ 0.12345679"
    assert one(spark, lambda c: format_brl(c, 8), 5e-05) == "R$ 0.00005"


@pytest.mark.parametrize("x,colour", [(0.5, "green"), (-0.004, "red"), (0.0, None), (None, None)])
def test_colour_uses_unrounded_value(spark, x, colour):
    assert one(spark, return_colour, x) == colour


def test_html_escape(spark):
    assert one(spark, html_escape, "A&B <x> \"q\" 'y'", "string") == "A&amp;B &lt;x&gt; &quot;q&quot; &#x27;y&#x27;"


@pytest.mark.parametrize(
    "symbol,ticker",
    [("XTSA4.SA", "XTSA4"), ("^BVSP", "^BVSP"), ("ITSA4.SA", "ITSA4"), ("ABCD3.SA.SA", "ABCD3.SA"), ("A.SAB", "A.SAB")],
)
def test_to_ticker_removes_only_a_trailing_suffix(spark, symbol, ticker):
    assert one(spark, to_ticker, symbol, "string") == ticker


def test_to_symbol_keeps_ticker_as_stored(spark):
    assert one(spark, to_symbol, " ABCD3 ", "string") == " ABCD3 .SA"


def test_return_of_zero_open_is_null_not_an_error(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 11.0)], "o double, c double")
    got = [r[0] for r in df.select(return_pct("o", "c")).collect()]
    assert got[0] is None and abs(got[1] - 10.0) < 1e-12
