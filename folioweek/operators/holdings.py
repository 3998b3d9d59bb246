"""Lots joined to their weekly bars, and the coverage of each portfolio-week.

``holdings`` has one row per lot and week in which the lot's symbol has a
complete bar. It is the single join of positions with bars; every report
derives from it. The bars side is one row per symbol and week: Spark's
adaptive execution broadcasts it when its measured size is under the
broadcast threshold and otherwise sort-merge joins, splitting a hot ticker's
partition through skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioweek.config import as_date, week_monday
from folioweek.functions import to_symbol
from folioweek.operators.bars import is_complete

PRICED = ("week_start", "return_pct", "close", "dividend")


def week_calendar(start, end) -> Column:
    """Array of the Mondays from the week of ``start`` to the week of ``end``."""
    first = week_monday(as_date(start))
    last = week_monday(as_date(end))
    return F.sequence(F.lit(first), F.lit(last), F.expr("interval 7 days"))


def holding_returns(positions: DataFrame, priced: DataFrame) -> DataFrame:
    """Each lot with the return, adjusted close and dividend of every week its symbol is priced.

    ``priced`` is the output of ``priced_bars``. The lot's ticker plus the
    exchange suffix must equal the bar's symbol exactly. Repeated lots give
    repeated rows; lots with a NULL or unmatched ticker give none.
    """
    cols = positions.columns
    bars = priced.select("symbol", *PRICED)
    return (
        positions.withColumn("symbol", to_symbol("ticker"))
        .join(bars, "symbol", "inner")
        .select(*cols, *PRICED)
    )


def _lot_counts(positions: DataFrame) -> DataFrame:
    return positions.groupBy("portfolio_id").agg(
        F.count("*").alias("lots"),
        F.count_if(F.col("ticker").isNull()).alias("null_ticker_lots"),
    )


def _priced_counts(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("portfolio_id", "week_start").agg(F.count("*").alias("priced_lots"))


def complete_weeks(positions: DataFrame, holdings: DataFrame) -> DataFrame:
    """Portfolio-weeks in which every non-NULL ticker the portfolio holds is priced.

    A ticker's lots are all priced or all unpriced in a week, so the rule is
    met exactly when the week's priced lots equal the portfolio's lots with a
    ticker. Both sides are small aggregates, so no distinct over tickers and
    no per-portfolio window is needed.
    """
    need = _lot_counts(positions).select(
        "portfolio_id", (F.col("lots") - F.col("null_ticker_lots")).alias("need")
    )
    return (
        _priced_counts(holdings)
        .join(need, "portfolio_id")
        .where((F.col("need") > 0) & (F.col("priced_lots") == F.col("need")))
        .select("portfolio_id", "week_start")
    )


def all_or_nothing(holdings: DataFrame, weeks: DataFrame) -> DataFrame:
    """Holdings restricted to the portfolio-weeks listed in ``weeks``."""
    return holdings.join(weeks, ["portfolio_id", "week_start"], "left_semi").select(*holdings.columns)


def portfolio_coverage(positions: DataFrame, holdings: DataFrame, start, end) -> DataFrame:
    """Per portfolio and calendar week: all, NULL-ticker, priced and unpriced lot counts.

    Lot counts are aggregated once per portfolio and spread over the weeks
    of the range (a fixed, parameter-sized calendar), then joined to the
    priced counts of each portfolio-week.
    """
    per_week = _lot_counts(positions).withColumn("week_start", F.explode(week_calendar(start, end)))
    out = per_week.join(_priced_counts(holdings), ["portfolio_id", "week_start"], "left").fillna(
        0, subset=["priced_lots"]
    )
    unpriced = F.col("lots") - F.col("null_ticker_lots") - F.col("priced_lots")
    return out.select(
        "portfolio_id",
        "week_start",
        "lots",
        "null_ticker_lots",
        "priced_lots",
        unpriced.alias("unpriced_lots"),
        ((unpriced == 0) & (F.col("lots") > F.col("null_ticker_lots"))).alias("all_priced"),
    )


def unpriced_lots(positions: DataFrame, bars: DataFrame, start, end) -> DataFrame:
    """Lots with a ticker that get no return in a calendar week, and why.

    'no_quotes' when the symbol has no bar at all that week (no weekday
    quote dated in it within the range), 'incomplete_bar' when its bar has
    gaps. The held symbols' weeks without a complete bar are found first; lots are joined to these only.
    """
    status = bars.select("symbol", "week_start", is_complete().alias("complete"))
    lots = positions.where(F.col("ticker").isNotNull()).withColumn("symbol", to_symbol("ticker"))
    weeks = lots.select("symbol").distinct().withColumn("week_start", F.explode(week_calendar(start, end)))
    reason = F.when(F.col("complete").isNull(), F.lit("no_quotes")).otherwise(F.lit("incomplete_bar"))
    unpriced = (
        weeks.join(status, ["symbol", "week_start"], "left")
        .where(F.col("complete").isNull() | ~F.col("complete"))
        .select("symbol", "week_start", reason.alias("reason"))
    )
    return lots.join(unpriced, "symbol").select("portfolio_id", "week_start", "asset_type", "ticker", "quantity", "reason")


def dividend_payers(holdings: DataFrame) -> DataFrame:
    """Holdings rows whose symbol went ex-dividend that week."""
    return holdings.where(F.col("dividend") > 0)
