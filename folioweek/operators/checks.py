"""Validation reports over the input tables. Nothing is corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioweek.config import EXCHANGE_SUFFIX
from folioweek.functions import to_symbol
from folioweek.functions.columns import trimmed
from folioweek.operators import bars as B
from folioweek.operators.holdings import week_calendar
from folioweek.sources.quotes import held_symbols


def position_checks(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per portfolio: lots and counts of each kind of suspect value (counts may overlap).

    Rows are first grouped by all their columns (NULLs equal), which gives
    the duplicate count and shrinks repeated lots; the quoted-symbol lookup
    is a left join with the distinct symbols of the quotes.
    """
    cols = positions.columns
    grouped = positions.groupBy(*cols).agg(F.count("*").alias("n"))
    symbols = quotes.select(F.col("symbol").alias("_sym")).distinct().withColumn("_quoted", F.lit(True))
    g = grouped.join(symbols, to_symbol("ticker") == F.col("_sym"), "left")
    t = F.col("ticker")
    q = F.col("quantity")
    n = F.col("n")

    def count_where(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    untidy = (t != F.upper(trimmed(t))) | t.endswith(EXCHANGE_SUFFIX)
    return g.groupBy("portfolio_id").agg(
        F.sum(n).cast("bigint").alias("lots"),
        F.sum(n - 1).cast("bigint").alias("duplicate_lots"),
        count_where(t.isNull()).alias("null_ticker"),
        count_where(t.isNotNull() & F.col("_quoted").isNull()).alias("unquoted_ticker"),
        count_where(t.isNotNull() & untidy).alias("untidy_ticker"),
        count_where(q.isNull()).alias("null_quantity"),
        count_where(q == 0).alias("zero_quantity"),
        count_where(q < 0).alias("negative_quantity"),
    )


def symbol_coverage(positions: DataFrame, quotes: DataFrame, start, end) -> DataFrame:
    """Per symbol and week, whether it can be priced, what its bar lacks, and how many lots that concerns.

    Covers all symbols quoted or held, in every week of the range. ``status`` is 'complete',
    'incomplete_bar' (``problems`` lists the gaps) or 'no_quotes'.
    """
    bars = B.weekly_bars(quotes, start, end)
    known = bars.select("symbol", "week_start", B.is_complete().alias("complete"), B.bar_problems().alias("problems"))
    lots = positions.where(F.col("ticker").isNotNull()).groupBy(to_symbol("ticker").alias("symbol")).agg(F.count("*").alias("lots"))
    symbols = quotes.select("symbol").union(held_symbols(positions).select("symbol")).where(F.col("symbol").isNotNull()).distinct()
    weeks = symbols.join(lots, "symbol", "left").withColumn("week_start", F.explode(week_calendar(start, end)))
    status = F.when(F.col("complete"), "complete").when(~F.col("complete"), "incomplete_bar").otherwise("no_quotes")
    return weeks.join(known, ["symbol", "week_start"], "left").select(
        "symbol",
        "week_start",
        status.alias("status"),
        F.when(status == "incomplete_bar", F.col("problems")).otherwise(F.array().cast("array<string>")).alias("problems"),
        F.coalesce("lots", F.lit(0)).cast("bigint").alias("lots"),
    )
