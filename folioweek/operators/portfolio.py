"""Portfolio-level aggregates over the holdings rows.

Weights use each lot's *closing* value. Repeated lots all count, NULL
quantities are skipped and negative ones subtract. Totals are computed as
aggregates and joined back rather than with a window over a portfolio-week,
so a portfolio holding a large share of all lots never has to fit in one
task: the aggregate is partial map-side and the join can be split by skew
handling or broadcast when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioweek.config import DEFAULT_BENCHMARKS
from folioweek.functions import market_value

K = ("portfolio_id", "week_start")


def portfolio_value(holdings: DataFrame) -> DataFrame:
    """Total closing market value of each portfolio-week over its priced lots."""
    return holdings.groupBy(*K).agg(F.sum(market_value()).alias("market_value"))


def portfolio_return(holdings: DataFrame) -> DataFrame:
    """Value-weighted weekly return: sum(v * r) / sum(v), NULL when sum(v) is NULL or 0."""
    v = market_value()
    return holdings.groupBy(*K).agg(
        F.try_divide(F.sum(v * F.col("return_pct")), F.sum(v)).alias("return_pct")
    )


def position_weights(holdings: DataFrame) -> DataFrame:
    """Holdings with each lot's closing value and its weight in the portfolio-week.

    The portfolio-week totals are a partial aggregate joined back on the key,
    not a window, so a portfolio holding a large share of the lots is never
    gathered into one task.
    """
    lots = holdings.withColumn("market_value", market_value())
    totals = lots.groupBy(*K).agg(F.sum("market_value").alias("total"))
    return lots.join(totals, list(K)).withColumn(
        "weight", F.try_divide(F.col("market_value"), F.col("total"))
    ).drop("total")


def position_contributions(holdings: DataFrame) -> DataFrame:
    """Each lot's closing value, its weight in the portfolio-week and its return contribution."""
    return position_weights(holdings).select(
        "portfolio_id",
        "week_start",
        "asset_type",
        "ticker",
        "quantity",
        "market_value",
        "weight",
        (F.col("return_pct") * F.col("weight")).alias("contribution_pct"),
    )


def asset_type_breakdown(holdings: DataFrame) -> DataFrame:
    """Per portfolio-week and asset type: closing value, its weight and its weighted return."""
    v = market_value()
    groups = holdings.groupBy(*K, "asset_type").agg(
        F.sum(v).alias("market_value"), F.sum(v * F.col("return_pct")).alias("vr")
    )
    # At most one row per asset type in each portfolio-week: a tiny window.
    total = F.sum("market_value").over(Window.partitionBy(*K))
    return groups.select(
        "portfolio_id",
        "week_start",
        "asset_type",
        "market_value",
        F.try_divide(F.col("market_value"), total).alias("weight"),
        F.try_divide(F.col("vr"), F.col("market_value")).alias("return_pct"),
    )


def ticker_holders(holdings: DataFrame) -> DataFrame:
    """Per week and ticker: holders, lots, total quantity and closing value."""
    return holdings.groupBy("week_start", "ticker").agg(
        F.count_distinct("portfolio_id").alias("holders"),
        F.count("*").alias("lots"),
        F.sum("quantity").alias("quantity"),
        F.sum(market_value()).alias("market_value"),
        F.max("close").alias("close"),
    )


def dividend_income(holdings: DataFrame) -> DataFrame:
    """Cash dividends per portfolio-week: quantity times dividend over the paying lots."""
    return (
        holdings.where(F.col("dividend") > 0)
        .groupBy(*K)
        .agg(
            F.count("*").alias("paying_lots"),
            F.sum(F.col("quantity") * F.col("dividend")).alias("income"),
        )
    )


def benchmark_beaters(
    portfolio_returns: DataFrame, index_returns: DataFrame, benchmarks=DEFAULT_BENCHMARKS
) -> DataFrame:
    """Per week: portfolios with a return, and how many beat each benchmark and both.

    ``index_returns`` holds at most one row per benchmark and week, a size
    fixed by the parameters, so it is broadcast.
    """
    bvsp, dji = benchmarks[0], benchmarks[1]
    idx = index_returns.groupBy("week_start").agg(
        F.max(F.when(F.col("label") == bvsp, F.col("return_pct"))).alias("b1"),
        F.max(F.when(F.col("label") == dji, F.col("return_pct"))).alias("b2"),
    )
    r = F.col("return_pct")
    joined = portfolio_returns.join(F.broadcast(idx), "week_start", "left")

    def beats(cond, needed):
        missing = F.lit(False)
        for c in needed:
            missing = missing | F.max(F.col(c)).isNull()
        return F.when(~missing, F.count_if(cond))

    return joined.groupBy("week_start").agg(
        F.count(r).alias("portfolios"),
        beats(r > F.col("b1"), ["b1"]).alias("beat_bvsp"),
        beats(r > F.col("b2"), ["b2"]).alias("beat_dji"),
        beats((r > F.col("b1")) & (r > F.col("b2")), ["b1", "b2"]).alias("beat_both"),
    )
