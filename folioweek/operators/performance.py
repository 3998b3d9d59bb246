"""Performance history: weekly returns compounded since the start of the range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BENCHMARK_COLUMNS = {"bvsp_pct": "^BVSP", "dji_pct": "^DJI"}


def portfolio_performance(returns: DataFrame, index_returns: DataFrame, columns: dict = BENCHMARK_COLUMNS) -> DataFrame:
    """Each portfolio-week's return, compounded up to that week, beside the indices over the same weeks.

    Only weeks in which the portfolio has a return count. An index column is NULL from the first
    counted week in which that index has no return: what follows would compare different weeks.
    A portfolio has one row per week, so the window over it is as long as the range.
    """
    week_returns = index_returns.groupBy("week_start").agg(
        *(F.max(F.when(F.col("label") == label, F.col("return_pct"))).alias(name) for name, label in columns.items())
    )
    so_far = (
        Window.partitionBy("portfolio_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = F.col("return_pct").isNotNull()

    def compounded(pct: Column) -> Column:
        return (F.product(F.when(counted, 1 + pct / 100)).over(so_far) - 1) * 100

    def index_column(name: str) -> Column:
        missing = F.max(counted & F.col(name).isNull()).over(so_far)
        return F.when(~missing, compounded(F.col(name))).alias(name)

    # one row per week of the range
    return returns.join(F.broadcast(week_returns), "week_start", "left").select(
        "portfolio_id", "week_start", "return_pct",
        compounded(F.col("return_pct")).alias("cumulative_pct"),
        *(index_column(name) for name in columns),
    )
