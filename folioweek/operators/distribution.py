"""Quantiles of portfolio returns over any span of weeks, from one small summary per week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of a summary. Quantiles are off by about 0.3% of the rows at this size, also after merging.
SKETCH_K = 1000


def weekly_summaries(returns: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """One row per week: the number of portfolios with a return, and a mergeable quantile sketch of these."""
    known = returns.where(F.col("return_pct").isNotNull())
    return known.groupBy("week_start").agg(F.count("*").alias("portfolio_weeks"), F.kll_sketch_agg_double("return_pct", F.lit(k)).alias("sketch"))


def return_distribution(summaries: DataFrame, quantiles=(0.05, 0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Quantiles of the returns in every span from one summarised week to another, both included.

    Reads the summaries only. Each first week's spans are built by adding one week after the other to a running sketch.
    """
    weeks_so_far = F.collect_list("week_start").over(Window.orderBy("week_start"))  # one row per week
    growing = Window.partitionBy("first_week").orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = summaries.withColumn("first_weeks", weeks_so_far).withColumn("first_week", F.explode("first_weeks"))
    spans = started.select(
        "first_week",
        F.col("week_start").alias("last_week"),
        F.sum("portfolio_weeks").over(growing).alias("portfolio_weeks"),
        F.kll_merge_agg_double("sketch").over(growing).alias("sketch"),
    )
    answers = [F.struct(F.lit(q).alias("quantile"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("return_pct")) for q in quantiles]
    each = spans.withColumn("answer", F.explode(F.array(*answers)))
    return each.select("first_week", "last_week", "answer.quantile", "portfolio_weeks", "answer.return_pct")
