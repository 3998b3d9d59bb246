"""Symbols whose weekly returns move alike."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tickers compared with as many others in one task.
BLOCK_TICKERS = 2000
SIMILAR = "ticker string, similar_ticker string, correlation double, weeks bigint"


def _table(series: pd.Series, weeks: np.ndarray) -> np.ndarray:
    """One row per ticker, one column per week; NaN where it has no return."""
    table = np.full((len(series), len(weeks)), np.nan)
    for row, returns in zip(table, series):
        row[np.searchsorted(weeks, [r["week"] for r in returns])] = [r["return_pct"] for r in returns]
    return table


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of ``a`` and ``b`` along the last axis, over the places where both have a value, and their number.

    NaN where either is the same in all of them.
    """
    both = ~np.isnan(a) & ~np.isnan(b)
    n = both.sum(-1)

    def centred(x):
        low = np.where(both, x, np.inf).min(-1, keepdims=True)
        varies = np.where(both, x, -np.inf).max(-1, keepdims=True) > low
        mean = np.where(both, x, 0).sum(-1, keepdims=True) / np.maximum(n, 1)[..., None]
        return np.where(both & varies, x - mean, 0)

    x, y = centred(a), centred(b)
    scale = np.sqrt((x * x).sum(-1) * (y * y).sum(-1))
    return np.clip((x * y).sum(-1) / np.where(scale > 0, scale, np.nan), -1, 1), n


def _most_similar(k: int, min_weeks: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        weeks = np.unique([r["week"] for returns in tile["returns"] for r in returns])
        left, right = tile[tile["left"]], tile[~tile["left"]]
        names, others = left["ticker"].to_numpy(), right["ticker"].to_numpy()
        found, table = [], _table(right["returns"], weeks)
        for name, returns in zip(names, _table(left["returns"], weeks)):
            r, n = correlations(returns[None, :], table)
            defined = np.flatnonzero((n >= min_weeks) & ~np.isnan(r) & (others != name))
            best = defined[np.argsort(-r[defined], kind="stable")[:k]]
            found.append(pd.DataFrame({"ticker": name, "similar_ticker": others[best], "correlation": r[best], "weeks": n[best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["ticker", "similar_ticker", "correlation", "weeks"])

    return run


def similar_symbols(returns: DataFrame, k: int = 5, min_weeks: int = 10) -> DataFrame:
    """The ``k`` tickers whose weekly returns correlate most with each ticker's, over at least ``min_weeks`` common weeks.

    Every ticker is compared with every other, so none is missed: the list of tickers is a catalogue that doesn't grow with
    the quotes. It is cut into blocks, and each task compares two of them and returns only the best ``k`` of each ticker there.
    """
    week = F.unix_date("week_start").alias("week")
    series = returns.where(F.col("return_pct").isNotNull()).groupBy("ticker").agg(F.collect_list(F.struct(week, "return_pct")).alias("returns"))
    blocks = -(-returns.select("ticker").distinct().count() // BLOCK_TICKERS) or 1
    series = series.withColumn("own", F.pmod(F.xxhash64("ticker"), F.lit(blocks)))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    sides = series.withColumn("other", other).withColumn("left", F.explode(F.array(F.lit(True), F.lit(False))))
    tiles = sides.select(
        F.when(F.col("left"), F.col("own")).otherwise(F.col("other")).alias("row"),
        F.when(F.col("left"), F.col("other")).otherwise(F.col("own")).alias("column"),
        "ticker", "returns", "left",
    )
    best = tiles.groupBy("row", "column").applyInPandas(_most_similar(k, min_weeks), SIMILAR)
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "similar_ticker"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")
