"""Quotes far from their symbol's recent median price."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTLIERS = "symbol string, ts timestamp_ntz, seq bigint, close double, median double, deviation_pct double"
# Length of a slice of time, in windows of recent quotes.
SLICE_WINDOWS = 4


class _Earlier(BaseIndexer):
    """Windows over sorted ``times``: from ``length`` before each up to, but without, its own time."""

    def get_window_bounds(self, num_values=0, min_periods=None, center=None, closed=None, step=None):
        return np.searchsorted(self.times, self.times - self.length), np.searchsorted(self.times, self.times)


def _judge(hours: int, limit_pct: float, min_quotes: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(quotes: pd.DataFrame) -> pd.DataFrame:
        quotes = quotes.sort_values(["ts", "seq"], ignore_index=True)
        recent = quotes["close"].rolling(_Earlier(times=quotes["ts"].to_numpy(), length=np.timedelta64(hours, "h")), min_periods=max(min_quotes, 1))
        quotes["median"] = recent.median()
        quotes["deviation_pct"] = (quotes["close"] - quotes["median"]) / quotes["median"].where(quotes["median"] > 0) * 100
        found = quotes["judged"] & (quotes["deviation_pct"].abs() > limit_pct)
        return quotes.loc[found, ["symbol", "ts", "seq", "close", "median", "deviation_pct"]]

    return run


def price_outliers(clean: DataFrame, hours: int = 96, limit_pct: float = 15.0, min_quotes: int = 5) -> DataFrame:
    """Quotes that close over ``limit_pct`` percent above or below the median of their symbol's last ``hours``.

    ``clean`` holds each quote once. The median is that of all earlier closes in that time, other outliers included; quotes with
    fewer than ``min_quotes`` of these, or a median of 0, aren't judged.

    Time is cut into slices of ``SLICE_WINDOWS`` times ``hours``. A quote is judged in its own slice; those of a slice's end also go
    to the next one, where they only count for medians. A task so holds a fixed stretch of one symbol, however long the history is.
    """
    days = -(-hours // 24)
    date = F.unix_date(F.to_date("ts"))
    own, last = F.floor(date / (SLICE_WINDOWS * days)), F.floor((date + days) / (SLICE_WINDOWS * days))
    closes = clean.where(F.col("close").isNotNull()).select("symbol", "ts", "seq", "close", own.alias("own"), last.alias("last"))
    sliced = closes.withColumn("slice", F.explode(F.sequence("own", "last")))
    sliced = sliced.select("symbol", "ts", "seq", "close", "slice", (F.col("slice") == F.col("own")).alias("judged"))
    return sliced.groupBy("symbol", "slice").applyInPandas(_judge(hours, limit_pct, min_quotes), OUTLIERS)
