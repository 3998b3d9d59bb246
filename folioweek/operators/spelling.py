"""Suggestions for held tickers that no quote has, from the tickers that are quoted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioweek.config import EXCHANGE_SUFFIX
from folioweek.functions import to_ticker
from folioweek.functions.columns import trimmed


def edit_distance(a: str, b: str) -> int:
    """Fewest characters to insert, delete or replace, or neighbours to swap, to turn ``a`` into ``b``.

    Swapped neighbours may be edited further: "ca" is two steps from "abc".
    """
    far = len(a) + len(b)
    last_row: dict[str, int] = {}  # where each character of a was last seen
    rows = [[far] * (len(b) + 2), [far, *range(len(b) + 1)]]
    for i, x in enumerate(a, 1):
        row, last_match = [far, i], 0
        for j, y in enumerate(b, 1):
            i0, j0 = last_row.get(y, 0), last_match
            swap = rows[i0][j0] + (i - i0 - 1) + 1 + (j - j0 - 1)
            if x == y:
                last_match = j
            row.append(min(rows[i][j] + (x != y), row[j] + 1, rows[i][j + 1] + 1, swap))
        rows.append(row)
        last_row[x] = i
    return rows[-1][-1]


def shortened(word: Column, most: int) -> Column:
    """The word and all that is left of it when up to ``most`` characters are deleted."""
    forms = last = F.array(word)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, _without_one)))
        forms = F.array_union(forms, last)
    return forms


def _without_one(word: Column) -> Column:
    places = F.when(F.length(word) > 0, F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))


def ticker_suggestions(positions: DataFrame, quotes: DataFrame, max_distance: int = 2) -> DataFrame:
    """The nearest quoted tickers of each held ticker that isn't quoted, up to ``max_distance`` steps away.

    Tickers are compared in tidy form (no surrounding white space, upper case, no exchange suffix); ties are all listed. Two words
    so near each other have a shortened form in common, so these are joined rather than all pairs compared.
    """
    symbols = quotes.select("symbol").distinct().where(F.col("symbol").endswith(EXCHANGE_SUFFIX))
    quoted = symbols.select(to_ticker("symbol").alias("suggestion"))
    held = positions.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count("*").alias("lots"))
    held = held.join(quoted, held["ticker"] == quoted["suggestion"], "left_anti").withColumn("tidy", to_ticker(F.upper(trimmed(F.col("ticker")))))
    longest = quoted.agg(F.max(F.length("suggestion"))).first()[0] or 0
    near = held.where(F.length("tidy") <= longest + max_distance).select("*", F.explode(shortened(F.col("tidy"), max_distance)).alias("form"))
    pairs = near.join(quoted.select("suggestion", F.explode(shortened(F.col("suggestion"), max_distance)).alias("form")), "form")

    @F.pandas_udf("int")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([edit_distance(x, y) for x, y in zip(a, b)], dtype="int32")

    pairs = pairs.select("ticker", "tidy", "suggestion", "lots").distinct().withColumn("distance", distance("tidy", "suggestion"))
    nearest = F.min("distance").over(Window.partitionBy("ticker"))
    found = pairs.where(F.col("distance") <= max_distance).withColumn("nearest", nearest)
    return found.where(F.col("distance") == F.col("nearest")).select("ticker", "suggestion", "distance", "lots")
