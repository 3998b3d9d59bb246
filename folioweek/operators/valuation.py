"""Portfolio values at any times, from the last price before each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioweek.functions import nan_to_null, to_symbol


def _literal(time: dt.datetime) -> Column:
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def first_time_from(ts: Column, times: list[dt.datetime]) -> Column:
    """Index of the first of the sorted ``times`` that isn't before ``ts``, found by halving; NULL after the last."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low if low < len(times) else None).cast("int")
        middle = (low + high) // 2
        return F.when(ts <= _literal(times[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(times))


def prices_at(quotes: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Each symbol's last adjusted close at or before each time, with that quote's ``ts``.

    Quotes are first reduced to the last one of each symbol between two neighbouring times, in the tasks that read them. Only
    these are ordered, to carry prices on over times without a new one.
    """
    times = sorted(set(times))
    quote = F.struct("ts", "seq", nan_to_null("adj_close").alias("price"))
    slot = first_time_from(F.col("ts"), times)
    last = (
        quotes.where(F.col("ts").isNotNull() & nan_to_null("adj_close").isNotNull())
        .select("symbol", slot.alias("slot"), quote.alias("quote"))
        .where(F.col("slot").isNotNull())
        .groupBy("symbol", "slot")
        .agg(F.max("quote").alias("quote"))
        .select("symbol", "slot", F.col("quote.ts").alias("ts"), F.col("quote.price").alias("price"))
    )
    following = F.lead("slot", 1, len(times)).over(Window.partitionBy("symbol").orderBy("slot"))
    at = F.array(*map(_literal, times))
    valid = last.withColumn("ats", F.slice(at, F.col("slot") + 1, following - F.col("slot")))
    return valid.select("symbol", F.explode("ats").alias("at"), "ts", "price")


def portfolio_value_at(positions: DataFrame, quotes: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """Value of every portfolio at every time: quantity times the last price, over its lots with a price.

    ``priced_lots`` counts these, also those without a quantity. ``oldest_quote`` is the time of the oldest price used. Portfolios
    without any price at a time have a row with NULLs.
    """
    prices = prices_at(quotes, times)
    lots = positions.groupBy("portfolio_id", "ticker").agg(F.count("*").alias("lots"), F.sum(nan_to_null("quantity")).alias("quantity"))
    valued = (
        lots.withColumn("symbol", to_symbol("ticker"))
        .join(prices, "symbol")
        .groupBy("portfolio_id", "at")
        .agg(F.sum("lots").alias("priced_lots"), F.sum(F.col("quantity") * F.col("price")).alias("market_value"), F.min("ts").alias("oldest_quote"))
    )
    each = positions.select("portfolio_id").distinct().withColumn("at", F.explode(F.array(*map(_literal, sorted(set(times))))))
    return each.join(valued, ["portfolio_id", "at"], "left").select(
        "portfolio_id", "at", F.coalesce("priced_lots", F.lit(0)).cast("long").alias("priced_lots"), "market_value", "oldest_quote"
    )
