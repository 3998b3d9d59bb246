"""Repair of tickers that match no quote only because of how they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioweek.functions import to_symbol, to_ticker
from folioweek.functions.columns import trimmed

FRACTIONAL_MARK = "F"


def quoted_tickers(tickers: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each distinct ``stored_ticker``, the quoted ticker it stands for; none for those without one.

    Tried in turn: the ticker as stored; tidied (no surrounding white space, upper case, no
    exchange suffix); and tidied without the mark of the fractional market.
    """
    stored = F.col("stored_ticker")
    tidy = to_ticker(F.upper(trimmed(stored)))
    forms = tickers.where(stored.isNotNull()).distinct().select(
        "stored_ticker", F.posexplode(F.array(stored, tidy, to_ticker(tidy, FRACTIONAL_MARK))).alias("attempt", "form")
    )
    symbols = quotes.select("symbol").distinct()
    quoted = forms.join(symbols, to_symbol("form") == F.col("symbol"), "left_semi")
    return quoted.groupBy("stored_ticker").agg(F.min(F.struct("attempt", "form")).alias("quoted"))


def repair_positions(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """The positions with each ticker replaced by the quoted one it stands for, and what was done.

    ``status`` is 'no_ticker', 'quoted' (left as it was), 'repaired' or 'unquoted' (left as it was).
    Forms are looked up once per distinct ticker, not per lot. Repeated lots are kept.
    """
    stored = positions.withColumn("stored_ticker", F.col("ticker"))
    found = quoted_tickers(stored.select("stored_ticker"), quotes)
    status = (
        F.when(F.col("stored_ticker").isNull(), "no_ticker")
        .when(F.col("quoted").isNull(), "unquoted")
        .when(F.col("quoted.attempt") == 0, "quoted")
        .otherwise("repaired")
    )
    ticker = F.coalesce("quoted.form", "stored_ticker").alias("ticker")
    return stored.join(found, "stored_ticker", "left").select(
        *(ticker if c == "ticker" else F.col(c) for c in positions.columns), "stored_ticker", status.alias("status")
    )
