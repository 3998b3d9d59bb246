"""Quote scans and cleaning.

A quote is identified by ``(symbol, ts, seq)``. Raw quote messages repeat
(exact copies and re-sends), carry NaN prices and sometimes lack a trade
time. Range filters are written on the raw ``ts`` column so that they reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioweek.config import DEFAULT_BENCHMARKS, as_date
from folioweek.functions import nan_to_null, to_symbol
from folioweek.schemas import QUOTE_VALUES

QUOTE_KEY = ("symbol", "ts", "seq")


def _ntz(d: _dt.date) -> Column:
    return F.lit(d.isoformat() + " 00:00:00").cast("timestamp_ntz")


def in_date_range(start, end, ts: str = "ts") -> Column:
    """``ts`` falls on a date from ``start`` to ``end``, both inclusive; NULL ts is out."""
    s, e = as_date(start), as_date(end)
    c = F.col(ts)
    return (c >= _ntz(s)) & (c < _ntz(e + _dt.timedelta(days=1)))


def quote_quarantine(quotes: DataFrame) -> DataFrame:
    """Rows that carry no trade time, exactly as stored (NaN stays NaN)."""
    return quotes.where(F.col("ts").isNull())


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """One row per distinct quote with a trade time; NaN as NULL; earliest arrival.

    Copies of one quote agree on every value, so ``max`` of each value is that
    value; ``received_at`` is the earliest arrival among the copies.
    Corrections (same symbol and ts, higher seq) are separate quotes.
    """
    cols = [c for c in QUOTE_VALUES if c in quotes.columns]
    aggs = [F.max(nan_to_null(c)).alias(c) for c in cols]
    if "received_at" in quotes.columns:
        aggs.append(F.min("received_at").alias("received_at"))
    return quotes.where(F.col("ts").isNotNull()).groupBy(*QUOTE_KEY).agg(*aggs)


def held_symbols(positions: DataFrame) -> DataFrame:
    """Distinct exchange symbols held in any portfolio, tickers taken exactly as stored."""
    return (
        positions.where(F.col("ticker").isNotNull())
        .select(to_symbol("ticker").alias("symbol"))
        .distinct()
    )


def scan_quotes(quotes: DataFrame, positions: DataFrame, start, end) -> DataFrame:
    """Raw quotes of held symbols dated within the range, repeats and weekends kept."""
    return quotes.where(in_date_range(start, end)).join(
        held_symbols(positions), "symbol", "left_semi"
    )


def scan_benchmarks(quotes: DataFrame, start, end, symbols=DEFAULT_BENCHMARKS) -> DataFrame:
    """Raw quotes of the benchmark indices within the range, without dividends."""
    return (
        quotes.where(F.col("symbol").isin(list(symbols)) & in_date_range(start, end))
        .drop("dividend")
    )


def quote_revisions(quotes: DataFrame) -> DataFrame:
    """Each (symbol, ts) carrying two or more distinct quotes, with first and final versions.

    The quotes are shuffled a single time, by (symbol, ts), and sorted there.
    Trade times with one quote, which are nearly all, are dropped as the
    sorted rows pass, so that only the revised ones are ever aggregated.
    """
    same_time = Window.partitionBy("symbol", "ts").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    clean = (
        quotes.where(F.col("ts").isNotNull())
        .select("symbol", "ts", "seq", nan_to_null("close").alias("close"))
        .withColumns({"lowest": F.first("seq").over(same_time), "highest": F.last("seq").over(same_time)})
        .where(~F.col("lowest").eqNullSafe(F.col("highest")))
        .groupBy("symbol", "ts", "seq")
        .agg(F.max("close").alias("close"))
    )
    return (
        clean.groupBy("symbol", "ts")
        .agg(
            F.count("*").alias("versions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min_by("close", "seq").alias("first_close"),
            F.max_by("close", "seq").alias("last_close"),
        )
        .where(F.col("versions") >= 2)
    )
