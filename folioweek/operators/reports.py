"""The ranked tables behind each report section.

Order is an explicit ``rank`` column, never row position. The holdings
order is return descending, then ticker, then asset type ascending (binary
string order), which is total on distinct holdings. Rows are de-duplicated
before ranking, so a ranking window only ever holds a portfolio-week's
distinct holdings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioweek.config import DEFAULT_BENCHMARKS, PORTFOLIO_LABEL
from folioweek.functions import dividend_yield_pct
from folioweek.operators.bars import listed_only

K = ("portfolio_id", "week_start")


def holding_order() -> tuple:
    """Return descending, then ticker, then asset type ascending."""
    return (F.col("return_pct").desc(), F.col("ticker").asc(), F.col("asset_type").asc())


def reverse_holding_order() -> tuple:
    """The exact reverse of ``holding_order``."""
    return (F.col("return_pct").asc(), F.col("ticker").desc(), F.col("asset_type").desc())


def holding_groups(holdings: DataFrame) -> DataFrame:
    """Holdings collapsed to one row per portfolio-week and (ticker, asset type).

    Within a week a ticker has one bar, so close, return and dividend are the
    same on all its lots; the group carries the summed closing value and
    value times return of its lots. The rendered report derives from this one aggregate.
    Repeated lots are combined map-side before the shuffle.
    """
    v = F.col("quantity") * F.col("close")
    return holdings.groupBy(*K, "ticker", "asset_type", "close", "return_pct", "dividend").agg(
        F.sum(v).alias("value"), F.sum(v * F.col("return_pct")).alias("value_return")
    )


def weighted_return() -> Column:
    """Value-weighted return of the ``holding_groups`` that are aggregated."""
    return F.try_divide(F.sum("value_return"), F.sum("value"))


def _collapse(df: DataFrame, values, by: str) -> DataFrame:
    """Distinct holdings; ``by='values'`` collapses equal values to the smallest ticker.

    Rows are shuffled once, by portfolio-week, which also serves the ranking.
    Copies are dropped from sorted rows: before the shuffle few rows of a task are
    alike, and an aggregate would keep nearly all of them in memory.
    """
    if by not in ("ticker", "values"):
        raise ValueError(f"by must be 'ticker' or 'values', not {by!r}")
    alike = Window.partitionBy(*K, *values, *(["ticker"] if by == "ticker" else []))
    rows = df.select(*K, "ticker", *values).repartition(*K)
    copy = F.row_number().over(alike.orderBy(F.col("ticker").asc_nulls_last()))
    return rows.withColumn("copy", copy).where(F.col("copy") == 1).drop("copy")


def _ranked(df: DataFrame, order, keys=K) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def dividend_report(holdings: DataFrame, by: str = "ticker") -> DataFrame:
    """Held symbols that went ex-dividend, with the week's yield, in return order."""
    rows = _collapse(holdings.where(F.col("dividend") > 0), ["asset_type", "dividend", "close", "return_pct"], by)
    return _ranked(rows, holding_order()).select(
        *K, "rank", "ticker", "asset_type", "dividend", dividend_yield_pct().alias("dividend_yield_pct")
    )


def rank_holdings(rows: DataFrame) -> DataFrame:
    """Distinct holdings of each portfolio-week numbered 1.. in return order."""
    return _ranked(rows, holding_order())


def top_movers(rows: DataFrame, n: int = 3) -> DataFrame:
    """The n best distinct holdings of each portfolio-week, best first; no sign filter.

    The row_number filter plans as a per-group limit, also applied before
    the shuffle, so only n rows per group and task move.
    """
    return rank_holdings(rows).where(F.col("rank") <= n).withColumn("side", F.lit("top"))


def bottom_movers(rows: DataFrame, n: int = 3) -> DataFrame:
    """The n worst distinct holdings of each portfolio-week, worst first (exact reverse order)."""
    ranked = _ranked(rows, reverse_holding_order())
    return ranked.where(F.col("rank") <= n).withColumn("side", F.lit("bottom"))


def movers_report(holdings: DataFrame, n: int = 3, by: str = "ticker") -> DataFrame:
    """The n best ('top') and n worst ('bottom') holdings of each portfolio-week.

    With fewer than 2n holdings the sides share rows.
    """
    rows = _collapse(holdings, ["asset_type", "return_pct"], by)
    cols = [*K, "side", "rank", "ticker", "asset_type", "return_pct"]
    return top_movers(rows, n).select(*cols).unionByName(bottom_movers(rows, n).select(*cols))


def holdings_report(holdings: DataFrame, by: str = "ticker") -> DataFrame:
    """Every distinct holding of a portfolio-week with its adjusted close, in return order."""
    rows = _collapse(holdings, ["asset_type", "close", "return_pct"], by)
    return rank_holdings(rows).select(*K, "rank", "ticker", "asset_type", "close", "return_pct")


_COMPARISON = "array<struct<unknown:boolean,order:double,label:string,return_pct:double>>"


def _compared(label: Column) -> Column:
    """An entry that sorts by return, best first and NULLs last, then by label."""
    returned = F.col("return_pct")
    return F.struct(
        returned.isNull().alias("unknown"), (-returned).alias("order"), label.alias("label"), returned.alias("return_pct")
    )


def with_comparison(
    returns: DataFrame, index_returns: DataFrame, benchmarks=DEFAULT_BENCHMARKS, require_all_benchmarks: bool = False
) -> DataFrame:
    """Adds ``comparison`` to portfolio-weeks: their own return and each benchmark's, best first.

    The benchmark returns of a week are gathered into one small array (at most
    one entry per benchmark, a size set by the parameters) and broadcast, so the portfolio-weeks
    are read once and not shuffled. With ``require_all_benchmarks`` the comparison is empty in a week in
    which some benchmark has no return.
    """
    per_week = index_returns.groupBy("week_start").agg(
        F.collect_list(_compared(F.col("label"))).cast(_COMPARISON).alias("indices"),
        F.count_distinct("label").alias("n_indices"),
    )
    own = F.array(_compared(F.lit(PORTFOLIO_LABEL))).cast(_COMPARISON)
    none = F.array().cast(_COMPARISON)
    comparison = F.sort_array(F.concat(own, F.coalesce("indices", none)))
    if require_all_benchmarks:
        comparison = F.when(F.col("n_indices") == len(set(benchmarks)), comparison).otherwise(none)
    joined = returns.join(F.broadcast(per_week), "week_start", "left")
    return joined.withColumn("comparison", comparison).drop("indices", "n_indices")


def benchmark_report(
    portfolio_returns: DataFrame,
    index_returns: DataFrame,
    benchmarks=DEFAULT_BENCHMARKS,
    require_all_benchmarks: bool = False,
) -> DataFrame:
    """The portfolio's own row and each benchmark's row per portfolio-week, ranked by return.

    With ``require_all_benchmarks`` a week in which some benchmark has no return has no rows at all.
    """
    compared = with_comparison(portfolio_returns, index_returns, benchmarks, require_all_benchmarks)
    return compared.select(*K, F.posexplode("comparison").alias("at", "r")).select(
        *K, "r.label", "r.return_pct", (F.col("at") + 1).alias("rank")
    )


def top_movers_universe(priced: DataFrame, n: int = 3) -> DataFrame:
    """Per week, the n best and n worst exchange-listed symbols by return."""
    rows = listed_only(priced).select("week_start", "ticker", "return_pct")
    w = Window.partitionBy("week_start")
    top = rows.withColumn(
        "rank", F.row_number().over(w.orderBy(F.col("return_pct").desc(), F.col("ticker").asc()))
    ).withColumn("side", F.lit("top"))
    bottom = rows.withColumn(
        "rank", F.row_number().over(w.orderBy(F.col("return_pct").asc(), F.col("ticker").desc()))
    ).withColumn("side", F.lit("bottom"))
    cols = ["week_start", "side", "rank", "ticker", "return_pct"]
    return top.where(F.col("rank") <= n).select(*cols).unionByName(
        bottom.where(F.col("rank") <= n).select(*cols)
    )


def dividend_calendar(priced: DataFrame) -> DataFrame:
    """Every exchange-listed complete bar with a dividend, with the week's yield."""
    return (
        listed_only(priced)
        .where(F.col("dividend") > 0)
        .select("ticker", "week_start", "dividend", "close", dividend_yield_pct().alias("dividend_yield_pct"))
    )
