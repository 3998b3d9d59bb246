"""Outliers, outages, return distributions and similar symbols against plain searches over small tables."""

import datetime as dt
import random
import statistics

import numpy as np
from pyspark.sql import functions as F

from folioweek.operators.comovement import similar_symbols
from folioweek.operators.distribution import return_distribution, weekly_summaries
from folioweek.operators.outages import quote_outages
from folioweek.operators.outliers import price_outliers
from folioweek.plans import jobs
from tests.conftest import QUOTE_COLS, trade, ts


def test_outliers_are_far_from_the_median_of_earlier_quotes(spark):
    rng = random.Random(1)
    rows = {}
    for seq in range(600):  # whole hours, so that many share a time and some lie exactly 30 hours apart
        when = dt.datetime(2025, 3, 3) + dt.timedelta(hours=rng.randrange(24 * 12))
        rows[seq] = (rng.choice("AB"), when, seq, rng.choice([None, 0.0, 10.0, 10.5, 11.0, 30.0]))
    quotes = spark.createDataFrame(list(rows.values()), "symbol string, ts timestamp_ntz, seq bigint, close double")
    expected = {}
    for symbol, when, seq, close in rows.values():
        recent = [c for s, t, _, c in rows.values() if s == symbol and c is not None and when - dt.timedelta(hours=30) <= t < when]
        if close is not None and len(recent) >= 3 and (median := statistics.median(recent)) > 0 and abs(close - median) / median > 0.2:
            expected[seq] = (symbol, when, close, median)
    got = {r.seq: (r.symbol, r.ts, r.close, r.median) for r in price_outliers(quotes, hours=30, limit_pct=20, min_quotes=3).collect()}
    assert got == expected and len(got) > 20
    assert price_outliers(quotes.limit(0)).count() == 0


def test_outliers_are_set_aside_and_all_other_quotes_kept(spark, tmp_path):
    rows = [trade("A", f"2025-03-03 1{h}:00:00", h, 10, 10) for h in range(6)]
    rows += [trade("A", "2025-03-03 17:00:00", 7, 99, 99)] * 2 + [trade("A", "2025-03-04 10:00:00", 8, 10, float("nan"))]
    quotes = spark.createDataFrame(rows, QUOTE_COLS)
    for _ in range(2):  # a rerun replaces both tables
        jobs.set_aside_outliers(spark, quotes, str(tmp_path / "quotes"), str(tmp_path / "outliers"))
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "outliers")).collect()] == [7]
    assert sorted(r.seq for r in spark.read.parquet(str(tmp_path / "quotes")).collect()) == [0, 1, 2, 3, 4, 5, 8]


def test_outages_run_over_nights_and_weekends(spark):
    # Friday and Monday are trading days of three hours; the Saturday quote and that at 13:00 don't count
    at = {
        "A": ["2025-03-07 10:59:59", "2025-03-10 11:00:00", "2025-03-10 12:00:00"],
        "B": ["2025-03-07 11:00:00", "2025-03-07 11:30:00", "2025-03-08 11:00:00", "2025-03-10 13:00:00"],
        "C": ["2025-03-10 12:10:00"],
    }
    quotes = spark.createDataFrame([trade(s, t, k, 1, 1) for s, times in at.items() for k, t in enumerate(times)], QUOTE_COLS)
    got = {tuple(r) for r in quote_outages(quotes, "2025-03-03", "2025-03-14", 10, 13).collect()}
    assert got == {("A", ts("2025-03-07 11:00:00"), ts("2025-03-10 11:00:00"), 3), ("B", ts("2025-03-07 12:00:00"), None, 4)}
    assert quote_outages(quotes.limit(0), "2025-03-03", "2025-03-14").count() == 0


def test_spans_of_weeks_are_answered_within_one_percent(spark):
    week = F.date_add(F.lit(dt.date(2025, 3, 3)), (F.col("id") % 4 * 7).cast("int"))
    value = F.when(F.col("id") % 97 == 0, None).otherwise(F.round(F.randn(3) * (1 + F.col("id") % 4), 1))
    returns = spark.range(40_000).select(week.alias("week_start"), value.alias("return_pct")).cache()
    rows = returns.dropna().toPandas()
    got = return_distribution(weekly_summaries(returns)).collect()
    assert len(got) == 10 * 5
    for r in got:
        span = rows.loc[(rows["week_start"] >= r.first_week) & (rows["week_start"] <= r.last_week), "return_pct"]
        assert r.portfolio_weeks == len(span) and (span == r.return_pct).any()
        assert (span < r.return_pct).mean() <= r["quantile"] + 0.01 and (span <= r.return_pct).mean() >= r["quantile"] - 0.01


def test_similar_symbols_are_the_most_correlated_ones(spark, monkeypatch):
    monkeypatch.setattr("folioweek.operators.comovement.BLOCK_TICKERS", 10)  # several blocks
    rng = np.random.default_rng(5)
    table = rng.normal(size=(33, 8)).round(3)
    table[rng.random(table.shape) < 0.2] = np.nan
    table[3] = 0.1  # never moves
    weeks = [dt.date(2025, 3, 3) + dt.timedelta(weeks=w) for w in range(8)]
    rows = [(f"T{i}", weeks[w], float(x)) for i, row in enumerate(table) for w, x in enumerate(row) if not np.isnan(x)]
    got = {}
    for r in similar_symbols(spark.createDataFrame(rows, "ticker string, week_start date, return_pct double"), k=3, min_weeks=5).collect():
        got.setdefault(r.ticker, []).append((round(r.correlation, 9), r.weeks, r.similar_ticker))
    for i, row in enumerate(table):
        found = []
        for j, other in enumerate(table):
            both = ~np.isnan(row) & ~np.isnan(other)
            if i != j and both.sum() >= 5 and np.ptp(row[both]) and np.ptp(other[both]):
                found.append((round(float(np.corrcoef(row[both], other[both])[0, 1]), 9), int(both.sum()), f"T{j}"))
        assert sorted(got.get(f"T{i}", []), reverse=True) == sorted(found, reverse=True)[:3]
