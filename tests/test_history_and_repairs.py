"""Performance history, ticker repair and report corrections, on small hand-worked tables."""

import datetime as dt

import pytest

from folioweek.operators.performance import portfolio_performance
from folioweek.operators.repair import repair_positions
from folioweek.plans.corrections import report_corrections
from tests.conftest import POS_COLS, QUOTE_COLS, lot, trade, week_quotes

W1, W2, W3, W4 = (dt.date(2024, 1, 8) + dt.timedelta(days=7 * k) for k in range(4))


def test_returns_compound_over_counted_weeks(spark):
    returns = [(1, W1, None), (1, W2, 10.0), (1, W3, None), (1, W4, -50.0), (2, W1, -100.0), (2, W2, 5.0)]
    indices = [("^BVSP", W1, 7.0), ("^BVSP", W2, 1.0), ("^BVSP", W3, 9.0), ("^BVSP", W4, 2.0), ("^DJI", W1, 3.0), ("^DJI", W2, 4.0)]
    got = portfolio_performance(
        spark.createDataFrame(returns, "portfolio_id long, week_start date, return_pct double"),
        spark.createDataFrame(indices, "label string, week_start date, return_pct double"),
    )
    rows = {(r.portfolio_id, r.week_start): (r.cumulative_pct, r.bvsp_pct, r.dji_pct) for r in got.collect()}
    assert rows[1, W1] == (None, None, None)
    assert rows[1, W2] == pytest.approx((10.0, 1.0, 4.0))
    assert rows[1, W3] == pytest.approx((10.0, 1.0, 4.0))  # not counted: nothing moves, and no index can be missing
    assert rows[1, W4][:2] == pytest.approx((-45.0, 3.02)) and rows[1, W4][2] is None
    assert rows[2, W1] == pytest.approx((-100.0, 7.0, 3.0))
    assert rows[2, W2] == pytest.approx((-100.0, 8.07, 7.12))


def test_tickers_are_repaired_in_the_order_of_the_forms(spark):
    quotes = [q for s in ("AAAA3.SA", "bbbb4.SA", "BBBB4.SA", "GOLF.SA") for q in week_quotes(s, 10, 11)]
    tickers = ["AAAA3", " aaaa3.sa\t", "AAAA3F", "bbbb4", "Bbbb4", "GOLF", "GOLFF", "ZZZZ3 ", None, "", "AAAA3"]
    positions = spark.createDataFrame([lot(k, "Acoes", t, 1.0) for k, t in enumerate(tickers)], POS_COLS)
    quotes = spark.createDataFrame(quotes, QUOTE_COLS)
    repaired = repair_positions(positions, quotes)
    assert repaired.columns == [*positions.columns, "stored_ticker", "status"]
    rows = [(r.stored_ticker, r.ticker, r.status) for r in repaired.orderBy("portfolio_id").collect()]
    assert [r[0] for r in rows] == tickers
    assert [r[1:] for r in rows] == [
        ("AAAA3", "quoted"), ("AAAA3", "repaired"), ("AAAA3", "repaired"), ("bbbb4", "quoted"), ("BBBB4", "repaired"),
        ("GOLF", "quoted"), ("GOLF", "repaired"), ("ZZZZ3 ", "unquoted"), (None, "no_ticker"), ("", "unquoted"), ("AAAA3", "quoted"),
    ]
    again = repair_positions(repaired.select(*positions.columns), quotes)
    assert again.where("not ticker <=> stored_ticker").isEmpty()


# Portfolios, quotes and e-mail addresses below are made up for the test.
def test_corrections_name_new_withdrawn_and_changed_reports(spark):
    late = dt.datetime(2024, 3, 1)
    quotes = [q for k, w in enumerate((W1, W2)) for s in ("AAAA3.SA", "CCCC3.SA", "^BVSP", "^DJI") for q in week_quotes(s, 10, 11, monday=str(w), seq0=100 * k)]
    quotes += [
        trade("AAAA3.SA", f"{W1 + dt.timedelta(days=4)} 17:00:00", 900, 12, 12, received=late),  # another close
        trade("BBBB3.SA", f"{W1} 10:00:00", 901, 5, 6, received=late),  # a first bar
        trade("CCCC3.SA", f"{W1 + dt.timedelta(days=4)} 17:00:00", 902, 0, 0, received=late),  # no longer priced
        (*quotes[8][:-1], late),  # a copy of a quote already counted
    ]
    positions = [lot(1, "Acoes", "AAAA3", 1.0), lot(2, "Acoes", "BBBB3", 1.0), lot(3, "Acoes", "CCCC3", 1.0), lot(4, "Acoes", "AAAA3", 1.0)]
    recipients = [(1, "a@example.com"), (1, "b@example.com"), (2, "c@example.com"), (3, " D@example.com")]
    frames = (
        spark.createDataFrame(positions, POS_COLS), spark.createDataFrame(quotes, QUOTE_COLS),
        spark.createDataFrame(recipients, "portfolio_id bigint, recipient string"),
    )
    got = report_corrections(*frames, "2024-02-01", W1, W2 + dt.timedelta(days=4))
    assert sorted(map(tuple, got.collect())) == [
        (1, W1, "a@example.com", "changed"), (1, W1, "b@example.com", "changed"),
        (2, W1, "c@example.com", "new"), (3, W1, "d@example.com", "withdrawn"),
    ]
    assert report_corrections(*frames, "2024-04-01", W1, W2 + dt.timedelta(days=4)).isEmpty()
