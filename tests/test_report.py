"""A hand-worked portfolio week and the edge cases of the report semantics."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from folioweek.operators import portfolio as P
from folioweek.operators import reports as RP
from folioweek.plans.report import WeeklyReport
from tests.conftest import POS_COLS, QUOTE_COLS, lot, week_quotes

MON, FRI = dt.date(2024, 1, 8), dt.date(2024, 1, 12)
PID = 7


def hand_worked_frames(spark):
    quotes = (
        week_quotes("AAAA3.SA", 10, 11)
        + week_quotes("BBBB4.SA", 20, 19, dividend=0.38)
        + week_quotes("XTSA4.SA", 25, 25)
        + week_quotes("CCCC11.SA", 100, 102.5)
        + week_quotes("DDDD11.SA", 50, 40, dividend=0.5)
        + week_quotes("^BVSP", 128000, 129280)
        + week_quotes("^DJI", 37500, 36750)
    )
    positions = [
        lot(PID, "Acoes", "AAAA3", 100.0),
        lot(PID, "Acoes", "AAAA3", 50.0),
        lot(PID, "Acoes", "BBBB4", 200.0),
        lot(PID, "Acoes", "XTSA4", 109.0),
        lot(PID, "ETF", "CCCC11", 10.0),
        lot(PID, "FII", "DDDD11", 20.0),
        lot(PID, "Renda Fixa", None, 1000.0),
    ]
    return spark.createDataFrame(positions, POS_COLS), spark.createDataFrame(quotes, QUOTE_COLS)


@pytest.fixture(scope="module")
def report(spark):
    pos, q = hand_worked_frames(spark)
    return WeeklyReport(pos, q, MON, FRI)


def test_total_value_and_closing_weighted_return(report):
    v = P.portfolio_value(report.holdings).first()
    assert v["market_value"] == pytest.approx(10000.0)
    r = report.portfolio_returns.first()
    assert r["return_pct"] == pytest.approx(-1.59375)


def test_dividends_in_return_order(report):
    rows = report.dividends.orderBy("rank").collect()
    assert [(r.ticker, r.rank) for r in rows] == [("BBBB4", 1), ("DDDD11", 2)]
    assert [r.dividend_yield_pct for r in rows] == pytest.approx([2.0, 1.25])


def test_summary_ranks_portfolio_between_indices(report):
    rows = report.summary.orderBy("rank").collect()
    assert [r.label for r in rows] == ["^BVSP", "CARTEIRA", "^DJI"]
    assert [r.return_pct for r in rows] == pytest.approx([1.0, -1.59375, -2.0])


def test_movers_and_holdings_order(report):
    m = report.movers.orderBy("side", "rank").collect()
    assert [r.ticker for r in m if r.side == "top"] == ["AAAA3", "CCCC11", "XTSA4"]
    assert [r.ticker for r in m if r.side == "bottom"] == ["DDDD11", "BBBB4", "XTSA4"]
    h = report.holdings_table.orderBy("rank").collect()
    assert [r.ticker for r in h] == ["AAAA3", "CCCC11", "XTSA4", "BBBB4", "DDDD11"]


def test_rendered_cells_text_and_colour(report):
    cells = {(r.section, r.rank, r.cell): (r.text, r.colour) for r in report.cells().collect()}
    assert cells[("dividends", 1, 3)] == ("R$ 0.38", None)
    assert cells[("dividends", 1, 4)] == ("2.0%", None)
    assert cells[("dividends", 2, 3)] == ("R$ 0.5", None)
    assert cells[("dividends", 2, 4)] == ("1.25%", None)
    assert cells[("summary", 1, 2)] == ("1.0%", "green")
    assert cells[("summary", 2, 2)] == ("-1.59%", "red")
    assert cells[("summary", 3, 2)] == ("-2.0%", "red")
    assert cells[("top", 3, 3)] == ("0.0%", None)
    assert cells[("holdings", 2, 3)] == ("R$ 102.5", None)


def test_body_has_heading_sections_in_order(report):
    body = report.body().first()["body"]
    assert "<h1>2024-01-08 a 2024-01-12</h1>" in body
    titles = ["Dividendos", "Resumo Carteira X Indices", "Maiores altas da semana", "Maiores baixas da semana", "Retornos Carteira"]
    positions = [body.index(t) for t in titles]
    assert positions == sorted(positions)
    assert body.index("AAAA3") < body.index("DDDD11", body.index("Retornos Carteira"))
    assert 'style="color: red;"' in body and "C&#xF3;digo" not in body


def test_null_ticker_changes_nothing(spark):
    pos, q = hand_worked_frames(spark)
    without = WeeklyReport(pos.where(F.col("ticker").isNotNull()), q, MON, FRI)
    with_ = WeeklyReport(pos, q, MON, FRI)
    assert without.portfolio_returns.first()["return_pct"] == with_.portfolio_returns.first()["return_pct"]


# Edge cases ---------------------------------------------------------------------


def build(spark, positions, quotes, **kw):
    return WeeklyReport(spark.createDataFrame(positions, POS_COLS), spark.createDataFrame(quotes, QUOTE_COLS), MON, FRI, **kw)


def test_missing_bar_drops_only_that_ticker_unless_all_or_nothing(spark):
    quotes = week_quotes("AAAA3.SA", 10, 11) + week_quotes("^BVSP", 100, 101) + week_quotes("^DJI", 100, 99)
    positions = [lot(1, "Acoes", "AAAA3", 10.0), lot(1, "Acoes", "ZZZZ3", 10.0)]
    r = build(spark, positions, quotes)
    assert [x.ticker for x in r.holdings.collect()] == ["AAAA3"]
    aon = build(spark, positions, quotes, complete="portfolio")
    assert aon.holdings.count() == 0 and aon.summary.count() == 0


def test_equal_values_collapse_only_by_values(spark):
    quotes = week_quotes("AAAA3.SA", 10, 11) + week_quotes("BBBB3.SA", 10, 11)
    positions = [lot(1, "Acoes", "BBBB3", 1.0), lot(1, "Acoes", "AAAA3", 1.0)]
    r = build(spark, positions, quotes)
    assert sorted(x.ticker for x in RP.holdings_report(r.holdings).collect()) == ["AAAA3", "BBBB3"]
    assert [x.ticker for x in RP.holdings_report(r.holdings, by="values").collect()] == ["AAAA3"]
    assert {x.ticker for x in RP.movers_report(r.holdings, by="values").collect()} == {"AAAA3"}


def test_split_lot_and_shuffle_change_nothing(spark):
    quotes = week_quotes("AAAA3.SA", 10, 11) + week_quotes("BBBB4.SA", 20, 19) + week_quotes("CCCC3.SA", 5, 5.5)
    one_lot = [lot(1, "Acoes", "AAAA3", 100.0), lot(1, "Acoes", "BBBB4", 200.0), lot(1, "Acoes", "CCCC3", 7.0)]
    split = [lot(1, "Acoes", "AAAA3", 40.0), lot(1, "Acoes", "AAAA3", 60.0)] + one_lot[1:]
    random.Random(3).shuffle(split)
    a = build(spark, one_lot, quotes)
    b = build(spark, split, quotes)
    assert a.portfolio_returns.first().return_pct == pytest.approx(b.portfolio_returns.first().return_pct)
    assert RP.holdings_report(a.holdings).count() == RP.holdings_report(b.holdings).count() == 3


def test_two_losers_appear_in_both_lists(spark):
    quotes = week_quotes("AAAA3.SA", 10, 9) + week_quotes("BBBB4.SA", 20, 19)
    r = build(spark, [lot(1, "Acoes", "AAAA3", 1.0), lot(1, "Acoes", "BBBB4", 1.0)], quotes)
    m = r.movers.collect()
    assert sorted((x.side, x.rank, x.ticker) for x in m) == [
        ("bottom", 1, "AAAA3"), ("bottom", 2, "BBBB4"), ("top", 1, "BBBB4"), ("top", 2, "AAAA3"),
    ]


def test_tie_at_rank_three_is_decided_by_ticker(spark):
    quotes = []
    for i, t in enumerate(["EEEE3", "DDDD3", "CCCC3", "BBBB3", "AAAA3"]):
        quotes += week_quotes(f"{t}.SA", 10, 11 if t != "EEEE3" else 12, seq0=10 * i)
    positions = [lot(1, "Acoes", t, 1.0) for t in ["EEEE3", "DDDD3", "CCCC3", "BBBB3", "AAAA3"]]
    random.Random(5).shuffle(positions)
    top = [x.ticker for x in build(spark, positions, quotes).movers.where("side = 'top'").orderBy("rank").collect()]
    assert top == ["EEEE3", "AAAA3", "BBBB3"]


def test_null_quantity_has_no_weight_and_all_zero_gives_null_return(spark):
    quotes = week_quotes("AAAA3.SA", 10, 11) + week_quotes("BBBB4.SA", 20, 19)
    r = build(spark, [lot(1, "Acoes", "AAAA3", None), lot(1, "Acoes", "BBBB4", 10.0)], quotes)
    c = {x.ticker: x for x in P.position_contributions(r.holdings).collect()}
    assert c["AAAA3"].weight is None and c["BBBB4"].weight == pytest.approx(1.0)
    assert r.portfolio_returns.first().return_pct == pytest.approx(-5.0)
    zero = build(spark, [lot(2, "Acoes", "AAAA3", 0.0)], quotes + week_quotes("^BVSP", 100, 101) + week_quotes("^DJI", 100, 99))
    s = zero.summary.orderBy("rank").collect()
    assert s[-1].label == "CARTEIRA" and s[-1].return_pct is None
    cell = [x for x in zero.cells().collect() if x.section == "summary" and x.rank == 3 and x.cell == 2][0]
    assert cell.text == "" and cell.colour is None


def test_escaped_sheet_name_and_empty_dividend_section(spark):
    quotes = week_quotes("AAAA3.SA", 10, 11)
    body = build(spark, [lot(1, "A&B <x>", "AAAA3", 1.0)], quotes).body().first().body
    assert "A&amp;B &lt;x&gt;" in body and "A&B <x>" not in body
    start = body.index("Dividendos")
    assert "<tbody>\n</tbody>" in body[start: body.index("Resumo")]


def test_ticker_on_two_sheets_gives_two_rows(spark):
    quotes = week_quotes("AAAA3.SA", 10, 11)
    r = build(spark, [lot(1, "Acoes", "AAAA3", 1.0), lot(1, "BDR", "AAAA3", 1.0)], quotes)
    assert [(x.rank, x.asset_type) for x in RP.holdings_report(r.holdings).orderBy("rank").collect()] == [
        (1, "Acoes"), (2, "BDR"),
    ]
