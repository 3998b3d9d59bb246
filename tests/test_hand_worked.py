"""Jobs and layouts on inputs small enough to work out by hand. All names, prices and addresses are made up."""

import datetime as dt

from folioweek import schemas
from folioweek.plans import jobs
from folioweek.plans.outbox import read_weeks
from folioweek.plans.report import WeeklyReport
from folioweek.sources.quotes import quote_revisions
from tests.conftest import POS_COLS, QUOTE_COLS, lot, trade, week_quotes
from tests.test_jobs import W1, W2, fresh, write_inputs
from tests.test_workbooks import listing, make_xlsx

ADDRESSES = "portfolio_id bigint, recipient string"


def statement(ticker, quantity):
    return make_xlsx([("ETF", [(1, {0: "Código de Negociação", 1: "Quantidade"}), (2, {0: ticker, 1: quantity})])])


def bars(spark, *rows):
    return spark.createDataFrame(rows, schemas.WEEKLY_BARS)


def test_revisions_count_each_number_once(spark):
    rows = [
        trade("AAAA3.SA", "2024-01-08 10:00:00", seq, 1, close) for seq, close in ((3, 13), (1, 11), (3, 13), (2, float("nan")))
    ] + [trade("BBBB3.SA", "2024-01-08 10:00:00", 4, 1, 2)] * 2
    found = quote_revisions(spark.createDataFrame(rows, QUOTE_COLS)).collect()
    assert [tuple(r)[2:] for r in found] == [(3, 1, 3, 11.0, 13.0)]


def test_quote_ingest_keeps_one_row_per_quote_and_sets_undated_ones_aside(spark):
    base = fresh(spark, "quotes")
    first = trade("AAAA3.SA", "2024-01-08 10:00:00", 1, 10, 10)
    resent = first[:-1] + (first[-1] + dt.timedelta(hours=2),)
    undated = ("AAAA3.SA", None, 2) + first[3:]
    spark.createDataFrame([resent, first, first, undated], QUOTE_COLS).write.parquet(f"{base}/raw")
    jobs.ingest_quotes(spark, f"{base}/raw", f"{base}/clean", f"{base}/aside")
    clean = spark.read.parquet(f"{base}/clean").collect()
    assert [(r.seq, r.received_at, r.trade_date) for r in clean] == [(1, first[-1], W1)]
    assert [r.seq for r in spark.read.parquet(f"{base}/aside").collect()] == [2]


def test_statements_replace_only_the_lots_of_readable_portfolios(spark):
    base = fresh(spark, "positions")
    held = spark.createDataFrame([lot(1, "ETF", "AAAA3", 1.0), lot(2, "ETF", "BBBB3", 2.0), lot(3, "BDR", "CCCC3", 3.0)], POS_COLS)
    files = listing(spark, [("/up/2024-01-12/1.xlsx", statement("DDDD3", 7)), ("/up/2024-01-12/2.xlsx", b"damaged")])
    jobs.merge_workbook_positions(spark, held, files, f"{base}/merged", f"{base}/aside")
    merged = sorted((r.portfolio_id, r.ticker, r.quantity) for r in spark.read.parquet(f"{base}/merged").collect())
    assert merged == [(1, "DDDD3", 7.0), (2, "BBBB3", 2.0), (3, "CCCC3", 3.0)]
    assert spark.read.parquet(f"{base}/aside").count() == 1
    jobs.ingest_workbooks(spark, files, f"{base}/ingested", f"{base}/aside")
    assert [(r.portfolio_id, r.ticker, r.quantity) for r in spark.read.parquet(f"{base}/ingested").collect()] == [(1, "DDDD3", 7.0)]


def test_report_run_from_statements(spark):
    base = fresh(spark, "statements")
    quotes = week_quotes("AAAA3.SA", 10, 11, monday=str(W1)) + week_quotes("^BVSP", 100, 101, monday=str(W1), seq0=10)
    _, quotes_path, recipients_path = write_inputs(spark, base, [lot(9, "ETF", "AAAA3", 1.0)], quotes, [(1, "ana@example.com")])
    files = listing(spark, [("/up/2024-01-12/1.xlsx", statement("AAAA3", 7)), ("/up/2024-01-12/2.xlsx", b"damaged")])
    weeks = jobs.workbook_report_run(spark, files, quotes_path, recipients_path, f"{base}/outbox", f"{base}/aside", "2024-01-13")
    (message,) = read_weeks(spark, f"{base}/outbox", schemas.OUTBOX, weeks).collect()
    assert (message.portfolio_id, message.week_start, message.recipient) == (1, W1, "ana@example.com")
    assert "AAAA3" in message.body and "10.0%" in message.body and "1.0%" in message.body


def test_rerun_rewrites_only_the_week_of_a_late_quote(spark):
    base = fresh(spark, "rerun")
    positions = spark.createDataFrame([lot(1, "ETF", "AAAA3", 1.0)], POS_COLS)
    recipients = spark.createDataFrame([(1, "ana@example.com")], ADDRESSES)
    early = week_quotes("AAAA3.SA", 10, 11, monday=str(W1)) + week_quotes("AAAA3.SA", 10, 12, monday=str(W2), seq0=10)
    late = trade("AAAA3.SA", "2024-01-19 17:00:00", 99, 15, 15, received=dt.datetime(2024, 2, 1))
    end = W2 + dt.timedelta(4)
    jobs.write_report(spark, WeeklyReport(positions, spark.createDataFrame(early, QUOTE_COLS), W1, end), recipients, base, [W1, W2])
    before = {r.week_start: r.body for r in read_weeks(spark, base, schemas.OUTBOX, [W1, W2]).collect()}
    quotes = spark.createDataFrame([*early, late], QUOTE_COLS)
    assert jobs.outbox_rerun(spark, positions, quotes, recipients, base, dt.datetime(2024, 1, 25), W1, end) == [W2]
    after = {r.week_start: r.body for r in read_weeks(spark, base, schemas.OUTBOX, [W1, W2]).collect()}
    assert after[W1] == before[W1]
    assert "20.0%" in before[W2] and "50.0%" in after[W2] and "20.0%" not in after[W2]


def test_all_or_nothing_comparison_needs_every_index(spark):
    quotes = []
    for i, week in enumerate((W1, W2)):
        quotes += week_quotes("AAAA3.SA", 10, 11, monday=str(week), seq0=100 * i)
        quotes += week_quotes("^BVSP", 100, 120, monday=str(week), seq0=100 * i + 10)
    quotes += week_quotes("^DJI", 100, 90, monday=str(W1), seq0=500)
    positions = spark.createDataFrame([lot(1, "ETF", "AAAA3", 1.0)], POS_COLS)
    report = WeeklyReport(positions, spark.createDataFrame(quotes, QUOTE_COLS), W1, W2 + dt.timedelta(4), complete="portfolio")
    rows = sorted((r.week_start, r["rank"], round(r.return_pct, 6)) for r in report.summary.collect())
    assert rows == [(W1, 1, 20.0), (W1, 2, 10.0), (W1, 3, -10.0)]
    shown = {(r.week_start, r.section): r.html for r in report.sections_html().collect()}
    assert len(shown) == 10 and "%" in shown[W1, "summary"] and "%" not in shown[W2, "summary"]
