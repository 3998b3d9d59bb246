"""Write jobs: outbox partitions replaced exactly, reruns idempotent, bar upserts."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from folioweek import schemas
from folioweek.config import shared_dir
from folioweek.plans import jobs
from folioweek.plans.outbox import read_weeks
from folioweek.streaming.quotes import QuoteStreamMaintainer, QuoteTables
from tests.conftest import POS_COLS, QUOTE_COLS, lot, week_quotes

W1, W2, W3 = dt.date(2024, 1, 8), dt.date(2024, 1, 15), dt.date(2024, 1, 22)


def fresh(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex}"


# Portfolios, quotes and e-mail addresses below are made up for the test.
def write_inputs(spark, base, positions, quotes, recipients):
    spark.createDataFrame(positions, POS_COLS).write.parquet(f"{base}/positions.parquet")
    spark.createDataFrame(quotes, QUOTE_COLS).write.parquet(f"{base}/quotes.parquet")
    spark.createDataFrame(recipients, "portfolio_id bigint, recipient string").write.parquet(f"{base}/recipients.parquet")
    return f"{base}/positions.parquet", f"{base}/quotes.parquet", f"{base}/recipients.parquet"


def three_weeks():
    q = []
    for i, w in enumerate([W1, W2, W3]):
        q += week_quotes("AAAA3.SA", 10, 11 + i, monday=str(w), seq0=100 * i)
        q += week_quotes("^BVSP", 100, 101, monday=str(w), seq0=100 * i + 10)
        q += week_quotes("^DJI", 100, 99, monday=str(w), seq0=100 * i + 20)
    return q


def outbox_rows(spark, path, weeks):
    return sorted((r.portfolio_id, r.week_start, r.recipient) for r in read_weeks(spark, path, schemas.OUTBOX, weeks).collect())


def test_backfill_then_weekly_run_replaces_only_its_week(spark):
    base = fresh(spark, "outbox")
    paths = write_inputs(
        spark, base,
        [lot(1, "Acoes", "AAAA3", 10.0), lot(2, "Acoes", "AAAA3", 5.0)],
        three_weeks(),
        [(1, " Ana@Example.com "), (1, "ana@example.com"), (2, "bo@example.com"), (2, None)],
    )
    out = f"{base}/outbox"
    jobs.weekly_report_backfill(spark, *paths, out, W1, W3 + dt.timedelta(days=4))
    rows = outbox_rows(spark, out, [W1, W2, W3])
    assert len(rows) == 6 and {r[2] for r in rows} == {"ana@example.com", "bo@example.com"}
    before = spark.read.parquet(out).where(F.col("week_start") != W2).orderBy("portfolio_id", "week_start").collect()

    # Portfolio 2 sells out: rerun only the week of W2 from a Saturday run date.
    paths2 = write_inputs(spark, f"{base}/v2", [lot(1, "Acoes", "AAAA3", 10.0)], three_weeks(), [(1, "ana@example.com")])
    jobs.weekly_report_run(spark, *paths2, out, W2 + dt.timedelta(days=5))
    assert outbox_rows(spark, out, [W2]) == [(1, W2, "ana@example.com")]
    after = spark.read.parquet(out).where(F.col("week_start") != W2).orderBy("portfolio_id", "week_start").collect()
    assert after == before

    # Idempotent rerun.
    jobs.weekly_report_run(spark, *paths2, out, W2 + dt.timedelta(days=5))
    assert outbox_rows(spark, out, [W2]) == [(1, W2, "ana@example.com")]


def test_week_without_messages_is_emptied(spark):
    base = fresh(spark, "outbox-empty")
    paths = write_inputs(spark, base, [lot(1, "Acoes", "AAAA3", 10.0)], three_weeks(), [(1, "a@example.com")])
    out = f"{base}/outbox"
    jobs.weekly_report_backfill(spark, *paths, out, W1, W3 + dt.timedelta(days=4))
    paths2 = write_inputs(spark, f"{base}/v2", [lot(1, "Acoes", "ZZZZ3", 10.0)], three_weeks(), [(1, "a@example.com")])
    jobs.weekly_report_backfill(spark, *paths2, out, W2, W2 + dt.timedelta(days=4))
    assert outbox_rows(spark, out, [W1, W2, W3]) == [(1, W1, "a@example.com"), (1, W3, "a@example.com")]


@pytest.mark.parametrize("start,end", [("2024-01-09", "2024-01-12"), ("2024-01-08", "2024-01-13")])
def test_backfill_rejects_ranges_not_monday_to_friday(spark, start, end):
    out = fresh(spark, "rejected")
    with pytest.raises(ValueError):
        jobs.weekly_report_backfill(spark, "unused", "unused", "unused", out, start, end)
    assert not os.path.exists(out)


def test_inputs_are_checked_before_writing(spark):
    base = fresh(spark, "checked")
    paths = write_inputs(spark, base, [lot(None, "Acoes", "AAAA3", 10.0)], three_weeks(), [(1, "a@example.com")])
    with pytest.raises(ValueError):
        jobs.weekly_report_run(spark, *paths, f"{base}/outbox", "2024-01-13")
    assert not os.path.exists(f"{base}/outbox")


def staged_files(spark):
    """Data files that jobs have staged and not removed."""
    return {os.path.join(d, f) for d, _, files in os.walk(f"{shared_dir(spark)}/folioweek") for f in files}


def test_jobs_leave_no_staged_tables(spark):
    before = staged_files(spark)
    base = fresh(spark, "tidy")
    paths = write_inputs(spark, base, [lot(1, "Acoes", "AAAA3", 10.0)], three_weeks(), [(1, "a@example.com")])
    jobs.weekly_report_run(spark, *paths, f"{base}/outbox", W2 + dt.timedelta(days=5))
    quotes = spark.read.parquet(paths[1])
    jobs.merge_late_quotes(spark, quotes, f"{base}/bars", "2024-01-16 00:00:00", W1, W3 + dt.timedelta(days=4))
    assert staged_files(spark) == before
    assert len(outbox_rows(spark, f"{base}/outbox", [W2])) == 1 and spark.read.parquet(f"{base}/bars").count() == 9


def test_quote_stream_leaves_no_staged_tables(spark):
    before = staged_files(spark)
    base = fresh(spark, "tidy-stream")
    maintain = QuoteStreamMaintainer(
        QuoteTables(clean=f"{base}/clean", quarantine=f"{base}/quarantine", bars=f"{base}/bars", returns=f"{base}/returns", start=W1, end=W3 + dt.timedelta(days=4)),
        spark.createDataFrame([lot(1, "Acoes", "AAAA3", 10.0)], POS_COLS),
    )
    rows = three_weeks()
    for k, part in enumerate((rows[:9], rows[6:])):
        maintain(spark.createDataFrame(part, QUOTE_COLS), k)
    assert staged_files(spark) == before
    assert spark.read.parquet(f"{base}/clean").count() == len(rows) and spark.read.parquet(f"{base}/returns").count() == 3
