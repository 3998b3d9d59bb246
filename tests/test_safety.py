"""Jobs must fail, or read everything, where a mistake would lose rows without an error."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from folioweek.functions.columns import trimmed
from folioweek.operators.checks import symbol_coverage
from folioweek.plans import jobs
from folioweek.sources.tables import table_exists
from folioweek.sources.xlsx import _cell_value
from folioweek.streaming.workbooks import start_workbook_stream, workbook_stream
from tests.conftest import POS_COLS, QUOTE_COLS, lot, week_quotes


def test_damaged_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    assert not table_exists(spark, str(tmp_path / "none"))
    spark.range(1).write.parquet(str(tmp_path / "table"))
    assert table_exists(spark, str(tmp_path / "table"))
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_bytes(b"not a table")  # made-up damage
    with pytest.raises(Exception):
        table_exists(spark, str(tmp_path / "damaged"))


def test_workbook_that_lands_late_is_read(spark, tmp_path):
    landing, now = tmp_path / "landing", time.time()
    landing.mkdir()

    def run():
        query = (
            workbook_stream(spark, str(landing)).select("path").writeStream.format("parquet")
            .option("checkpointLocation", str(tmp_path / "checkpoint")).option("path", str(tmp_path / "seen")).start()
        )
        query.processAllAvailable()
        query.stop()
        return spark.read.parquet(str(tmp_path / "seen")).count()

    (landing / "1.xlsx").write_bytes(b"x")
    assert run() == 1
    (landing / "2.xlsx").write_bytes(b"x")
    os.utime(landing / "2.xlsx", (now - 10 * 86400,) * 2)
    assert run() == 2


def test_many_small_workbooks_are_taken_at_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for k in range(60):
        (landing / f"{k}.xlsx").write_bytes(b"x")  # made up: unreadable, and so set aside
    places = [str(tmp_path / n) for n in ("positions", "quarantine", "checkpoint")]
    query = start_workbook_stream(workbook_stream(spark, str(landing)), *places)
    query.processAllAvailable()
    batches = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    query.stop()
    assert len(batches) == 1 and spark.read.parquet(places[1]).count() == 60


def test_run_on_another_day_than_saturday_is_refused():
    assert jobs.saturday_window("2025-03-08") == (dt.date(2025, 3, 3), dt.date(2025, 3, 7))
    with pytest.raises(ValueError):
        jobs.saturday_window("2025-03-12")


def test_boolean_cell_is_no_quantity():
    from xml.etree import ElementTree as ET

    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    cell = ET.fromstring(f'<c xmlns="{ns}" t="b"><v>1</v></c>')
    assert _cell_value(cell, []) == ("1", None)


def test_any_white_space_is_trimmed(spark):
    row = spark.createDataFrame([("\t a b  \n",)], "t string").select(trimmed("t")).first()
    assert row[0] == "a b"


def test_coverage_names_gaps_and_lots(spark):
    quotes = week_quotes("AAAA3.SA", 10, 11) + week_quotes("BBBB3.SA", 0, 5)
    lots = [lot(1, "Ações", t, 5.0) for t in ("AAAA3", "BBBB3", "BBBB3", "CCCC3", None)]
    got = symbol_coverage(
        spark.createDataFrame(lots, POS_COLS), spark.createDataFrame(quotes, QUOTE_COLS), "2024-01-08", "2024-01-12"
    )
    assert {r.symbol: (r.status, r.problems, r.lots) for r in got.collect()} == {
        "AAAA3.SA": ("complete", [], 1),
        "BBBB3.SA": ("incomplete_bar", ["zero_open"], 2),
        "CCCC3.SA": ("no_quotes", [], 1),
    }


def test_stream_goes_on_after_a_batch_without_trade_times(spark, tmp_path):
    from folioweek.streaming import quotes as SQ

    landing, tables = tmp_path / "landing", SQ.QuoteTables(str(tmp_path / "clean"), str(tmp_path / "quarantine"), str(tmp_path / "bars"))
    quotes = spark.createDataFrame(week_quotes("AAAA3.SA", 10, 11, monday="2025-03-03"), QUOTE_COLS)

    def run():
        query = SQ.start_quote_stream(SQ.quote_stream(spark, str(landing)), tables, str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()
        return SQ.read_clean_quotes(spark, tables.clean).count()

    quotes.withColumn("ts", F.lit(None).cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(str(landing))
    assert run() == 0
    quotes.coalesce(1).write.mode("append").parquet(str(landing))
    assert run() == 2


def test_backlog_of_quotes_is_taken_at_once_and_merged_with_stored_copies(spark, tmp_path):
    from folioweek.streaming import quotes as SQ

    landing, tables = str(tmp_path / "landing"), SQ.QuoteTables(str(tmp_path / "clean"), str(tmp_path / "quarantine"), str(tmp_path / "bars"))
    days = [week_quotes("AAAA3.SA", 10 + k, 11 + k, monday="2025-03-03", seq0=10 * k) for k in range(4)]
    gap = [(*days[0][0][:3], None, *days[0][0][4:])]  # the first copy of a quote lacks its open

    def run(*files):
        for rows in files:
            spark.createDataFrame(rows, QUOTE_COLS).coalesce(1).write.mode("append").parquet(landing)
        query = SQ.start_quote_stream(SQ.quote_stream(spark, landing), tables, str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        batches = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
        query.stop()
        return len(batches)

    assert run(gap, days[1]) == 1 and spark.read.parquet(tables.bars).first().open is None
    assert run(*days) == 1
    clean = SQ.read_clean_quotes(spark, tables.clean)
    assert sorted(map(tuple, clean.collect())) == sorted(r for day in days for r in day)
    assert [(r.open, r.close) for r in spark.read.parquet(tables.bars).collect()] == [(10.0, 14.0)]
