"""Batch jobs that write tables: outbox runs, bar builds and upserts, ingest.

Jobs take their input and output paths as arguments. Before writing they
read inputs with fixed schemas and check them. Intermediate results that
several outputs share are written once as Parquet tables below the shared
``spark.checkpoint.dir`` and read back, which cuts their lineage: a lost
executor costs a recomputation of its own tasks only and no step runs twice.
Tables are partitioned by ``week_start`` (or trade date), and a run
replaces only the partitions it computes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioweek import schemas
from folioweek.config import (
    DEFAULT_BENCHMARKS,
    DEFAULT_SENDER,
    as_date,
    as_datetime,
    materialize,
    removes_staged_tables,
    week_monday,
)
from folioweek.functions import report_window, week_start_of
from folioweek.operators import bars as B
from folioweek.operators.outliers import price_outliers
from folioweek.plans.outbox import addressed, build_outbox, write_outbox, write_weeks
from folioweek.plans.report import WeeklyReport
from folioweek.sources import quotes as Q
from folioweek.sources import tables as T
from folioweek.sources import workbooks as W


def mondays(start, end) -> list:
    """Mondays of every week from the week of ``start`` to the week of ``end``."""
    d, last = week_monday(as_date(start)), week_monday(as_date(end))
    out = []
    while d <= last:
        out.append(d)
        d += _dt.timedelta(days=7)
    return out


def check_inputs(**tables: DataFrame) -> None:
    """Fail before writing when a promised column of an input holds NULLs."""
    for name, df in tables.items():
        T.check_not_null(df, name, schemas.REQUIRED_NON_NULL.get(name, ()))


@removes_staged_tables
def write_report(
    spark: SparkSession,
    report: WeeklyReport,
    recipients: DataFrame,
    outbox_path: str,
    weeks,
    sender: str = DEFAULT_SENDER,
    style: str = "",
) -> list:
    """Render ``report`` and replace the outbox partitions of ``weeks``; return ``weeks``.

    The addressed contents are written once: the weeks that end up with messages are
    read from them (one small row per week), to know which partitions must be
    emptied, and then the messages are rendered.
    """
    if report.complete == "portfolio":
        report = report.with_written_bars()
    contents = materialize(addressed(report.contents, recipients), "report-contents")
    with_rows = [row[0] for row in contents.select("week_start").distinct().collect()]
    outbox = build_outbox(contents, report.start, report.end, sender, style)
    write_outbox(spark, outbox, outbox_path, weeks, with_rows)
    return list(weeks)


def _read_report_inputs(spark, positions_path, quotes_path, recipients_path, start, end):
    positions = T.read_positions(spark, positions_path)
    quotes = T.read_quotes(spark, quotes_path)
    recipients = T.read_recipients(spark, recipients_path)
    check_inputs(
        positions=positions,
        recipients=recipients,
        quotes=quotes.where(Q.in_date_range(start, end)),
    )
    return positions, quotes, recipients


def weekly_report_run(
    spark: SparkSession,
    positions_path: str,
    quotes_path: str,
    recipients_path: str,
    outbox_path: str,
    run_date,
    sender: str = DEFAULT_SENDER,
    complete: str = "symbol",
    style: str = "",
    benchmarks=DEFAULT_BENCHMARKS,
) -> list:
    """Weekly job: report the week ending the day before ``run_date`` and write the outbox.

    A Saturday run covers Monday to Friday. Returns the weeks replaced.
    """
    start, end = saturday_window(run_date)
    positions, quotes, recipients = _read_report_inputs(
        spark, positions_path, quotes_path, recipients_path, start, end
    )
    report = WeeklyReport(positions, quotes, start, end, tuple(benchmarks), complete)
    return write_report(spark, report, recipients, outbox_path, mondays(start, end), sender, style)


def saturday_window(run_date) -> tuple:
    """Monday and Friday of the week that a run on ``run_date`` reports; only a Saturday has one.

    Any other day would replace a whole week's reports with those of a part of it.
    """
    if as_date(run_date).weekday() != 5:
        raise ValueError(f"run date {run_date} is not a Saturday")
    return report_window(run_date)


def validate_backfill_range(start, end) -> tuple:
    s, e = as_date(start), as_date(end)
    if s.weekday() != 0:
        raise ValueError(f"start {s} is not a Monday")
    if e.weekday() != 4:
        raise ValueError(f"end {e} is not a Friday")
    if e < s:
        raise ValueError("end is before start")
    return s, e


def weekly_report_backfill(
    spark: SparkSession,
    positions_path: str,
    quotes_path: str,
    recipients_path: str,
    outbox_path: str,
    start,
    end,
    sender: str = DEFAULT_SENDER,
    complete: str = "symbol",
    style: str = "",
) -> list:
    """Write the messages of every week from Monday ``start`` to Friday ``end`` in one run.

    The range is validated before anything is read or written. Each week of
    the range is replaced whole, emptied when it no longer has messages; a
    rerun or a restart after a stop gives the same table.
    """
    s, e = validate_backfill_range(start, end)
    positions, quotes, recipients = _read_report_inputs(
        spark, positions_path, quotes_path, recipients_path, s, e
    )
    report = WeeklyReport(positions, quotes, s, e, DEFAULT_BENCHMARKS, complete)
    return write_report(spark, report, recipients, outbox_path, mondays(s, e), sender, style)


def touched_weeks(quotes: DataFrame, start, end) -> list:
    """Mondays of the weeks within the range holding any of ``quotes`` (one row per week)."""
    return [
        r[0]
        for r in quotes.where(Q.in_date_range(start, end))
        .select(week_start_of("ts").alias("w"))
        .distinct()
        .collect()
    ]


def weeks_filter(weeks, ts: str = "ts"):
    """``ts`` falls in one of the given weeks (Monday to Sunday)."""
    cond = F.lit(False)
    for w in sorted(weeks):
        cond = cond | Q.in_date_range(w, w + _dt.timedelta(days=6), ts)
    return cond


def outbox_rerun(
    spark: SparkSession,
    positions: DataFrame,
    quotes: DataFrame,
    recipients: DataFrame,
    outbox_path: str,
    received_after,
    start,
    end,
    sender: str = DEFAULT_SENDER,
) -> list:
    """Rerun, with all quotes, every week that holds a quote received after ``received_after``.

    Only those weeks' partitions are replaced; others keep their rows.
    Returns the weeks rerun.
    """
    cutoff = F.lit(as_datetime(received_after).isoformat(sep=" ")).cast("timestamp_ntz")
    late = quotes.where(F.col("received_at") > cutoff)
    weeks = touched_weeks(late, start, end)
    if not weeks:
        return []
    report = WeeklyReport(positions, quotes.where(weeks_filter(weeks)), start, end)
    return write_report(spark, report, recipients, outbox_path, weeks, sender)


# Bars ---------------------------------------------------------------------------


@removes_staged_tables
def build_weekly_bars(spark: SparkSession, quotes: DataFrame, bars_path: str, start, end) -> list:
    """Compute the bars of ``[start, end]`` and replace those weeks in the bars table."""
    bars = B.weekly_bars(quotes, start, end)
    weeks = mondays(start, end)
    bars = materialize(bars, "bars")
    present = [r[0] for r in bars.select("week_start").distinct().collect()]
    write_weeks(spark, bars, bars_path, weeks, present)
    return weeks


@removes_staged_tables
def merge_quotes_into_bars(
    spark: SparkSession, new_quotes: DataFrame, all_quotes: DataFrame, bars_path: str, start, end
) -> list:
    """Upsert the symbol-weeks touched by ``new_quotes`` into the bars table.

    Every touched (symbol, week) is recomputed from all of its quotes;
    untouched rows of the touched weeks are carried over unchanged, new
    symbol-weeks are inserted and no row is removed. Only the touched weeks'
    partitions are rewritten. Returns those weeks.
    """
    keys = (
        B.weekday_quotes(new_quotes, start, end).select("symbol", "week_start").distinct()
    )
    keys = materialize(keys, "bar-keys")
    weeks = [r[0] for r in keys.select("week_start").distinct().collect()]
    if not weeks:
        return []
    touched_quotes = B.weekday_quotes(all_quotes.where(weeks_filter(weeks)), start, end).join(
        keys, ["symbol", "week_start"], "left_semi"
    ).drop("week_start")
    fresh = B.weekly_bars(touched_quotes, start, end)
    existing = spark.read.schema(schemas.WEEKLY_BARS).parquet(bars_path) if T.table_exists(spark, bars_path) else None
    cols = [f.name for f in schemas.WEEKLY_BARS.fields]
    merged = fresh.select(*cols)
    if existing is not None:
        kept = existing.where(F.col("week_start").isin(weeks)).join(keys, ["symbol", "week_start"], "left_anti")
        merged = kept.select(*cols).unionByName(merged)
    merged = materialize(merged, "bars-merged")
    write_weeks(spark, merged, bars_path, weeks, weeks)
    return weeks


def merge_late_quotes(
    spark: SparkSession, quotes: DataFrame, bars_path: str, received_after, start, end
) -> list:
    """Build bars from quotes received by ``received_after``, then upsert the later ones."""
    cutoff = F.lit(as_datetime(received_after).isoformat(sep=" ")).cast("timestamp_ntz")
    build_weekly_bars(spark, quotes.where(F.col("received_at") <= cutoff), bars_path, start, end)
    return merge_quotes_into_bars(
        spark, quotes.where(F.col("received_at") > cutoff), quotes, bars_path, start, end
    )


# Ingest -------------------------------------------------------------------------


def ingest_quotes(spark: SparkSession, quotes_path: str, clean_path: str, quarantine_path: str) -> None:
    """Clean raw quote messages into one row per quote, partitioned by trade date.

    Rows without a trade time are written, as stored, to the quarantine
    table. Both tables are replaced by a rerun.
    """
    raw = T.read_quotes(spark, quotes_path)
    Q.quote_quarantine(raw).write.mode("overwrite").parquet(quarantine_path)
    # Rebalance by trade date: adaptive execution groups each date's rows into
    # partitions of the advisory size and splits a heavy date, so the table gets
    # a few right-sized files per date instead of one file per date per task.
    (
        Q.clean_quotes(raw)
        .withColumn("trade_date", F.to_date("ts"))
        .hint("rebalance", "trade_date")
        .write.mode("overwrite")
        .partitionBy("trade_date")
        .parquet(clean_path)
    )


@removes_staged_tables
def set_aside_outliers(
    spark: SparkSession, quotes: DataFrame, quotes_path: str, outliers_path: str, hours: int = 96, limit_pct: float = 15.0, min_quotes: int = 5
) -> None:
    """Write the quotes far from their symbol's recent median to one table and all other cleaned quotes to another.

    Both tables are replaced by a rerun.
    """
    clean = materialize(Q.clean_quotes(quotes), "clean-quotes")
    price_outliers(clean, hours, limit_pct, min_quotes).write.mode("overwrite").parquet(outliers_path)
    outliers = spark.read.parquet(outliers_path).select(*Q.QUOTE_KEY)
    clean.join(outliers, list(Q.QUOTE_KEY), "left_anti").write.mode("overwrite").parquet(quotes_path)


@removes_staged_tables
def ingest_workbooks(spark: SparkSession, listing: DataFrame, positions_path: str, quarantine_path: str) -> None:
    """Decode all workbooks of a binary-file listing into a positions table.

    Each file is decoded once: the decoded table is written once, then the
    lots and the unreadable files are written from it. A rerun replaces both.
    """
    decoded = materialize(W.decode_workbooks(listing), "decoded-workbooks")
    W.workbook_quarantine(decoded).write.mode("overwrite").parquet(quarantine_path)
    W.workbook_positions(decoded).write.mode("overwrite").parquet(positions_path)


@removes_staged_tables
def merge_workbook_positions(
    spark: SparkSession, positions: DataFrame, listing: DataFrame, out_path: str, quarantine_path: str
) -> None:
    """Replace all lots of each portfolio with a readable new statement; keep the others.

    ``out_path`` may be the positions table itself: the merged rows are
    written to a staging table before the table is replaced.
    """
    decoded = materialize(W.decode_workbooks(listing), "decoded-workbooks")
    W.workbook_quarantine(decoded).write.mode("overwrite").parquet(quarantine_path)
    lots = W.workbook_positions(decoded).select("portfolio_id", "asset_type", "ticker", "quantity")
    cols = ["portfolio_id", "asset_type", "ticker", "quantity"]
    kept = positions.select(*cols).join(lots.select("portfolio_id").distinct(), "portfolio_id", "left_anti")
    merged = materialize(kept.select(*cols).unionByName(lots), "merged-positions")
    merged.write.mode("overwrite").parquet(out_path)


@removes_staged_tables
def workbook_report_run(
    spark: SparkSession,
    listing: DataFrame,
    quotes_path: str,
    recipients_path: str,
    outbox_path: str,
    quarantine_path: str,
    run_date,
    sender: str = DEFAULT_SENDER,
) -> list:
    """Weekly report job fed by uploaded workbooks instead of the positions table.

    Unreadable files are set aside and do not stop the run.
    """
    start, end = saturday_window(run_date)
    quotes = T.read_quotes(spark, quotes_path)
    recipients = T.read_recipients(spark, recipients_path)
    check_inputs(recipients=recipients, quotes=quotes.where(Q.in_date_range(start, end)))
    decoded = materialize(W.decode_workbooks(listing), "decoded-workbooks")
    W.workbook_quarantine(decoded).write.mode("overwrite").parquet(quarantine_path)
    lots = W.workbook_positions(decoded)
    report = WeeklyReport(lots, quotes, start, end)
    return write_report(spark, report, recipients, outbox_path, mondays(start, end), sender)

