"""Which report messages late quotes have made wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioweek.config import as_datetime
from folioweek.plans.jobs import touched_weeks, weeks_filter
from folioweek.plans.report import WeeklyReport
from folioweek.sources.recipients import recipient_addresses

K = ("portfolio_id", "week_start")


def changed_reports(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Portfolio-weeks whose displayed rows differ, with ``change``: 'new', 'withdrawn' or 'changed'.

    Both inputs hold section rows (section, rank, cells). Rows are counted by content on either side,
    so reports are compared without gathering any of them, and NULLs are equal.
    """
    sides = earlier.withColumn("now", F.lit(False)).unionByName(current.withColumn("now", F.lit(True)))
    rows = sides.groupBy(*K, "section", "rank", "cells").agg(
        F.max(~F.col("now")).alias("before"), F.max("now").alias("now")
    )
    reports = rows.groupBy(*K).agg(
        F.max("before").alias("before"), F.max("now").alias("now"), F.max(F.col("before") != F.col("now")).alias("differs")
    )
    change = F.when(~F.col("before"), "new").when(~F.col("now"), "withdrawn").otherwise("changed")
    return reports.where("differs").select(*K, change.alias("change"))


def report_corrections(
    positions: DataFrame, quotes: DataFrame, recipients: DataFrame, received_after, start, end
) -> DataFrame:
    """Messages to correct, by recipient, because quotes received after ``received_after`` changed what they show.

    Only weeks that hold such a quote are computed, once from the earlier quotes and once from all.
    """
    cutoff = F.lit(as_datetime(received_after).isoformat(sep=" ")).cast("timestamp_ntz")
    weeks = touched_weeks(quotes.where(F.col("received_at") > cutoff), start, end)
    quotes = quotes.where(weeks_filter(weeks))
    earlier = WeeklyReport(positions, quotes.where(F.col("received_at") <= cutoff), start, end)
    current = WeeklyReport(positions, quotes, start, end)
    return changed_reports(earlier.rows, current.rows).join(recipient_addresses(recipients), "portfolio_id").select(
        *K, "recipient", "change"
    )
