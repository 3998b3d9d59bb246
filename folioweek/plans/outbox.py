"""Addressing reports and writing the outbox table.

The outbox is a Parquet table partitioned by ``week_start``. A run
replaces exactly the weeks it covers: weeks with messages through dynamic
partition overwrite, weeks of the run left without any message by
overwriting that week's partition with an empty result. Other weeks are
never touched, so reruns with the same inputs give the same table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioweek import schemas
from folioweek.config import DEFAULT_SENDER, REPORT_CONTENT_TYPE, REPORT_SUBJECT
from folioweek.operators.render import report_html
from folioweek.sources.recipients import recipient_addresses

OUTBOX_COLUMNS = [f.name for f in schemas.OUTBOX.fields]


def addressed(contents: DataFrame, recipients: DataFrame) -> DataFrame:
    """The contents of reports (``WeeklyReport.contents``) once per cleaned address of their portfolio.

    Addressing comes before rendering: what is joined is compact, and reports that nobody receives are never rendered.
    """
    return contents.join(recipient_addresses(recipients), "portfolio_id")


def build_outbox(contents: DataFrame, start, end, sender: str = DEFAULT_SENDER, style: str = "") -> DataFrame:
    """One message per row of ``addressed``."""
    return contents.select(
        "portfolio_id",
        "week_start",
        F.lit(sender).alias("sender"),
        "recipient",
        F.lit(REPORT_SUBJECT).alias("subject"),
        F.lit(REPORT_CONTENT_TYPE).alias("content_type"),
        report_html(start, end, style).alias("body"),
    )


def write_weeks(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    weeks,
    weeks_with_rows,
    partition_col: str = "week_start",
) -> None:
    """Replace the partitions of ``weeks`` under ``path`` with the rows of ``df``.

    ``weeks_with_rows`` lists the weeks for which ``df`` has rows; every other
    week in ``weeks`` is overwritten empty, so stale rows of a week that no
    longer has any disappear. Partitions outside ``weeks`` are kept. Rows are
    rebalanced by partition value first, so each partition gets a few files
    of the advisory size, and a heavy partition is split rather than written
    by one task.
    """
    present = {_as_date(w) for w in weeks_with_rows}
    wanted = {_as_date(w) for w in weeks}
    (
        df.where(F.col(partition_col).isin(sorted(wanted)))
        .hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    empty = spark.createDataFrame([], df.drop(partition_col).schema)
    for w in sorted(wanted - present):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={w.isoformat()}")


def write_outbox(spark: SparkSession, outbox: DataFrame, path: str, weeks, weeks_with_rows) -> None:
    """Replace the outbox partitions of ``weeks`` with ``outbox``, in the outbox schema."""
    write_weeks(spark, outbox.select(*OUTBOX_COLUMNS), path, weeks, weeks_with_rows)


def read_weeks(spark: SparkSession, path: str, schema, weeks, partition_col: str = "week_start") -> DataFrame:
    """Rows of the given weeks from a table written by ``write_weeks``."""
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col(partition_col).isin(sorted({_as_date(w) for w in weeks}))).select(
        *[f.name for f in schema.fields]
    )


def _as_date(w):
    if isinstance(w, _dt.datetime):
        return w.date()
    if isinstance(w, _dt.date):
        return w
    return _dt.date.fromisoformat(str(w))
