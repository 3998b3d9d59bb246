"""Report addresses per portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioweek.functions.columns import trimmed


def clean_address(c="recipient") -> Column:
    """Address with surrounding white space removed, in lower case; NULL when blank."""
    col = F.col(c) if isinstance(c, str) else c
    address = F.lower(trimmed(col))
    return F.when(address != "", address)


def recipient_addresses(recipients: DataFrame) -> DataFrame:
    """Distinct cleaned addresses of each portfolio; blanks dropped."""
    return (
        recipients.select("portfolio_id", clean_address().alias("recipient"))
        .where(F.col("recipient").isNotNull())
        .distinct()
    )


def undeliverable_reports(report_keys: DataFrame, recipients: DataFrame) -> DataFrame:
    """Report keys whose portfolio has no usable address, with the reason.

    'no_recipient' when the portfolio has no recipients row at all,
    'blank_recipient' when every row it has is NULL, empty or blank.
    """
    per_pid = recipients.groupBy("portfolio_id").agg(
        F.count_if(clean_address().isNotNull()).alias("usable")
    )
    keys = report_keys.select("portfolio_id", "week_start").distinct()
    j = keys.join(per_pid, "portfolio_id", "left")
    return j.where(F.col("usable").isNull() | (F.col("usable") == 0)).select(
        "portfolio_id",
        "week_start",
        F.when(F.col("usable").isNull(), F.lit("no_recipient")).otherwise(F.lit("blank_recipient")).alias(
            "reason"
        ),
    )
