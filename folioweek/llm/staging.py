"""Intermediate tables in the shared folder, without their shuffles' leftovers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from folioweek.config import materialize

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written once below the shared folder and read back.

    The shuffle files that made it go as soon as it is written, rather than when the driver
    next collects garbage: a job of several large steps then needs the disk of one.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        return materialize(df, name)
    finally:
        conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)
