"""Rows in key order across partitions, cut where the keys' own distribution says."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sort key of a row without a key: before all others.
NO_KEY = -(2**63)


def with_slices(df: DataFrame, key: str, slices: int) -> DataFrame:
    """Adds ``sort_key`` (the key, NULLs first) and ``slice``: its ascending range of keys.

    Bounds are approximate quantiles of the key, so that ranges hold about as
    many rows each; a range's number is a function of the key alone. Only the
    bounds reach the driver. Rows of one key share a range.
    """
    keyed = df.withColumn("sort_key", F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)))
    fractions = [i / slices for i in range(1, slices)]
    bounds = []
    if fractions:
        bounds = keyed.agg(F.percentile_approx("sort_key", fractions, 100 * slices)).first()[0] or []
    if not bounds:
        return keyed.withColumn("slice", F.lit(0))
    splits = [float("-inf"), *sorted({float(b) for b in bounds}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="sort_key", outputCol="slice")
    return cut.transform(keyed).withColumn("slice", F.col("slice").cast("int"))


def partitions_of(df: DataFrame) -> int:
    """Partitions that the session deals rows out to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
