"""Training shards that each hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges that ranks are computed in: a range's rows are sorted together.
RANGES = 4096


def _numbered(df: DataFrame, groups: list[str], range_: Column, order: list, name: str) -> DataFrame:
    """Adds ``name``: the row's number from 0 within ``groups``, in ascending ``range_`` and then ``order``.

    Only the rows of one range are sorted together; a range starts where the
    earlier ones' row counts end. A group with most of the rows is thus
    spread over as many tasks as it has ranges.
    """
    df = df.withColumn("_range", range_)
    keys = [*groups, "_range"]
    counts = df.groupBy(*keys).count()
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *(F.col(k).alias(f"_{k}") for k in keys), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")
    )
    same = F.lit(True)
    for k in keys:
        same &= df[k].eqNullSafe(starts[f"_{k}"])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    numbered = df.withColumn("_place", place).join(starts, same)
    return numbered.withColumn(name, F.col("_start") + F.col("_place") - 1).drop(
        "_range", "_place", "_start", *(f"_{k}" for k in keys)
    )


def shard_by_mixture(docs: DataFrame, shards: int, strata_col: str = "source", seed: int = 0, key_col: str = "doc_id") -> DataFrame:
    """Deals rows to ``shards`` so that each holds every stratum in proportion.

    Rows are shuffled by a seeded hash within their stratum and ranked there.
    Sorted by rank over stratum size, all strata run evenly from first to
    last, and equal cuts of that order are the shards: they differ by one row at most,
    in total, and by about one in each stratum.

    Returns ``row`` (all columns of ``docs`` as a struct, so that no name can clash), ``shard`` from 0
    and ``slot``, the row's gapless place in its shard. A NULL stratum is one of its own; repeated rows
    are dealt each. Without rows there are no shards.
    """
    row = F.struct("*").alias("row")
    keyed = docs.select(
        F.col(strata_col).alias("stratum"), F.xxhash64(F.lit(seed), F.col(key_col), F.col(strata_col)).alias("draw"), row
    )
    ranked = _numbered(
        keyed, ["stratum"], F.shiftrightunsigned("draw", 52), ["draw", F.xxhash64("row")], "rank"
    )
    sizes = keyed.groupBy("stratum").agg(F.count("*").alias("size")).withColumnRenamed("stratum", "_of")
    ranked = ranked.join(sizes, ranked["stratum"].eqNullSafe(sizes["_of"]))
    ranked = ranked.withColumn("share", (F.col("rank") + 0.5) / F.col("size"))
    placed = _numbered(
        ranked, [], F.floor(F.col("share") * RANGES), ["share", "stratum", "rank"], "place"
    )
    total = docs.count()
    return placed.withColumn("shard", F.expr(f"cast(place * {shards} div {total} as int)")).select(
        "row", "shard", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}").alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes each shard's rows, in slot order, to a folder of its own."""
    columns = sharded.select("row.*", "shard", "slot")
    columns.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
