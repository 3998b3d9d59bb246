"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioweek.llm.staging import stage


def _reversed(links: DataFrame) -> DataFrame:
    return links.select(F.col("b").alias("a"), F.col("a").alias("b"))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each node with an edge, the smallest node that edges lead to, however far (``node``, ``root``).

    ``edges`` has two comparable columns, ``a`` and ``b``. Each round links every node's larger
    neighbours, then its smaller ones, to the smallest of them, until each node has one link, to its
    root. Rounds grow with the logarithm of the longest chain, and the links never
    grow in number. What a round finds is written to the shared folder, so a lost executor costs a
    round at most, and a node with very many links can be split between tasks.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stage(links, "links")
    while True:
        both = links.union(_reversed(links))
        least = stage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
        links = stage(
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links"
        )
        least = stage(links.groupBy("a").agg(F.min("b").alias("least")), "least")
        moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stage(moved.union(least.select("a", "least")).distinct(), "links")
        several = links.groupBy("a").count().where("count > 1").select("a")
        not_to_root = links.select(F.col("b").alias("a")).join(least.select("a"), "a", "left_semi")
        if several.union(not_to_root).isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
