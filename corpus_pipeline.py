"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written before the next one
reads it: a failed run can go on from the last stage written. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioweek.llm import decontamination, packing, repeats, simhash, toxicity
from folioweek.llm.encoding import tokenizer_file
from folioweek.llm.queries import TOXIC_FROM, learn_toxicity
from folioweek.llm.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold, under a lexicon learned from the labels."""
    lexicon = learn_toxicity(spark, docs, folder)
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest id."""
    return simhash.representatives(docs, shingle=4, radius=4)


# Bytes of a character cut in half, at the start or the end of a stretch of UTF-8 read as Latin-1.
_HALF = r"^[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def _without(text: Column, removed: Column) -> Column:
    """The text without the removed stretches of bytes, and without the characters that these cut in half."""
    body = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), removed["end"])
    ends = F.concat(removed["start"], F.array(F.octet_length(body).cast("long")))

    def whole(start: Column, end: Column) -> Column:
        piece = F.substring(body, (start + 1).cast("int"), (end - start).cast("int"))
        return F.encode(F.regexp_replace(F.decode(piece, "ISO-8859-1"), _HALF, ""), "ISO-8859-1").cast("string")

    return F.array_join(F.zip_with(starts, ends, whole), "")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; characters cut in half go with them."""
    columns = docs.columns
    cut = repeats.remove_repeats(docs)
    whole = F.size("removed") == 0
    text = F.when(whole, F.col("row.text")).otherwise(_without(F.col("row.text"), F.col("removed")))
    changed = {"text": text, "n_chars": F.when(whole, F.col("row.n_chars")).otherwise(F.length(text).cast("long"))}
    return cut.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, as they lie in training sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of ``documents.parquet`` in ``folder``, after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "_"))
    return docs
