"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, toxic), ``benchmark.parquet`` (item_id, text) and ``pages.parquet`` (page_id, url, html). Tokenizer files are
looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioweek.config import new_work_path
from folioweek.llm import fingerprints as digests
from folioweek.llm import collocations, decontamination, licences, packing, repeats, sharding, simhash, token_archive, token_counts, wrappers
from folioweek.llm import toxicity as toxic
from folioweek.llm.encoding import tokenizer_file

TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document costs under a unigram vocabulary, for budgets and mixtures."""
    vocabulary = token_counts.sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary)


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards with equal row counts, each with the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_by_mixture(rows, 16).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row.source",
    )


def fingerprint_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, beside those of an edited copy and of the next document."""
    return digests.compare_with_edits(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, size=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus's token ids to an archive, and looks every document up in it."""
    docs = _table(spark, folder, "documents")
    path = new_work_path(spark, "token_archive")
    token_archive.write_archive(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_archive.read_documents(spark, path, docs, values={"ids_crc32": F.crc32("ids")})


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: SimHash of 4-word shingles, at most 4 bits apart."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def learn_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> toxic.Lexicon:
    """A lexicon from ``docs`` and the labels in ``folder``, without those held out."""
    return toxic.learn_lexicon(docs, _table(spark, folder, "labels"), ~_held_out("doc_id"))


def _held_out(key: str):
    """A third of the documents, whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity under a lexicon learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    scored = docs.select(
        "doc_id",
        F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"),
        toxic.toxicity(F.col("text"), learn_toxicity(spark, docs, folder)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, for filtering by terms of use."""
    return licences.find_licences(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark text, re-parameterised ones included."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur earlier in the corpus."""
    removed = F.col("removed")
    n_removed = F.aggregate(removed, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (
        repeats.remove_repeats(_table(spark, folder, "documents"), carry=["doc_id"])
        .withColumn("n_removed", n_removed)
        .select(
            "row.doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
            F.size(removed).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        )
    )


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together, for vocabularies and for finding boilerplate."""
    return collocations.mine_phrases(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, as text for a corpus."""
    found = wrappers.extract_text(_table(spark, folder, "pages"), carry=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
