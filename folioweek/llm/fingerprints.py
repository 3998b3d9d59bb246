"""Locality-sensitive document fingerprints: a digest of how often a text's byte triplets occur.

Triplets from a sliding window are hashed into buckets. The digest says for
each bucket in which quartile of all buckets its count lies, so it changes
little where the text changes little, whatever the length. Two digests compare
by the steps between their quartiles and lengths, a sum with a fixed bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioweek.llm.batches import id_and_text, record_batch
from folioweek.llm.ordering import partitions_of, with_slices

BUCKETS = 1024
# Bytes of the window that make up its triplets, by distance from the first.
TRIPLETS = ((0, 2, 4), (1, 3, 6), (0, 3, 7))
# Length classes differ by this factor; so many of them at most count as a difference.
LENGTH_STEP, LENGTH_CLASSES = 1.5, 12

_STEPS = np.array([[abs(a - b) for b in range(4)] for a in range(4)], np.uint8)


def _byte_steps() -> np.ndarray:
    """Summed quartile steps of any two bytes, each of four quartile codes."""
    codes = np.arange(256)[:, None] >> np.array([6, 4, 2, 0]) & 3
    return _STEPS[codes[:, None, :], codes[None, :, :]].sum(axis=2).astype(np.uint8)


_BYTE_STEPS = _byte_steps()


def digest(text: bytes) -> bytes:
    """A length class, then two bits a bucket: its quartile among all buckets."""
    a = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for k, (x, y, z) in enumerate(TRIPLETS):
        n = len(a) - z
        if n > 0:
            h = (a[x : x + n] << np.uint32(16) | a[y : y + n] << np.uint32(8) | a[z : z + n]) + np.uint32(k << 24)
            h *= np.uint32(0x9E3779B1)
            counts += np.bincount((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(22), minlength=BUCKETS)
    ranks = np.sort(counts)
    quartiles = ranks[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    length = int(np.log(len(text) + 1) / np.log(LENGTH_STEP))
    return bytes([min(length, 255)]) + (codes << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, 0 for those that differ in everything."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    steps = int(_BYTE_STEPS[x[1:], y[1:]].sum())
    length = min(abs(int(x[0]) - int(y[0])), LENGTH_CLASSES)
    return 1.0 - (steps + length) / (3 * BUCKETS + LENGTH_CLASSES)


FINGERPRINTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("fingerprint", T.StringType())])


def fingerprint(docs: DataFrame) -> DataFrame:
    """The digest of each document, as hexadecimal digits.

    An empty or NULL text has that of no triplets at all; equal texts have equal digests.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(FINGERPRINTS, [batch.column(0), [digest(t.encode()).hex() for t in batch.column(1).to_pylist()]])

    return id_and_text(docs).mapInArrow(run, FINGERPRINTS)


NEIGHBOURS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType()),
    ]
)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in key order within each slice; the first row marked ``ahead`` belongs to the next slice."""
    slice_, before, closed = None, None, False
    for batch in batches:
        out = []
        for at, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != slice_:
                slice_, before, closed = at, None, False
            if closed:
                continue
            own = digest(text.encode())
            if before:
                last_id, last, mark = before
                half = len(last) // 2
                edited = (last[: len(last) - half] + text[:half]).encode()
                changed = digest(edited)
                out.append(
                    (last_id, len(last), hashlib.sha256(edited).hexdigest(), mark.hex(), changed.hex(), likeness(mark, changed), likeness(mark, own))
                )
            before, closed = (doc_id, text, own), bool(ahead)
        if out:
            yield record_batch(NEIGHBOURS, list(zip(*out, strict=True)))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How a fingerprint tells an edited copy of a document from an unrelated text.

    The edited copy has the last half of the document's characters replaced by as many from the
    start of the next document, in ascending ``doc_id`` order (after the last comes the first).
    ``near_edited`` is the likeness of the document's digest to its edited copy's, ``near_next``
    that to the next document's. Documents without an id come first, and repeated ids follow
    each other in the order of their texts. A single document is its own next one.
    """
    spark, n = docs.sparkSession, partitions_of(docs)
    sliced = with_slices(id_and_text(docs), "doc_id", n)
    # each slice also gets the first documents of the next one; there are as many such keys as slices
    firsts = sliced.groupBy("slice").agg(F.min("sort_key").alias("key")).orderBy("slice").collect()
    ahead = [(r["key"], firsts[k - 1]["slice"]) for k, r in enumerate(firsts)]
    guests = F.broadcast(spark.createDataFrame(ahead, "sort_key long, previous int"))
    own = F.struct("slice", F.lit(0).alias("ahead"))
    guest = F.struct(F.col("previous").alias("slice"), F.lit(1).alias("ahead"))
    return (
        sliced.join(guests, "sort_key", "left")
        .withColumn("to", F.explode(F.when(F.col("previous").isNull(), F.array(own)).otherwise(F.array(own, guest))))
        .select("to.slice", "to.ahead", "doc_id", "text", "sort_key")
        .repartitionById(n, "slice")
        .sortWithinPartitions("slice", "ahead", "sort_key", "text")
        .select("slice", "ahead", "doc_id", "text")
        .mapInArrow(_compare_neighbours, NEIGHBOURS)
    )
