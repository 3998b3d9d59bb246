"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits only.

Each document has a 64-bit fingerprint of its word shingles. Equal fingerprints
are merged first; the distinct ones are compared exactly, with exclusive-or and
bit counts over tiles of numbers. Two fingerprints within the radius agree on
all but ``radius`` of the blocks that the 64 bits are cut into, so only those
that agree on such a choice of blocks are brought together. Within such a
group, sorted by bit count, tiles whose bit counts lie further apart than the radius
are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioweek.llm.batches import id_and_bytes, record_batch
from folioweek.llm.components import smallest_reachable
from folioweek.llm.staging import stage

HASH_SEED = 42
TILE = 1024
# Fingerprints of a group that are compared in one task; a larger group is cut into parts, taken two by two.
PART = 4 * TILE
# Blocks are cut so that no more fingerprints than this share a group on average.
GROUP = 2048

FINGERPRINTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("fingerprint", T.LongType())])
LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of a text: each bit is that of more than half of its shingles' hashes.

    A-Z are lower-cased, words end at ASCII white space, and a text with fewer words
    than a shingle is one shingle. Without words, all bits are zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[:n].tolist(), ends[len(words) - n :].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Each document's fingerprint, as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield record_batch(FINGERPRINTS, [batch.column(0), marks.view(np.int64)])

    return id_and_bytes(docs).mapInArrow(run, FINGERPRINTS)


def block_masks(n: int, radius: int) -> list[int]:
    """Masks such that any two numbers within ``radius`` bits agree under one of them.

    The 64 bits are cut into more than ``radius`` blocks, and each mask leaves out ``radius`` of
    them. More blocks make finer masks, and more of them: as few are used as keep groups of ``n`` numbers small.
    """
    blocks = radius + 1
    while blocks < 2 * radius and n > GROUP << (64 * (blocks - radius) // blocks):
        blocks += 1
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(bounds, bounds[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - radius)]


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices into ``a`` and ``b``, both sorted by bit count, of numbers within ``radius`` bits, by pairs of tiles."""
    counts = np.bitwise_count(a).astype(np.int64), np.bitwise_count(b).astype(np.int64)
    for i in range(0, len(a), TILE):
        low, high = counts[0][i], counts[0][min(i + TILE, len(a)) - 1]
        for j in range(i if a is b else 0, len(b), TILE):
            if counts[1][min(j + TILE, len(b)) - 1] < low - radius:
                continue
            if counts[1][j] > high + radius:
                break
            near = np.bitwise_count(a[i : i + TILE, None] ^ b[None, j : j + TILE]) <= radius
            x, y = np.nonzero(near)
            if len(x):
                yield x + i, y + j


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` nodes, the least one that the pairs connect it with."""
    root = np.arange(n)
    for x, y in pairs:
        while True:
            p, q = root[x], root[y]
            apart = p != q
            if not apart.any():
                break
            x, y = x[apart], y[apart]
            p, q = p[apart], q[apart]
            np.minimum.at(root, np.maximum(p, q), np.minimum(p, q))
            while (root[root] != root).any():
                root = root[root]
    return root


def _link_groups(radius: int):
    """Links that connect the close fingerprints of each group: one for each fingerprint at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None

        def links() -> pa.RecordBatch | None:
            rows = np.concatenate(held)
            marks, side = rows["mark"], rows["side"]
            order = np.argsort(np.bitwise_count(marks), kind="stable")
            marks, side = marks[order], side[order]
            if side.any():  # two parts of a large group: only pairs between them
                one, two = np.flatnonzero(side == 1), np.flatnonzero(side == 2)
                pairs = ((one[x], two[y]) for x, y in close_pairs(marks[one], marks[two], radius))
            else:
                pairs = close_pairs(marks, marks, radius)
            root = _forest(len(marks), pairs)
            linked = root != np.arange(len(marks))
            if linked.any():
                return record_batch(LINKS, [marks[linked].view(np.int64), marks[root[linked]].view(np.int64)])
            return None

        kind = np.dtype([("mark", "u8"), ("side", "i4")])
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in range(4)]
            rows = np.empty(batch.num_rows, kind)
            rows["mark"], rows["side"] = batch.column(4).to_numpy().view(np.uint64), batch.column(5).to_numpy()
            cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
                if lo == hi:
                    continue
                key = tuple(int(k[lo]) for k in keys)
                if key != at and held:
                    if sum(map(len, held)) > 1 and (found := links()):
                        yield found
                    held = []
                at = key
                held.append(rows[lo:hi])
        if sum(map(len, held)) > 1 and (found := links()):
            yield found

    return run


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Each document with its fingerprint and the group of near-duplicates it belongs to.

    Documents are linked when their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the smallest ``doc_id`` that links lead to, its own included. Texts without words
    (NULL ones too) have fingerprint zero and are linked like any other. Repeated rows
    each have a row; a NULL ``doc_id`` never names a group of documents with ids.
    """
    marks = stage(fingerprints(docs, shingle), "fingerprints")
    distinct = stage(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    masks = block_masks(distinct.count(), radius)
    groups = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks))).alias("mask", "block"),
    )
    sizes = stage(groups.groupBy("mask", "block").count().where("count > 1"), "sizes")
    # a large group is dealt to parts, and each pair of parts to a task of its own
    parts = F.ceil(F.col("count") / PART).cast("int")
    part = F.when(parts > 1, F.pmod(F.xxhash64("fingerprint"), parts)).otherwise(0).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least("part", other).alias("one"), F.greatest("part", other).alias("two"),
        F.when(F.col("part") == other, 0).when(F.col("part") < other, 1).otherwise(2).alias("side"),
    )))
    dealt = (
        groups.join(sizes, ["mask", "block"])
        .withColumn("part", part)
        .select("mask", "block", "fingerprint", pair.alias("to"))
        .select("mask", "block", "to.one", "to.two", "fingerprint", "to.side")
    )
    keys = ["mask", "block", "one", "two"]
    links = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_link_groups(radius), LINKS)
    roots = stage(smallest_reachable(links), "roots")
    least = (
        distinct.join(roots, distinct["fingerprint"] == roots["node"])
        .groupBy("root")
        .agg(F.min("least").alias("component_id"))
    )
    named = roots.join(least, "root").select(F.col("node").alias("fingerprint"), "component_id")
    named = distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id")
    )
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def representatives(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: that of the smallest ``doc_id``.

    Documents without an id come last, in an order that their texts decide. Of repeated rows one stays. Different
    texts that share an id stay together if either is the first of its group.
    """
    text_hash = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.pmod(text_hash, F.lit(1 << 61)))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, radius)
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    first = stage(first, "first")
    keyed = docs.select(F.struct("*").alias("row"), key.alias("doc_id"), text_hash.alias("text_hash"))
    kept = keyed.join(first, "doc_id", "left_semi")
    if not first.where("rows > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text_hash"])
    return kept.select("row.*")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask
