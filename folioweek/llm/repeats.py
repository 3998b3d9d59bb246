"""Removal of passages that occur earlier in the corpus, byte for byte.

Every string of ``LENGTH`` bytes that was seen before goes. Two equal strings of that length
have the same least hash among their short substrings, their anchor, so strings
are dealt out by anchor and all copies meet in one place:

1. A document's string starts are cut into runs with one anchor. A run is known by the hash of its
   whole stretch of text; of equal stretches, all but the first are repeats throughout. Tasks settle those among their own
   documents before anything is shuffled, so a passage with very many copies sends one from each task.
   Substrings that a sample shows to be common become anchors only where a string has no others. A common phrase in different
   surroundings would else bring them all to one task.
2. Where an anchor has different stretches (at the edges of copied passages), their texts are
   fetched and searched with an enhanced suffix array. A scan over its common-prefix
   intervals finds the maximal repeats: common to several suffixes, and not always preceded by the same byte.
3. The bytes covered are cut from each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioweek.llm.batches import record_batch, share_imports
from folioweek.llm.ordering import NO_KEY, partitions_of
from folioweek.llm.staging import stage

LENGTH = 100
# Bytes of the substrings that anchors are chosen from.
GRAM = 24
# Text that is hashed at a time, so that the arrays stay in the processor's cache.
CHUNK = 1 << 17
# Documents sampled for common substrings, the hashes that these are counted by, and the share of documents that makes them common.
SAMPLE, SLOTS, COMMON = 20_000, 1 << 22, 0.005
# Runs that a task gathers before it settles and sends them.
FLUSH = 1 << 21
# Different stretches that an anchor may have for one suffix array; strings of a more common anchor are grouped one by one.
MAX_STRETCHES, MAX_STRETCH_BYTES = 4096, 4 << 20
# Text in one suffix array, about.
BLOCK = 1 << 20

RUN = np.dtype([("anchor", "u8"), ("stretch", "u8"), ("doc", "i8"), ("tag", "i8"), ("start", "u4"), ("n", "u4"), ("loop", "u4")])


def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, the powers of an odd base and those of its inverse, modulo 2**64."""
    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    byte = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    up, down = np.full(CHUNK + 1, base, np.uint64), np.full(CHUNK + 1, inverse, np.uint64)
    up[0] = down[0] = 1
    return byte, np.multiply.accumulate(up), np.multiply.accumulate(down)


_BYTE, _UP, _DOWN = _powers()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _gram_hashes(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums that give the hash of any stretch of bytes, and the hashes of all short substrings."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * _UP[: len(part)], dtype=np.uint64)])
    return sums, _mix((sums[GRAM:] - sums[:-GRAM]) * _DOWN[: len(part) - GRAM + 1])


def runs(text: bytes, length: int = LENGTH, common: np.ndarray | None = None) -> np.ndarray:
    """The runs of a text's string starts: ``anchor``, ``stretch``, ``start``, number ``n``, and whether they may repeat within.

    ``common`` tells for each slot whether the substrings in it are the last to be anchors. A text longer than a chunk is taken in overlapping chunks, each string start in one of them.
    """
    found = []
    step = CHUNK - length + 1
    for at in range(0, len(text) - length + 1, step):
        part = np.frombuffer(text[at : at + CHUNK], np.uint8)
        sums, least = _gram_hashes(part)
        if common is not None:
            least = least >> np.uint64(1) | common[least % np.uint64(SLOTS)].astype(np.uint64) << np.uint64(63)
        place = np.arange(len(least), dtype=np.int32)
        width, size = length - GRAM + 1, 1
        while size < width:  # leftmost least hash of ever more substrings
            by = min(size, width - size)
            nearer = least[by:] < least[:-by]
            least, place = np.where(nearer, least[by:], least[:-by]), np.where(nearer, place[by:], place[:-by])
            size += by
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        ends = np.append(first[1:], len(least))
        out = np.zeros(len(first), RUN)
        out["anchor"], out["start"], out["n"] = _mix(least[first]), first + at, ends - first
        out["stretch"] = _mix((sums[ends - 1 + length] - sums[first]) * _DOWN[first] + out["n"])
        out["loop"] = place[ends - 1] != place[first]
        found.append(out)
    return np.concatenate(found) if found else np.zeros(0, RUN)


def _split_repeats(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each stretch, sorted by anchor, and the others."""
    rows = rows[np.lexsort([rows[k] for k in ("start", "tag", "doc", "stretch", "anchor")])]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["anchor"][1:] != rows["anchor"][:-1]) | (rows["stretch"][1:] != rows["stretch"][:-1])
    # rows of one document (given twice) are no repeats of each other
    group = np.cumsum(new) - 1
    head = rows[new][group]
    same = (rows["doc"] == head["doc"]) & (rows["tag"] == head["tag"]) & (rows["start"] == head["start"])
    return rows[new], rows[~same]


def suffix_array(symbols: np.ndarray, longest: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the common prefix of each with the one before, up to the first 0.

    ``symbols`` are strings of numbers from 1 to 256, each ended by a 0, and ``longest`` is the length of the
    longest. Suffixes are ranked by their first symbols; those still tied are ranked again by twice as many, and so on.
    Common prefixes shorter than ``least`` may be given as 0.
    """
    n, known = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(known, symbols.dtype)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(known):
        key = key << np.uint64(9) | padded[k : k + n]
    ends = np.flatnonzero(symbols == 0)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)  # symbols up to the next 0
    order, rank = np.empty(n, np.int64), np.empty(n, np.int32)
    tied, levels = np.arange(n), []  # places in the order that are not settled yet
    suffix = tied
    while True:
        by = np.argsort(key)
        suffix, key = suffix[by], key[by]
        order[tied] = suffix
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        # a rank is the first place of the suffixes that share it
        rank[suffix] = tied[np.flatnonzero(new[:-1])][np.cumsum(new[:-1]) - 1] + 1
        levels.append((known, rank.copy()))
        open_ = ~(new[:-1] & new[1:]) & (left[suffix] >= known)
        tied, suffix = tied[open_], suffix[open_]
        if known >= longest or not len(tied):
            break
        later = suffix + known
        after = np.where(later < n, rank[np.minimum(later, n - 1)], 0)
        key, known = rank[suffix].astype(np.uint64) << np.uint64(32) | after.astype(np.uint64), 2 * known

    # neighbours that differ early are left out
    common = np.zeros(n, np.int64)
    near = [rank for known, rank in levels if known <= least][-1:]
    place = np.flatnonzero(near[0][order[1:]] == near[0][order[:-1]]) + 1 if near else np.arange(1, n)
    i, j, at = order[place], order[place - 1], np.zeros(len(place), np.int64)
    for width, rank in reversed(levels):
        x, y = np.minimum(i + at, n - 1), np.minimum(j + at, n - 1)
        at += np.where((rank[x] == rank[y]) & (i + at < n) & (j + at < n), width, 0)
    for _ in range(levels[0][0] - 1):
        x, y = np.minimum(i + at, n - 1), np.minimum(j + at, n - 1)
        same = (symbols[x] == symbols[y]) & (i + at < n) & (j + at < n)
        if not same.any():
            break
        at += same
    common[place] = np.minimum(at, np.minimum(left[i], left[j]))
    return order, common


def maximal_repeats(
    order: np.ndarray, common: np.ndarray, before: np.ndarray, age: np.ndarray, least: int
) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """Groups of equal strings of ``least`` symbols or more that can't be extended to either side.

    The common-prefix intervals of a suffix array form a tree, which a stack walks in one scan. Each group is
    ``length``, the range ``lo, hi`` of its occurrences in ``order``, the ``first`` of them (by ``age``), and the first ones
    of the longer repeats below it, ``later``: all other occurrences of those were named there. A group
    with the same symbol ``before`` all its occurrences is part of a longer repeat, and left out.
    """
    inside = common >= least
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    left = before[order]
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])  # of the symbol before, along the order
    varied = changes[ends - 1] > changes[starts]
    for lo, hi in zip(starts[varied].tolist(), ends[varied].tolist()):
        suffixes = order[lo:hi].tolist()
        ages = dict(zip(suffixes, age[order[lo:hi]].tolist()))
        stack: list[tuple[int, int, list[int]]] = []  # open intervals: length, where they start, first occurrences below
        for k, (suffix, length) in enumerate(zip(suffixes, [*common[lo + 1 : hi].tolist(), 0]), lo):
            start = k
            while stack and stack[-1][0] > length:
                size, start, below = stack.pop()
                below.append(suffix)
                suffix = min(below, key=ages.__getitem__)
                if changes[k] > changes[start]:
                    yield size, start, k + 1, suffix, [x for x in below if x != suffix]
            if stack and stack[-1][0] == length:
                stack[-1][2].append(suffix)
            elif length:
                stack.append((length, start, [suffix]))


SENT = T.StructType([T.StructField("to", T.IntegerType()), T.StructField("kind", T.IntegerType()), T.StructField("rows", T.BinaryType())])
# A span of repeats, or (with an anchor) a run whose text must be looked at.
FOUND = T.StructType(
    [
        T.StructField("doc", T.LongType()),
        T.StructField("tag", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("anchor", T.LongType()),
        T.StructField("frequent", T.BooleanType()),
    ]
)
STRETCHES = T.StructType(
    [
        T.StructField("anchor", T.LongType()),
        T.StructField("string", T.LongType()),
        T.StructField("doc", T.LongType()),
        T.StructField("tag", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("text", T.BinaryType()),
    ]
)


def _packed(rows: np.ndarray) -> bytes:
    """Rows by byte position: bytes that are mostly zero lie together and compress to little."""
    return rows.view(np.uint8).reshape(len(rows), rows.dtype.itemsize).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(RUN.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(RUN)[:, 0]


def _joined(rows: np.ndarray) -> np.ndarray:
    """Runs that follow each other in a document as one."""
    rows = rows[np.lexsort([rows["start"], rows["tag"], rows["doc"]])]
    if len(rows) < 2:
        return rows
    after = rows["start"].astype(np.int64) + rows["n"]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["doc"][1:] != rows["doc"][:-1]) | (rows["tag"][1:] != rows["tag"][:-1]) | (rows["start"][1:] > after[:-1])
    first = np.flatnonzero(new)
    joined = rows[first].copy()
    joined["n"] = np.maximum.reduceat(after, first) - joined["start"]
    return joined


def _count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots of the substrings that a good share of a task's documents have."""
    counts, documents = np.zeros(SLOTS, np.int32), 0
    for batch in batches:
        for body in batch.column(2).to_pylist():
            own = [np.zeros(0, np.uint64)]
            for at in range(0, len(body) - GRAM + 1, CHUNK - GRAM + 1):
                own.append(_gram_hashes(np.frombuffer(body[at : at + CHUNK], np.uint8))[1] % np.uint64(SLOTS))
            counts[np.unique(np.concatenate(own)).astype(np.int64)] += 1
            documents += 1
    slots = np.flatnonzero(counts > max(COMMON * documents, 1))
    yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64())], ["slot"])


def _common_substrings(texts: DataFrame, documents: int) -> np.ndarray:
    """Whether a sample has the substrings of each slot often. This decides where strings meet, not which are found."""
    sample = texts.sample(min(1.0, SAMPLE / max(documents, 1)), seed=1).repartition(4)
    common = np.zeros(SLOTS, bool)
    # at most as many as there are slots
    common[[r["slot"] for r in sample.mapInArrow(_count_common, "slot long").distinct().collect()]] = True
    return common


def _send_runs(partitions: int, common):
    """Each anchor's runs to a partition of their own, without those that repeat others of the same task."""

    def settled(held: list, turn: int) -> pa.RecordBatch:
        first, others = _split_repeats(np.concatenate(held))
        to = (first["anchor"] % np.uint64(partitions)).astype(np.int32)
        order = np.argsort(to, kind="stable")
        first, to = first[order], to[order]
        cuts = np.concatenate([[0], np.flatnonzero(to[1:] != to[:-1]) + 1, [len(to)]])
        out = [(int(to[lo]), 0, _packed(first[lo:hi])) for lo, hi in zip(cuts[:-1], cuts[1:])]
        if len(others):
            out.append((turn % partitions, 1, _packed(_joined(others))))
        return record_batch(SENT, list(zip(*out, strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, turn = [], 0, TaskContext.get().partitionId()
        for batch in batches:
            for doc, tag, body in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if len(body) < LENGTH:
                    continue
                own = runs(body, common=common.value)
                own["doc"], own["tag"] = doc, tag
                held.append(own)
                n += len(own)
                if n >= FLUSH:
                    yield settled(held, turn)
                    held, n, turn = [], 0, turn + 1
        if held:
            yield settled(held, turn)

    return run


def _found(rows: np.ndarray, anchors: np.ndarray | None = None, frequent: np.ndarray | None = None) -> pa.RecordBatch:
    start = rows["start"].astype(np.int64)
    return record_batch(
        FOUND,
        [
            rows["doc"], rows["tag"].astype(np.int64), start, start + rows["n"] + (LENGTH - 1),
            pa.nulls(len(rows), pa.int64()) if anchors is None else anchors.view(np.int64),
            np.zeros(len(rows), bool) if frequent is None else frequent,
        ],
    )


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of later equal stretches, and the runs of anchors with different ones."""
    held = []
    for batch in batches:
        for kind, packed in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
            rows = _unpacked(packed.as_py())
            if kind:
                yield _found(rows)
            else:
                held.append(rows)
    if not held:
        return
    first, others = _split_repeats(np.concatenate(held))
    yield _found(_joined(others))
    starts = np.flatnonzero(np.concatenate([[True], first["anchor"][1:] != first["anchor"][:-1]]))
    sizes = np.diff(np.append(starts, len(first)))
    volume = np.add.reduceat(first["n"].astype(np.int64) + (LENGTH - 1), starts)
    frequent = np.repeat((sizes > MAX_STRETCHES) | (volume > MAX_STRETCH_BYTES), sizes)
    open_ = (np.repeat(sizes, sizes) > 1) | (first["loop"] > 0)
    yield _found(first[open_], first["anchor"][open_], frequent[open_])


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of runs; for frequent anchors a hash of each string instead."""
    for batch in batches:
        out = []
        for doc, tag, body, asked in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
            for run in asked:
                text = body[run["start"] : run["end"]]
                if run["frequent"]:
                    strings = range(len(text) - LENGTH + 1)
                    hashes = [int.from_bytes(hashlib.blake2b(text[i : i + LENGTH], digest_size=8).digest(), "little", signed=True) for i in strings]
                    out += [(run["anchor"], h, doc, tag, run["start"] + i, None) for i, h in zip(strings, hashes)]
                else:
                    out.append((run["anchor"], None, doc, tag, run["start"], text))
            if len(out) > 50_000:
                yield record_batch(STRETCHES, list(zip(*out, strict=True)))
                out = []
        if out:
            yield record_batch(STRETCHES, list(zip(*out, strict=True)))


def _search_block(rows: list[tuple]) -> pa.RecordBatch | None:
    """Spans of the repeats among stretches of text: all occurrences but the first of each."""
    texts = [r[3] for r in rows]
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16) + 1
    symbols[starts + sizes - 1] = 0
    order, common = suffix_array(symbols, int(sizes.max()), LENGTH)
    if common.max() < LENGTH:
        return None
    # a stretch's own start may be preceded by anything
    before = np.concatenate([[0], symbols[:-1]]).astype(np.int64)
    before[starts] = 1000 + np.arange(len(starts))
    docs = {d: k for k, d in enumerate(sorted({r[:2] for r in rows}))}
    ages = np.array([docs[r[:2]] << 32 | r[2] for r in rows], np.int64)
    age = np.repeat(ages - starts, sizes) + np.arange(len(symbols))
    spans = [(x, length) for length, _, _, _, later in maximal_repeats(order, common, before, age, LENGTH) for x in later]
    if not spans:
        return None
    at, length = np.array(spans).T
    row = np.searchsorted(starts, at, side="right") - 1
    start = np.array([r[2] for r in rows])[row] + at - starts[row]
    return record_batch(
        FOUND,
        [[rows[k][0] for k in row], [rows[k][1] for k in row], start, start + length, pa.nulls(len(at), pa.int64()), np.zeros(len(at), bool)],
    )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over whole groups of stretches, sorted by anchor."""
    held, size, last = [], 0, None
    for batch in batches:
        for anchor, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if anchor != last and size >= BLOCK:
                if found := _search_block(held):
                    yield found
                held, size = [], 0
            held.append(tuple(row))
            size += len(row[3])
            last = anchor
    if held and (found := _search_block(held)):
        yield found


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for body, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            spans = _merged(spans or [])
            bounds = [0, *(x for s in spans for x in s), len(body)]
            kept.append(b"".join(body[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, spans_type)], ["row", "kept", "removed"])


def remove_repeats(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each document without the bytes of strings (of 100 bytes) that also start earlier.

    Earlier is in a document of smaller ``doc_id``, or further up in the same one. Strings overlap, never cross
    documents, and are judged on the texts as given. Returns ``row`` (the columns in ``carry``, by default all, as a
    struct), ``kept`` (the bytes left) and ``removed`` (``start`` and ``end`` of each stretch cut, in bytes).

    NULL texts are empty. Documents without an id come first. Rows that share an id and a text are one document, and each is cut
    like it; rows that share only the id, or have none, are told apart by hashes of 64 and of 120 bits.
    """
    spark, n = docs.sparkSession, partitions_of(docs)
    ids = docs.groupBy("doc_id").count().agg(F.sum("count").alias("rows"), F.max("count").alias("most"), F.count("doc_id").alias("ids"), F.count("*").alias("keys"))
    ids = ids.first()
    repeated = (ids["most"] or 0) > 1 or ids["ids"] < ids["keys"]
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    tag = F.xxhash64(body) if repeated else F.lit(0).cast("long")
    unnamed = F.lit(NO_KEY) + F.shiftrightunsigned(F.xxhash64(F.lit(1), body), 8)
    key = F.coalesce(F.col("doc_id").cast("long"), unnamed if repeated else F.lit(NO_KEY))
    share_imports(docs)
    texts = docs.select(key.alias("doc"), tag.alias("tag"), body.alias("body"))

    common = spark.sparkContext.broadcast(_common_substrings(texts, ids["rows"] or 0))
    found = stage(texts.mapInArrow(_send_runs(n, common), SENT).repartitionById(n, "to").mapInArrow(_settle, FOUND), "runs")
    asked = found.where("anchor is not null").groupBy("doc", "tag")
    asked = asked.agg(F.collect_list(F.struct("start", "end", "anchor", "frequent")).alias("asked"))
    stretches = texts.join(asked, ["doc", "tag"]).dropDuplicates(["doc", "tag"]) if repeated else texts.join(asked, ["doc", "tag"])
    stretches = stage(stretches.select("doc", "tag", "body", "asked").mapInArrow(_cut_stretches, STRETCHES), "stretches")
    searched = (
        stretches.where("text is not null")
        .select("anchor", "doc", "tag", "start", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_search, FOUND)
    )
    # strings of frequent anchors: all but the first of equal ones
    strings = stretches.where("text is null").select("anchor", "string", F.struct("doc", "tag", "start").alias("at"))
    firsts = strings.groupBy("anchor", "string").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(stage(firsts, "strings"), ["anchor", "string"]).where("at > first")
    spans = (
        found.where("anchor is null").select("doc", "tag", "start", "end")
        .union(searched.select("doc", "tag", "start", "end"))
        .union(later.select("at.doc", "at.tag", "at.start", F.col("at.start") + LENGTH))
        .groupBy("doc", "tag")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    spans = stage(spans, "spans")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("row"), key.alias("doc"), tag.alias("tag"), body.alias("body"))
    schema = T.StructType(
        [
            rows.schema["row"],
            T.StructField("kept", T.BinaryType()),
            T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        ]
    )
    return rows.join(spans, ["doc", "tag"], "left").select("row", "body", "spans").mapInArrow(_cut, schema)
