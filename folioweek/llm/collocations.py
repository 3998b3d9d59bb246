"""Phrases whose words belong together, in each language of a corpus.

A phrase counts if it is frequent, and scores by how rarely its two parts occur without each other. Counting all phrases of a corpus
would shuffle several times its size, so that rare ones are cut off as early as possible:

1. Tasks number the words of their texts. The words' counts are added up, and each block of text learns which of its words are
   frequent in the corpus; phrases end at all others.
2. A phrase starts where a suffix of the text does. Suffixes are cut to the longest phrase, equal ones of a block are counted together, and
   they are dealt out by their leading words. Where two leading words are both so common that their
   suffixes could overload a task, these are spread by the words that follow.
3. Each task sorts its suffixes by a three-way quicksort, word by word. The suffixes equal to a pivot are those that start
   with one phrase, so their number is its count. Partitions with fewer suffixes than a frequent phrase has are abandoned.

Scores and nested phrases are then matters of joins between the frequent phrases.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioweek.llm.batches import record_batch, share_imports
from folioweek.llm.ordering import partitions_of
from folioweek.llm.staging import stage

# Words of a phrase, at most.
LONGEST = 4
# Words of text that a task holds before it closes a block.
BLOCK = 1 << 22
# Suffixes that a task sorts, about. Words that occur more often than this may start phrases that are spread over several tasks.
LOAD = 1 << 22
# Numbers of frequent words fit into 32 bits.
MAX_WORDS = (1 << 32) - 2

# Ends a piece of text, in place of the separators. No UTF-8 text holds this byte.
_END = b"\xff"
_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS + b"\t", string.ascii_lowercase.encode() + _END * len(_SEPARATORS) + b" "
)

BLOCKS = T.StructType(
    [
        T.StructField("block", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("words", T.ArrayType(T.StringType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("body", T.BinaryType()),
    ]
)
SENT = T.StructType([T.StructField("to", T.IntegerType()), T.StructField("rows", T.BinaryType())])
PHRASES = T.StructType([T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("a", T.LongType())])

# Two leading words, the next two (0: none), how many such suffixes there are, and for how many words they are spread over tasks.
SUFFIX = np.dtype([("lead", "u8"), ("rest", "u8"), ("n", "u4"), ("spread", "u1")])


def _planes(rows: np.ndarray) -> bytes:
    """Rows by byte position, so that bytes that are alike lie together and compress well."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), rows.dtype.itemsize).T.tobytes()


def _rows(planes: bytes, dtype: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T).view(dtype)[:, 0]


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of text per language: their words, how often each occurs, and the text as numbers of words from 1, pieces ended by 0."""
    numbers: dict[str, defaultdict] = {}
    texts: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = defaultdict(int)
    task, made = TaskContext.get().partitionId(), count()

    def block(lang: str) -> pa.RecordBatch:
        body = np.concatenate(texts.pop(lang))
        words = list(numbers.pop(lang))
        counts = np.bincount(body, minlength=len(words))
        spelled = pa.array(words[1:], pa.binary()).cast(pa.string())
        key = task << 32 | next(made)
        lists = [pa.ListArray.from_arrays([0, len(words) - 1], x) for x in (spelled, pa.array(counts[1:], pa.int64()))]
        return record_batch(BLOCKS, [[key], [lang], *lists, [_planes(body)]])

    for batch in batches:
        for lang, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            words = body.as_py().translate(_CLEAN).replace(_END, b" \xff ").split()
            if lang not in numbers:
                numbers[lang], texts[lang] = defaultdict(count().__next__), []
                numbers[lang][_END]  # is number 0
            texts[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.uint32, len(words)))
            texts[lang].append(np.zeros(1, np.uint32))
            sizes[lang] += len(words) + 1
            if sum(sizes.values()) >= BLOCK:
                largest = max(sizes, key=sizes.get)
                del sizes[largest]
                yield block(largest)
    yield from map(block, list(texts))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _suffixes(body: np.ndarray, known: list[dict], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The different suffixes of a block that start with two frequent words, and the bucket that each goes to."""
    of_word = np.zeros(int(body.max()) + 1, np.uint64)
    heat = np.ones(len(of_word), np.uint64)
    at = np.array([k["at"] for k in known]) + 1
    of_word[at] = [k["id"] for k in known]
    heat[at] = [k["heat"] for k in known]
    pad = np.zeros(LONGEST - 1, np.uint64)
    ids, heat = np.concatenate([of_word[body], pad]), np.concatenate([heat[body], pad])
    start = np.flatnonzero((ids[:-3] > 0) & (ids[1:-2] > 0))
    third = ids[start + 2]
    lead = ids[start] << np.uint64(32) | ids[start + 1]
    rest = third << np.uint64(32) | np.where(third > 0, ids[start + 3], 0)
    # a phrase is at most as frequent as its rarest word
    pair = np.minimum(heat[start], heat[start + 1])
    triple = np.minimum(pair, np.maximum(heat[start + 2], 1))
    by_lead, by_rest = _mix(lead), _mix(rest)
    part = _mix(third) % pair << np.uint64(32) | by_rest % triple
    to = _mix(by_lead + part) % np.uint64(buckets)
    # by bucket, and within it so that equal suffixes lie together
    order = np.argsort(to << np.uint64(40) | by_lead >> np.uint64(42) << np.uint64(18) | by_rest >> np.uint64(46))
    lead, rest, to = lead[order], rest[order], to[order]
    first = np.flatnonzero(np.concatenate([[True], (lead[1:] != lead[:-1]) | (rest[1:] != rest[:-1])])[: len(lead)])
    out = np.zeros(len(first), SUFFIX)
    out["lead"], out["rest"], out["n"] = lead[first], rest[first], np.diff(np.append(first, len(lead)))
    out["spread"] = ((pair > 1).astype(np.uint8) + (triple > 1))[order[first]]
    return out, to[first].astype(np.int32)


def _send_suffixes(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, known in zip(batch.column(0), batch.column(1), strict=True):
                rows, to = _suffixes(_rows(body.as_py(), np.dtype("u4")), known.as_py(), buckets)
                if not len(rows):
                    continue
                cuts = np.concatenate([[0], np.flatnonzero(to[1:] != to[:-1]) + 1, [len(to)]])
                yield record_batch(SENT, [to[cuts[:-1]], [_planes(rows[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]])

    return run


def frequent_phrases(suffixes: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Phrases of two words or more that start at least so many suffixes, by multikey quicksort.

    Suffixes are parted by one key into those below, equal to and above a pivot. The equal ones are parted by their
    next word, the others by the same key again. The first key is that of both leading words.
    """
    low = np.uint64(0xFFFFFFFF)
    keys = [suffixes["lead"], suffixes["rest"] >> np.uint64(32), suffixes["rest"] & low]
    n, spread = suffixes["n"].astype(np.int64), suffixes["spread"]
    # most leading words are rare, also together with all others of the same hash
    slot = (_mix(keys[0]) >> np.uint64(42)).astype(np.int64)
    parts = [(np.flatnonzero(np.bincount(slot, n)[slot] >= least), 0, ())]
    while parts:
        pointers, depth, words = parts.pop()
        if not len(pointers):
            continue
        key = keys[depth][pointers]
        pivot = key[len(key) // 2]
        below, above = pointers[key < pivot], pointers[key > pivot]
        if len(below) or len(above):
            parts += [(p, depth, words) for p in (below, above) if len(p) and n[p].sum() >= least]
            pointers = pointers[key == pivot]
        total = int(n[pointers].sum())
        if pivot and total >= least:
            phrase = (*words, int(pivot)) if depth else (int(pivot) >> 32, int(pivot) & 0xFFFFFFFF)
            if spread[pointers[0]] <= depth:
                yield phrase, total
            if depth + 1 < len(keys):
                parts.append((pointers, depth + 1, phrase))


def _spread_phrases(suffixes: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """What this task has of the phrases that are spread over several."""
    for depth in (1, 2):
        rows = suffixes[suffixes["spread"] >= depth]
        third = rows["rest"] >> np.uint64(32) if depth == 2 else np.zeros(len(rows), np.uint64)
        order = np.lexsort([third, rows["lead"]])
        lead, third, n = rows["lead"][order], third[order], rows["n"][order].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (lead[1:] != lead[:-1]) | (third[1:] != third[:-1])])[: len(lead)])
        for k, total in zip(first, np.add.reduceat(n, first) if len(first) else ()):
            words = (int(lead[k]) >> 32, int(lead[k]) & 0xFFFFFFFF)
            if depth == 1 or third[k]:
                yield (*words, int(third[k])) if depth == 2 else words, int(total)


def _count_phrases(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_rows(rows.as_py(), SUFFIX) for batch in batches for rows in batch.column(1)]
        if held:
            suffixes = np.concatenate(held)
            found = [*frequent_phrases(suffixes, least), *_spread_phrases(suffixes)]
            for k in range(0, len(found), 100_000):
                yield record_batch(PHRASES, list(zip(*found[k : k + 100_000], strict=True)))

    return run


def _numbered(words: DataFrame) -> DataFrame:
    """Adds ``id``, from 1 without gaps, to a written table. Only the partitions' sizes reach the driver."""
    rows = stage(words.withColumn("row", F.monotonically_increasing_id()), "words")
    part, total, offsets = F.shiftright("row", 33), 1, []
    for size in rows.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((size["part"], total))
        total += size["count"]
    if total > MAX_WORDS:
        raise ValueError("too many frequent words: raise the least count of a phrase")
    starts = F.broadcast(words.sparkSession.createDataFrame(offsets, "part long, offset long"))
    within = F.col("row").bitwiseAND((1 << 33) - 1)
    return rows.withColumn("part", part).join(starts, "part").withColumn("id", F.col("offset") + within).drop("part", "offset", "row")


def _scores(counts: DataFrame, covered: int) -> DataFrame:
    """Phrases with the score of their weakest cut, without those that mostly occur within a longer one."""
    phrases = counts.where(F.size("ids") > 1)
    size = F.size("ids")

    def part(name: str) -> DataFrame:
        return counts.select(F.col("ids").alias(f"{name}_ids"), F.col("a").alias(name))

    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"l_ids": F.slice("ids", F.lit(1), F.col("k")), "r_ids": F.slice("ids", F.col("k") + 1, size - F.col("k"))})
    cuts = cuts.join(part("l"), "l_ids").join(part("r"), "r_ids")
    # decimals, as the product may pass 64 bits
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div cast(l + r as decimal(20, 0))"))
    weakest = cuts.groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    def within(length):
        return F.transform(F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("ids", start, length))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), within)))
    longer = phrases.where(size > 2).select(inner.alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    scored = weakest.join(longer, "ids", "left")
    return scored.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).select("ids", "a", "cut.*")


def mine_phrases(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The best phrases of two to four words in each language (``lang``; NULL is ``und``).

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line breaks, and these into words at spaces and tabs. A phrase
    occurs at least ``least`` times. Cut in two, its parts occur ``l`` and ``r`` times and it ``a`` times; the score is 2,000,000 a / (l + r),
    rounded down, for the cut where that is least. Phrases are left out when a longer one around them has at least ``covered`` per cent of their
    occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``: the ``top`` phrases by score, count and spelling.

    Each row counts, also repeated ones and those without a key; other columns are not read. NULL and empty texts have no words.
    Without frequent phrases the result is empty.
    """
    share_imports(docs)
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), body.alias("body"))
    blocks = stage(texts.mapInArrow(_number_words, BLOCKS), "blocks")
    entries = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry"))
    entries = entries.select("block", "lang", "at", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    words = _numbered(entries.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least))

    heat = F.least(F.floor(F.col("a") / LOAD) + 1, F.lit(1 << 20)).alias("heat")
    known = entries.drop("n").join(words.select("lang", "word", "id", heat), ["lang", "word"])
    known = known.groupBy("block").agg(F.collect_list(F.struct("at", "id", "heat")).alias("known"))
    in_block = F.aggregate("counts", F.lit(0).cast("long"), lambda n, more: n + more)
    sizes = stage(blocks.groupBy("lang").agg(F.sum(in_block).alias("n")), "sizes")
    buckets = max(partitions_of(docs), (sizes.agg(F.sum("n")).first()[0] or 0) // LOAD)
    sent = blocks.select("block", "body").join(known, "block").select("body", "known").mapInArrow(_send_suffixes(buckets), SENT)
    phrases = sent.repartitionById(buckets, "to").mapInArrow(_count_phrases(least), PHRASES)
    phrases = phrases.groupBy("ids").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    counts = stage(phrases.union(words.select(F.array("id"), "a")), "phrases")

    scored = _scores(counts, covered).select("*", F.posexplode("ids").alias("at", "id"))
    spelled = scored.join(words.select("id", "lang", "word"), "id").groupBy("ids", "a", "l", "r", "score")
    spelled = spelled.agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    phrase = F.array_join("words.word", " ")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
