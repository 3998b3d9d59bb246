"""Runs: stretches of a text in which the same words come round again and again.

Crawled and generated texts get stuck in loops: a line, a menu or a phrase follows itself many times. A run
is such a stretch with its smallest period, as long as it goes. Squares (something that follows itself once) are caught at
dyadic distances: for every power of two, each completed block of that many words has a catcher, which waits for the block's
words to return between one and two blocks further on. All catchers of a level are compared with
the words after them at once, by hashes of windows whose length doubles from level to level. A caught square is compared word
for word to both sides, where it merges with its neighbours into one run.

The work grows with words times the logarithm of the longest text, whatever the texts hold.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioweek.llm.batches import record_batch, share_imports

# A run is at least so many words long, and at least so many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
# Words that are searched together.
BLOCK = 1 << 20

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many items two arrays share at their start, read in ever longer pieces."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def search(words: np.ndarray, sizes: list[int]) -> list[tuple[int, int, int]]:
    """``start``, ``end`` and ``period`` of the runs in texts that lie one after the other, the longest text first.

    ``words`` are numbers, and every text ends with one that occurs nowhere else, which ``sizes`` includes.
    """
    found: dict[tuple[int, int], int] = {}
    end_of = np.zeros(len(words), np.int64)  # of a run over this word, and its period
    period_of = np.ones(len(words), np.int64)
    lengths, ends = np.array(sizes), np.cumsum(sizes)
    window = _mix(words.astype(np.uint64) + np.uint64(1))
    size = 1
    while True:
        # only texts long enough for a period of `size`
        long_enough = int((lengths > max(LEAST_WORDS, LEAST_TIMES * size)).sum())
        if not long_enough:
            return [(start, end, period) for (start, end), period in found.items()]
        n = int(ends[long_enough - 1])
        later = np.zeros(n, np.uint64)
        later[: max(n - size, 0)] = window[size:n]
        window = _mix(window[:n] + _mix(later) * np.uint64(3))  # now of 2 * size words
        rows = np.zeros(-(-n // size) * size + size, np.uint64)
        rows[:n] = window
        rows = rows.reshape(-1, size)
        # within a run of a shorter period, all squares are that run's own
        block = np.arange(0, n, size)
        block = np.flatnonzero(end_of[block] < block + 4 * size)
        caught, shift = np.nonzero(rows[block, :1] == rows[block + 1])
        start, period = block[caught] * size, size + shift
        fresh = start + period < n
        start, period = start[fresh], period[fresh]
        fresh = (end_of[start] < start + period + 2 * size) | (period % period_of[start] != 0)
        start, period = start[fresh], period[fresh]
        order = np.lexsort([start, period])
        seen = (0, -1)  # the last stretch looked at: its period and end
        for s, q in zip(start[order].tolist(), period[order].tolist()):
            if seen[0] == q and s < seen[1]:
                continue
            ahead = _agreeing(words[s : n - q], words[s + q : n])
            back = _agreeing(words[:s][::-1], words[q : s + q][::-1])
            seen = (q, s + ahead)
            lo, hi = s - back, s + ahead + q
            if hi - lo < max(LEAST_WORDS, LEAST_TIMES * q) or (lo, hi) in found:
                continue
            found[lo, hi] = q
            open_ = end_of[lo:hi] < hi
            end_of[lo:hi][open_], period_of[lo:hi][open_] = hi, q
        size *= 2


def _search_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, as start, length and period, by start and then period."""
    number = defaultdict(count(len(texts)).__next__)
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    sizes = [len(texts[k]) + 1 for k in order]
    words = np.empty(sum(sizes), np.int64)
    starts = np.cumsum(sizes) - sizes
    for at, size, k in zip(starts.tolist(), sizes, order):
        words[at : at + size - 1] = np.fromiter(map(number.__getitem__, texts[k]), np.int64, size - 1)
        words[at + size - 1] = k
    found = [[] for _ in texts]
    for start, end, period in search(words, sizes):
        k = int(np.searchsorted(starts, start, side="right")) - 1
        found[order[k]].append((start - int(starts[k]), end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return b" ".join(words)


def find_runs(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The runs of each text's words, and the text with one period left of each.

    Words are what stands between ASCII white space. Returns ``row`` (the columns in ``carry``, by default all, as a struct),
    ``n_words``, ``runs`` (``start`` and ``length`` in words, and ``period``; by start, then period) and ``collapsed``, the words kept,
    joined by single spaces.

    Every row is judged by itself, so repeated rows and missing keys change nothing. NULL and empty texts have no
    words, no runs and an empty ``collapsed``. An empty table gives an empty one.
    """
    share_imports(docs)
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("row"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"),
    )
    fields = [T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]
    schema = T.StructType([rows.schema["row"], *fields])

    def searched(held: list[pa.RecordBatch], texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = _search_texts(texts)
        named = [[{"start": s, "length": n, "period": q} for s, n, q in own] for own in runs]
        collapsed = pa.array([_collapsed(w, r) for w, r in zip(texts, runs)], pa.binary()).cast(pa.string())
        rows = pa.concat_arrays([b.column(0) for b in held])
        return record_batch(schema, [rows, [len(w) for w in texts], named, collapsed])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n, first = [], 0, 0
            for at, body in enumerate(batch.column(1), 1):
                texts.append(body.as_py().split())
                n += len(texts[-1])
                if n >= BLOCK or at == batch.num_rows:
                    yield searched([batch.slice(first, at - first)], texts)
                    texts, n, first = [], 0, at

    return rows.mapInArrow(run, schema)
