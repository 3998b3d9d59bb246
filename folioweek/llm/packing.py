"""Packing of documents into training sequences, in order, with little padding.

Documents are strung together in the order they come, each followed by an end
id, and cut into sequences. Where to cut is a shortest path over the allowed
cuts: a document's end costs nothing, a sentence's end a little, the inside of
a sentence more, and every token of padding one. The best predecessor of a cut
is the head of a monotone queue, so the work is linear in the number of cuts.

Each task packs the documents of its own partition; only its last sequence is
left part full. Nothing is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from folioweek.llm.batches import id_and_text, record_batch
from folioweek.llm.encoding import encoder

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)

# Costs, in tokens of padding, of cutting a document at a sentence's end and inside a sentence.
SENTENCE_CUT, TRUNCATION = 3.0, 12.0
# Inside a sentence, a document may be cut at multiples of so many tokens.
STRIDE = 64
# Tokens packed at a time: what a task holds in memory besides one document.
WINDOW = 1 << 20


def best_cuts(ends: list[int], penalties: list[float], size: int) -> list[int]:
    """Cuts that minimise padding plus penalties, at most ``size`` tokens apart.

    ``ends`` holds the allowed cuts, ascending, with no gap above ``size``; the
    last one is always cut. A cut at ``j`` that follows one at ``i`` costs
    ``size - (j - i)`` plus ``j``'s penalty, so the best ``i`` within reach has the
    least ``cost(i) + i``. Of equally good ones, the earliest is taken.
    """
    queue = deque([(0.0, 0, -1)])
    before = []
    for k, end in enumerate(ends):
        while queue[0][1] < end - size:
            queue.popleft()
        least, _, i = queue[0]
        before.append(i)
        value = least + size + penalties[k]
        while queue and queue[-1][0] > value:
            queue.pop()
        queue.append((value, end, k))
    cuts, k = [], len(ends) - 1
    while k >= 0:
        cuts.append(ends[k])
        k = before[k]
    return cuts[::-1]


class _Packer:
    """Packs a stream of documents, a window of tokens at a time."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.docs: list[tuple] = []  # (doc_id, start of what is left, tokens of the document, its ids and costs)
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray, costs: np.ndarray) -> Iterator[pa.RecordBatch]:
        """``costs``: for each id, what a cut after it costs; infinite where none is allowed."""
        self.docs.append((doc_id, 0, len(ids), ids, costs))
        self.held += len(ids)
        if self.held >= WINDOW:
            yield from self.pack(last=False)

    def pack(self, last: bool) -> Iterator[pa.RecordBatch]:
        if not self.docs:
            return
        ids, costs = (np.concatenate([d[k] for d in self.docs]) for k in (3, 4))
        allowed = np.flatnonzero(np.isfinite(costs))
        cuts = best_cuts((allowed + 1).tolist(), costs[allowed].tolist(), self.size)
        if not last:  # the last sequence has room for what follows
            cuts.pop()
        if not cuts:
            return
        cuts = np.array(cuts)
        done = int(cuts[-1])
        lengths = np.array([len(d[3]) for d in self.docs])
        doc_ends = np.cumsum(lengths)
        bounds = np.union1d(np.concatenate([[0], cuts]), doc_ends[doc_ends < done])
        starts, sizes = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(doc_ends, starts, side="right")
        sequence = np.searchsorted(cuts, starts, side="right")
        before = np.array([d[1] for d in self.docs]) - (doc_ends - lengths)
        payload = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
        )
        yield record_batch(
            PIECES,
            [
                pa.array([self.docs[k][0] for k in doc], pa.int64()),
                starts + before[doc],
                sizes,
                payload,
                np.array([d[2] for d in self.docs])[doc],
                self.next_id + sequence,
                starts - np.concatenate([[0], cuts])[sequence],
            ],
        )
        self.next_id += len(cuts)
        k = int(np.searchsorted(doc_ends, done, side="right"))
        rest = self.docs[k:]
        if rest and (used := done - int(doc_ends[k] - lengths[k])):
            doc_id, start, total, own, cost = rest[0]
            rest[0] = (doc_id, start + used, total, own[used:], cost[used:])
        self.docs, self.held = rest, len(ids) - done


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 1024) -> DataFrame:
    """Pieces of documents, as they lie in sequences of at most ``size`` tokens.

    One row per piece: ``start`` is its place in the document, ``ids`` its token
    ids (little-endian unsigned 32-bit), ``doc_tokens`` the document's length with
    its end id, ``sequence_id`` and ``offset`` where it lies. Every id, end ids
    included, is in exactly one piece. An empty or NULL text is a lone end id;
    repeated rows are packed each; a NULL ``doc_id`` stays NULL. No rows give no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        vocabulary = words.tokenizer.get_vocab()
        ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_sentence[[i for t, i in vocabulary.items() if t[-1:] in ".!?" or "Ċ" in t]] = True  # Ċ: a line's end
        end = np.array([end_id], "<u4").tobytes()
        packer = _Packer(size, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.frombuffer(words.encode(text) + end, "<u4")
                costs = np.full(len(ids), np.inf, np.float32)
                costs[STRIDE - 1 :: STRIDE] = TRUNCATION
                costs[:-1][ends_sentence[ids[:-1]]] = SENTENCE_CUT
                costs[-1] = 0
                yield from packer.add(doc_id, ids, costs)
        yield from packer.pack(last=True)

    return id_and_text(docs).mapInArrow(run, PIECES)
