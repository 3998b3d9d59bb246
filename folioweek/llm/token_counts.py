"""Token counts under a unigram vocabulary, without building the tokens.

A text's words are segmented one by one, each into the pieces of the highest
total score. An Aho-Corasick automaton finds every piece that ends at a
character, and a Viterbi pass carries the best score so far with its number of
pieces. Ties and unknown characters follow the ``tokenizers`` library's unigram
model: at equal scores the longer last piece stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from folioweek.llm.batches import id_and_text, record_batch

# Marks a word's start in the vocabulary.
WORD_START = "▁"
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# Words remembered by a task; beyond it the memory starts afresh.
MAX_WORDS = 800_000

COUNTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_chars", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ]
)


def sentencepiece_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())]


class PieceCounter(dict):
    """Number of pieces of a word (with its start mark), computed when first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        super().__init__()
        self.pieces = ahocorasick.Automaton()
        scores = dict(vocabulary)
        for piece, score in scores.items():
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.single = {p for p in scores if len(p) == 1}
        # with a piece for every byte, an unknown character counts as its bytes
        self.bytes = all(f"<0x{b:02X}>" in scores for b in range(256))

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        n = self[word] = self.count(word)
        return n

    def count(self, word: str) -> int:
        ending: list[list] = [[] for _ in word]
        for last, piece in self.pieces.iter(word):
            ending[last].append(piece)
        best = [(0.0, 0, False)]  # up to each character: score, pieces, whether the last is unknown
        for end, matches in enumerate(ending, 1):
            score, length, pieces, unknown = float("-inf"), 0, 0, False
            for size, value in matches:
                before = best[end - size]
                total = before[0] + value
                if total > score or (total == score and size > length):
                    score, length, pieces = total, size, before[1] + 1
            if word[end - 1] not in self.single:
                before = best[end - 1]
                total = before[0] + self.unknown
                if total > score:
                    score, unknown = total, True
                    added = len(word[end - 1].encode()) if self.bytes else not before[2]  # a run of them is one piece
                    pieces = before[1] + added
            best.append((score, pieces, unknown))
        return best[-1][1]

    def of_text(self, text: str) -> tuple[int, int]:
        """Words and pieces of a text. Only the space, and the mark itself, start a word."""
        if not text:
            return 0, 0
        marked = text.replace(" ", WORD_START)
        words = marked.removeprefix(WORD_START).split(WORD_START)
        return len(words), sum(map(self.__getitem__, [WORD_START + w for w in words]))


_counters: dict[int, PieceCounter] = {}


def _counter(vocabulary: list[tuple[str, float]]) -> PieceCounter:
    """The counter of a vocabulary, kept for the tasks that follow in the same Python worker."""
    name = hash(tuple(vocabulary))
    if name not in _counters:
        _counters.clear()
        _counters[name] = PieceCounter(vocabulary)
    return _counters[name]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Characters, words and tokens of each document.

    Each row is counted where it is read. An empty or NULL text has none of
    either; repeated rows and NULL ids are counted like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts = [counter.of_text(t) for t in texts]
            yield record_batch(COUNTS, [batch.column(0), [len(t) for t in texts], *([c[k] for c in counts] for k in (0, 1))])

    return id_and_text(docs).mapInArrow(run, COUNTS)
