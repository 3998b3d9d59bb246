"""Toxicity scores from a weighted lexicon learned from labelled documents.

The lexicon holds starts of words, and whole words. Texts are folded first, so that look-alike letters of other
alphabets and digits standing in for letters match what they imitate. An
Aho-Corasick automaton finds all of them in one pass; they count with
their weight, unless they lie in an exception phrase. The sum, set against the text's
length, gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log, log1p
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioweek.llm.batches import id_and_text, record_batch
from folioweek.llm.staging import stage

# Cyrillic and Greek letters, digits and signs, each with the Latin letter it is read as.
LOOK_ALIKES = {
    "а": "a", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "ѵ": "v", "ԁ": "d", "ԛ": "q", "ԝ": "w", "в": "b", "н": "h",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i",
    "l": "i",  # a 1 may stand for either, so the two are one letter here
}
# Innocent phrases with words that are often insults; a plural s may follow them.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "sore loser", "white trash bag")

# Labelled documents that the lexicon is learned from, at most.
MAX_SAMPLE = 12_000
# Letters of a stem, at most. Longer words are known by their start.
MAX_LETTERS = 40
# Least evidence for a stem, in units of log likelihood.
EVIDENCE = 14.0


def _fold_table() -> str:
    """The folded form of every character up to the end of the Cyrillic blocks, by code point."""
    lower = [c if len(c := chr(k).lower()) == 1 else chr(k) for k in range(0x530)]
    return "".join(LOOK_ALIKES.get(c, c) for c in lower)


_FOLDED = _fold_table()


def fold(text: str) -> str:
    """The text in lower case with look-alikes replaced, character by character."""
    return text.translate(_FOLDED)


_GAP = re.compile(r"[\W_]+")


def _spaced(text: str) -> str:
    """The folded text's words, with one space before, between and after them."""
    return _GAP.sub(" ", f" {fold(text)} ")


def _stems(text: str) -> dict[str, int]:
    """The starts of a text's words, and the words with a space at their end, each with a hash of the word that follows where it first occurs."""
    found: dict[str, int] = {}
    words = _spaced(text).split()
    for word, following in zip(words, [*words[1:], ""]):
        if word + " " not in found:
            context = crc32(following.encode("utf-8", "replace")) & 0xFFFF
            for stem in (*(word[:n] for n in range(1, min(len(word), MAX_LETTERS) + 1)), (word + " ")[: MAX_LETTERS + 1]):
                found.setdefault(stem, context)
    return found


@dataclass
class Lexicon:
    """Folded stems (those of whole words end in a space) with their weights, exception phrases, and how sums become scores."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    offset: float = -3.0
    slope: float = 3.0
    _matcher: object = field(default=None, repr=False)

    def _automaton(self):
        if self._matcher is None:
            import ahocorasick

            self._matcher = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                self._matcher.add_word(f" {stem}", (len(stem), weight))
            for phrase in map(_spaced, self.exceptions):
                starts = [k for k in range(len(phrase) - 1) if phrase[k] == " "]
                for ending in (" ", "s "):
                    self._matcher.add_word(phrase[:-1] + ending, (len(phrase) + len(ending) - 2, starts))
            self._matcher.make_automaton()
        return self._matcher

    def weight(self, text: str) -> float:
        """Summed weight of the stems in a text, set against its length."""
        hits, spared = {}, set()
        for last, (size, found) in self._automaton().iter(_spaced(text)) if self.weights else ():
            if isinstance(found, list):
                spared.update(last - size + k for k in found)
            else:  # of stems that start together, the longest counts
                hits[last - size] = found
        total = sum(w for at, w in hits.items() if at not in spared)
        return log1p(total * 1000 / (len(text) + 200))

    def score(self, text: str) -> float:
        """Probability of a toxic text, from 0 to 1."""
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.offset + self.slope * self.weight(text)))))


STEMS = T.StructType([T.StructField("stem", T.StringType()), T.StructField("context", T.IntegerType())])
WEIGHTS = T.StructType([T.StructField("weight", T.DoubleType()), T.StructField("toxic", T.IntegerType())])


def _stem_rows(keep: set[str] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = _stems(text)
                if keep is not None:
                    found = {s: c for s, c in found.items() if s in keep}
                yield record_batch(STEMS, [list(found), list(found.values())])

    return run


def _evidence(toxic: int, clean: int, share: float) -> float:
    """How much likelier the counts are if the stem marks toxic texts than if it doesn't."""
    n = toxic + clean
    return sum(k * log(k / (n * p)) for k, p in ((toxic, share), (clean, 1 - share)) if k)


def _calibrated(points: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic regression, drawn a little to 0 so that they stay finite."""
    x = np.stack([np.ones(len(points)), points], axis=1)
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        gradient = x.T @ (labels - p) - 0.05 * b
        b += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.05 * np.eye(2), gradient)
    return float(b[0]), float(max(b[1], 0))


def learn_lexicon(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_sample: int = MAX_SAMPLE) -> Lexicon:
    """A lexicon from documents labelled toxic (1) or not (0).

    ``usable`` restricts the labels (a condition on ``doc_id``). Of these, the ``max_sample`` first in
    a fixed random order are used, so what reaches the driver is bounded: stem counts and one number per document. A stem's
    support is the number of different words that follow it in toxic texts, so many copies of one text don't
    make a stem. Labels that are NULL, or those of no document, are left out; without labels the lexicon is empty.
    """
    labelled = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    if usable is not None:
        labelled = labelled.where(usable)
    drawn = labelled.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_sample)
    sample = stage(id_and_text(docs).join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "labelled")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    share = n.get(1, 0) / max(1, sum(n.values()))
    if not 0 < share < 1:
        return Lexicon({})

    least = max(2, int(EVIDENCE / -log(share)))
    toxic = sample.where("toxic = 1").select("text").mapInArrow(_stem_rows(None), STEMS)
    support = toxic.groupBy("stem").agg(F.count_distinct("context").alias("n")).where(F.col("n") >= least)
    support = {r["stem"]: r["n"] for r in support.collect()}  # as many as the sample has, at most
    clean = sample.where("toxic = 0").select("text").mapInArrow(_stem_rows(set(support)), STEMS)
    against = {r["stem"]: r["count"] for r in clean.groupBy("stem").count().collect()}

    odds = log(n[0] / n[1])
    weights = {}
    for stem, k in support.items():
        other = against.get(stem, 0)
        weight = log((k + 0.5) / (other + 0.5)) + odds
        if k / (k + other) > 0.8 and _evidence(k, other, share) >= EVIDENCE:
            weights[stem] = weight
    # a whole word counts only if longer words of the same start don't
    weights = {s: w for s, w in weights.items() if not (s.endswith(" ") and s[:-1] in weights)}
    # a longer stem that is as well supported says the same more exactly; one that is less so adds nothing
    for stem in sorted(weights, key=len, reverse=True):
        for n in range(len(stem) - 1, 0, -1):
            shorter = stem[:n]
            if stem in weights and shorter in weights:
                if support[stem] < 0.9 * support[shorter]:
                    del weights[stem]
                    break
                del weights[shorter]
    lexicon = Lexicon(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(WEIGHTS, [[lexicon.weight(t) for t in batch.column(0).to_pylist()], batch.column(1)])

    points = sample.mapInArrow(weigh, WEIGHTS).toPandas()
    lexicon.offset, lexicon.slope = _calibrated(points["weight"].to_numpy(), points["toxic"].to_numpy())
    lexicon._matcher = None
    return lexicon


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The score of a text column under a lexicon, from 0 to 1; NULL counts as an empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.score)

    return score(F.coalesce(text, F.lit("")))
