"""Phrases against a plain count of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import pytest

from folioweek.llm import collocations
from folioweek.llm.collocations import mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, covered, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        best = []
        for p, a in phrases.items():
            if 100 * longer[p] < covered * a:
                cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def made_up_rows():
    """Made-up texts with common words, fixed phrases and odd rows."""
    r = random.Random(3)
    words = ["the", "The", "of", "a", "ñandú", "x\x1cy", "1st", "<b>", " ", "é"]
    fixed = ["new york city hall", "of the", "ping pong ping pong", "bona fide"]
    rows = []
    for _ in range(300):
        parts = [r.choice(words + fixed) for _ in range(r.randint(0, 40))]
        rows.append((r.choice(["en", "en", "en", None, "fr"]), "".join(p + r.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for p in parts)))
    return [*rows, rows[0], ("en", None), (None, ""), ("en", "..!"), ("de", "solo"), ("en", "la " * 5000)]


@pytest.mark.parametrize("load", [collocations.LOAD, 40])
def test_phrases_match_brute_force(spark, monkeypatch, load):
    """With a small load per task, common phrases are spread over several."""
    monkeypatch.setattr(collocations, "LOAD", load)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 7) for row in rows], "lang string, text string, ids int").repartition(3)
    for least, covered, top in ((5, 80, 20), (2, 100, 5000)):
        got = sorted(tuple(r) for r in mine_phrases(docs, least, covered, top).collect())
        assert got == brute_force(rows, least, covered, top)
        assert len(got) > 30


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert mine_phrases(docs).collect() == mine_phrases(docs.where("false")).collect() == []
