"""Runs against a search that tries every period at every word."""

import random

import pytest

from folioweek.llm.periodic_runs import _search_texts, find_runs


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if j > i and length >= max(6, 4 * period):
                found.setdefault((i, length), period)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def random_text(r):
    """Made-up words, many of them in repeated stretches."""
    words = []
    for _ in range(r.randint(0, 6)):
        unit = [b"%d" % r.randint(0, r.choice([1, 2, 5, 50])) for _ in range(r.randint(1, 12))]
        words += unit * r.choice([1, 1, 2, 3, 4, 5, 9])
        words = words[: len(words) - r.randint(0, 3)]
    return words


def test_random_texts_match_brute_force():
    r = random.Random(5)
    for _ in range(500):
        texts = [random_text(r) for _ in range(r.randint(1, 6))]
        assert _search_texts(texts) == [brute_force(t) for t in texts]


def test_long_loops_are_one_run():
    assert _search_texts([[b"a"] * 50_000]) == [[(0, 50_000, 1)]]
    assert _search_texts([[b"a", b"b", b"c"] * 20_000]) == [[(0, 60_000, 3)]]


@pytest.fixture
def docs(spark):
    # texts made up for the test
    rows = [(1, "so it goes on " + "and on " * 9 + "until now", "x"), (1, None, "x"), (None, "", None), (2, "no\x0bno no\tno no  no", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, `runs` string").withColumnRenamed("runs", "runs.n_words")


def test_rows_keep_their_columns_and_texts_one_period(docs):
    rows = {(r["row"]["doc_id"], r["n_words"]): r for r in find_runs(docs).collect()}
    assert set(rows) == {(1, 24), (1, 0), (None, 0), (2, 6)}
    looped = rows[1, 24]
    assert [tuple(r) for r in looped["runs"]] == [(3, 19, 2)] and looped["collapsed"] == "so it goes on and until now"
    assert looped["row"]["runs.n_words"] == "x"
    assert [tuple(r) for r in rows[2, 6]["runs"]] == [(0, 6, 1)] and rows[2, 6]["collapsed"] == "no"
    assert rows[None, 0]["runs"] == [] and rows[None, 0]["collapsed"] == ""


def test_empty_table(docs):
    assert find_runs(docs.where("false")).collect() == []
