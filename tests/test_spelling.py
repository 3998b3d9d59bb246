"""Edit distances against a search that tries every step."""

import itertools

from folioweek.operators.spelling import edit_distance, ticker_suggestions
from tests.conftest import POS_COLS, QUOTE_COLS, lot, week_quotes


def one_step(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)
        if i + 1 < len(word):
            yield word[:i] + word[i + 1] + word[i] + word[i + 2 :]


def test_edit_distance_is_the_fewest_steps():
    words = ["".join(w) for n in range(4) for w in itertools.product("abc", repeat=n)]
    for start in words:
        steps, reached = {start: 0}, [start]
        for n in (1, 2, 3):
            reached = [w for w in {x for r in reached for x in one_step(r, "abc")} if steps.setdefault(w, n) == n]
        assert all(edit_distance(start, w) == steps.get(w, 4) for w in words)


def test_suggestions_are_the_nearest_quoted_tickers(spark):
    quotes = spark.createDataFrame([q for s in ("ABCD3.SA", "ABCD4.SA", "XYZW11.SA", "^BVSP") for q in week_quotes(s, 1, 2)], QUOTE_COLS)
    lots = [lot(1, "BDR", t, 1.0) for t in ("ABCD3", " abdc3", "ABCD", "ABCD", "XYZW11.SA", "CDB-123456", None, "", "ZXYW1")]
    got = {tuple(r) for r in ticker_suggestions(spark.createDataFrame(lots, POS_COLS), quotes).collect()}
    assert got == {(" abdc3", "ABCD3", 1, 1), ("ABCD", "ABCD3", 1, 2), ("ABCD", "ABCD4", 1, 2), ("XYZW11.SA", "XYZW11", 0, 1)}
