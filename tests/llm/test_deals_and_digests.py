"""Shards and fingerprints against plain versions that follow their definitions step by step."""

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from folioweek.llm import fingerprints, sharding


@pytest.mark.parametrize("shards", [1, 4, 7, 300])
def test_rows_are_dealt_by_their_share_of_the_source(spark, shards):
    rng = random.Random(shards)
    rows = [(k, rng.choice(["web", "web", "web", "web", "books", "", None])) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    draws = docs.select("doc_id", "source", F.xxhash64(F.lit(9), "doc_id", "source").alias("draw")).collect()
    in_order = []
    for source in {r.source for r in draws}:
        own = sorted((r for r in draws if r.source == source), key=lambda r: r.draw % 2**64)
        in_order += [(Fraction(2 * rank + 1, 2 * len(own)), source is not None, source or "", r.doc_id) for rank, r in enumerate(own)]
    expected, taken = {}, [0] * shards
    for place, (*_, doc_id) in enumerate(sorted(in_order)):
        shard = place * shards // len(rows)
        expected[doc_id] = (shard, taken[shard])
        taken[shard] += 1
    got = sharding.shard_by_mixture(docs, shards, seed=9).select("row.doc_id", "shard", "slot").collect()
    assert len(got) == len(rows) and {r.doc_id: (r.shard, r.slot) for r in got} == expected


def plain_codes(text):
    """Quartile of each bucket's count, from triplets counted one by one."""
    counts = [0] * fingerprints.BUCKETS
    for start in range(len(text)):
        for k, offsets in enumerate(fingerprints.TRIPLETS):
            if start + offsets[2] < len(text):
                x, y, z = (text[start + o] for o in offsets)
                h = ((k << 24) + (x << 16 | y << 8 | z)) * 0x9E3779B1 % 2**32
                counts[((h ^ h >> 15) * 0x85EBCA6B % 2**32) >> 22] += 1
    ranks = sorted(counts)
    limits = [ranks[len(ranks) * q // 4 - 1] for q in (1, 2, 3)]
    return [sum(c > limit for limit in limits) for c in counts]


def test_digests_hold_quartiles_and_length():
    rng = random.Random(8)
    texts = [b"", b"a", b"abcdefg", b"abcdefgh", bytes(range(256)), b"ab" * 4000, *(rng.randbytes(n) for n in (9, 500, 3000, 20_000))]
    codes, digests = [plain_codes(t) for t in texts], [fingerprints.digest(t) for t in texts]
    for text, own, digest in zip(texts, codes, digests, strict=True):
        assert [b >> s & 3 for b in digest[1:] for s in (6, 4, 2, 0)] == own
        assert digest[0] == math.floor(math.log(len(text) + 1, 1.5))
    for (a, x), (b, y) in itertools.combinations(zip(codes, digests), 2):
        steps = sum(abs(p - q) for p, q in zip(a, b)) + min(abs(x[0] - y[0]), 12)
        assert fingerprints.likeness(x, y) == fingerprints.likeness(y, x) == pytest.approx(1 - steps / (3 * 1024 + 12))
