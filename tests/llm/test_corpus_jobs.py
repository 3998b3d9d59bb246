"""Corpus jobs against brute-force versions, on small made-up texts with odd rows."""

import hashlib
import itertools
import math
import os
import random
import re
import textwrap
import zlib
from math import floor

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from folioweek.llm import decontamination, fingerprints, licences, packing, repeats, sharding, simhash, token_archive, token_counts, toxicity
from folioweek.llm.encoding import encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, slot int, row string"


def sentences(rng, n):
    parts = "an be ci do er fu gi ha in jo ka lé mu ño".split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) + rng.choice(["", "", "", ".", ",", "\n"]) for _ in range(n))


def texts():
    """Invented texts: copies, near copies, a shared passage, a loop, empty, NULL and very short ones."""
    rng = random.Random(5)
    base = [sentences(rng, rng.randint(1, 300)) for _ in range(40)]
    passage = sentences(rng, 60)
    near = base[3] + " addendum"
    return [
        *base, base[3], base[3], near, base[7][:50] + passage + base[8], passage + passage, base[9] + passage[10:],
        "la " * 500, "x" * 400, "", None, "   ", "A", "ß中文 ½ <|endoftext|> 'll", "a" * 99, "b" * 100, "b" * 101,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids with gaps and one NULL, one row given twice, and columns named like results."""
    rows = [(None if k == 17 else 3 * k, t, "en", "abc"[k % 7 % 3] if k != 5 else None, None, "s", k, "r") for k, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[12]], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def in_order(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_token_counts_equal_the_library(docs, none):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    few = [("<unk>", 0.0), ("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("ba", -4.0), ("▁a", -5.0), ("n", -1.5), ("an", -3.5)]
    for pieces in (vocabulary, few):
        library = Tokenizer(models.Unigram(pieces, 0, pieces is vocabulary))
        library.pre_tokenizer = pre_tokenizers.Metaspace()
        got = {(r.doc_id, r.n_chars): r.n_tokens for r in token_counts.count_tokens(docs, pieces).collect()}
        for doc_id, text in in_order(docs):
            assert got[doc_id, len(text)] == len(library.encode(text, add_special_tokens=False).ids), text[:80]
    assert token_counts.count_tokens(none, few).count() == 0


def test_shards_hold_the_mixture(docs, none):
    rows = sharding.shard_by_mixture(docs, 4).select("row.doc_id", "row.source", "shard", "slot").collect()
    assert sorted((r.doc_id or -1) for r in rows) == sorted((r.doc_id or -1) for r in docs.collect())
    shards = [[r for r in rows if r.shard == k] for k in range(4)]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    for shard in shards:
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
    for source in ("a", "b", "c"):
        counts = [sum(r.source == source for r in shard) for shard in shards]
        assert max(counts) - min(counts) <= 2
    assert sharding.shard_by_mixture(none, 4).count() == 0


def test_written_shards_read_back(docs, tmp_path, spark):
    sharding.write_shards(sharding.shard_by_mixture(docs.select("doc_id", "text", "source"), 3), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 3


def test_fingerprints_follow_documents_and_their_edits(docs, none):
    got = fingerprints.compare_with_edits(docs).collect()
    order = in_order(docs)
    by_key = {(r.doc_id, r.edited_sha256): r for r in got}
    assert len(got) == len(order)
    for (doc_id, text), (_, following) in zip(order, [*order[1:], order[0]]):
        half = floor(len(text) / 2)
        edited = (text[: len(text) - half] + following[:half]).encode()
        row = by_key[doc_id, hashlib.sha256(edited).hexdigest()]
        own, changed, other = (fingerprints.digest(x) for x in (text.encode(), edited, following.encode()))
        assert (row.n_chars, row.fingerprint, row.edited_fingerprint) == (len(text), own.hex(), changed.hex())
        assert row.near_edited == fingerprints.likeness(own, changed) and row.near_next == fingerprints.likeness(own, other)
    assert fingerprints.likeness(own, own) == 1.0
    assert fingerprints.compare_with_edits(none).count() == 0
    assert fingerprints.fingerprint(docs).count() == len(order)


def test_likeness_tells_edits_from_other_texts():
    rng = random.Random(1)
    won = 0
    for _ in range(50):
        a, b = sentences(rng, 300), sentences(rng, 300)
        edited = a[: len(a) // 2] + b[: len(a) // 2]
        mark = fingerprints.digest(a.encode())
        won += fingerprints.likeness(mark, fingerprints.digest(edited.encode())) > fingerprints.likeness(mark, fingerprints.digest(b.encode()))
    assert won >= 48


def without_repeats(rows, length=100):
    seen, out = set(), {}
    for doc_id, text in rows:
        body = text.encode()
        gone = np.zeros(len(body), bool)
        for k in range(len(body) - length + 1):
            if body[k : k + length] in seen:
                gone[k : k + length] = True
            seen.add(body[k : k + length])
        out[doc_id, text] = bytes(np.frombuffer(body, np.uint8)[~gone])
    return out


@pytest.mark.parametrize("stretches", [4096, 1])
def test_repeats_are_cut_to_the_byte(docs, none, stretches, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_STRETCHES", stretches)
    rows = sorted(set(in_order(docs)), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))  # a row given twice is one document
    expected = without_repeats(rows)
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        text = r.row.text or ""
        assert bytes(r.kept) == expected[r.row.doc_id, text], text[:60]
        spans = [(s.start, s.end) for s in r.removed]
        assert all(a[1] < b[0] for a, b in itertools.pairwise(spans))
        assert sum(b - a for a, b in spans) == len(text.encode()) - len(r.kept)
    assert repeats.remove_repeats(none).count() == 0


def test_rows_of_one_id_with_one_checksum_keep_their_text(spark):
    seen, rng = {}, random.Random(11)
    while True:  # two made-up texts that a checksum of 32 bits can't tell apart
        text = f"{rng.getrandbits(64):x} " * 20
        other = seen.setdefault(zlib.crc32(text.encode()), text)
        if other != text:
            break
    for doc_id in (7, None):
        rows = [(doc_id, text), (doc_id, other), (doc_id, other)]
        got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        expected = without_repeats(sorted({(doc_id, t) for _, t in rows}))
        assert [len(r.kept) for r in got] == [len(expected[doc_id, r.row.text]) for r in got]


def test_common_substrings_change_no_result(spark, docs, monkeypatch):
    plain = sorted((str(r.row), r.kept) for r in repeats.remove_repeats(docs).collect())
    monkeypatch.setattr(repeats, "_common_substrings", lambda texts, documents: np.arange(repeats.SLOTS) % 3 == 0)
    assert sorted((str(r.row), r.kept) for r in repeats.remove_repeats(docs).collect()) == plain


def test_suffix_array_and_repeat_groups():
    rng = random.Random(3)
    for _ in range(30):
        strings = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(4)]
        symbols = np.array([x for s in strings for x in [*(ord(c) + 1 for c in s), 0]], np.uint16)
        order, common = repeats.suffix_array(symbols, 40)
        text = "\0".join(strings) + "\0"
        suffixes = [text[i:].split("\0")[0] for i in order]
        assert suffixes == sorted(suffixes)
        assert common[1:].tolist() == [len(os.path.commonprefix(p)) for p in itertools.pairwise(suffixes)]
        before = np.concatenate([[0], symbols[:-1]]).astype(int)
        before[symbols[np.arange(len(symbols)) - 1] == 0] = 500 + np.flatnonzero(symbols[np.arange(len(symbols)) - 1] == 0)
        groups = {}
        for length, lo, hi, first, _ in repeats.maximal_repeats(order, common, before, np.arange(len(symbols)), 5):
            places = sorted(order[lo:hi].tolist())
            groups[text[places[0] : places[0] + length]] = places
            assert first == places[0]
        expected = {}
        for s in {s[i:j] for s in strings for i in range(len(s)) for j in range(i + 5, len(s) + 1)}:
            places = [m.start() for m in re.finditer(f"(?={s})", text)]
            left, right = ({text[p + d] if text[p + d] != "\0" else p for p in places} if d else {text[p - 1] if p and text[p - 1] != "\0" else -p - 1 for p in places} for d in (0, len(s)))
            if len(places) > 1 and len(left) > 1 and len(right) > 1:
                expected[s] = places
        assert groups == expected


def test_benchmark_leaks_are_found_when_changed(spark, docs, none):
    question = "A farmer named {} sells {} apples at the market every day and keeps {} {} for the pigs of {}, how many are left after a week?"
    items = spark.createDataFrame(
        [(1, question.format("Anna", 12, "3.5", "kg", "Anna")), (2, "too short"), (3, None), (None, "x")], "item_id long, text string"
    )
    rng = random.Random(2)
    pad = sentences(rng, 40)
    planted = [
        (1001, pad + " " + question.format("Anna", 12, "3.5", "kg", "Anna") + " " + pad, False),
        (1002, question.format("Boris", 40, "7", "pounds", "Boris").replace(" ", "\n "), True),
        (1003, question.format("Boris", 40, "7", "pounds", "Clara"), None),  # one name stands for two
        (1004, pad, None),
    ]
    rows = spark.createDataFrame([(i, t) for i, t, _ in planted], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(rows).union(rows.limit(1))
    got = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_leaks(rows, items).collect()}
    assert got == {(i, 1): c for i, _, c in planted if c is not None}
    left = decontamination.remove_leaks(rows, items)
    assert left.columns == rows.columns and left.count() == rows.count() - 3
    assert decontamination.find_leaks(none, items).count() == 0
    assert decontamination.find_leaks(rows, items.where("false")).count() == 0


def test_a_repeated_phrase_covers_its_windows_once(spark):
    words = [a + b for a in "ba ce di fo gu ha je".split() for b in "kal lem min nor pus sat tev".split()][:47]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    rows = [(1, ". ".join([" ".join(words[:8])] * 12)), (2, " ".join(words[:20]) + " and " + " ".join(words[10:30]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.coverage for r in decontamination.find_leaks(docs, items, min_coverage=0.0).collect()}
    assert got == {1: 1 / 40, 2: (13 + 10) / 40}
    assert [r.doc_id for r in decontamination.remove_leaks(docs, items).collect()] == [1]


def test_short_and_numeric_benchmark_texts_are_found_word_for_word(spark):
    items = [(1, "What is the capital of France?"), (2, "12 + 7 - 3 * 5 + 81 - 4 * 9 + 6 = 71"), (3, "?!"), (4, "Name Oslo.")]
    items = spark.createDataFrame(items, "item_id long, text string")
    rows = [
        (1, "They asked: what is the capital of France? Nobody knew."), (2, "What is the capital of Spain?"), (3, ""), (4, "Oslo"),
        (5, "Solve 12 + 7 - 3 * 5 + 81 - 4 * 9 + 6 = 71 now"), (6, "Solve 13 + 8 - 4 * 6 + 82 - 5 * 7 + 9 = 72 now"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.coverage, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 1, 1.0, False), (5, 2, 1.0, False)}


def test_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(40):
        ends = sorted(rng.sample(range(1, 60), 20))
        ends = [e for k, e in enumerate(ends)]
        size = max(b - a for a, b in itertools.pairwise([0, *ends])) + rng.randint(0, 6)
        penalties = [float(rng.randint(0, 5)) for _ in ends]

        def cost(cuts):
            return sum(size - (b - a) for a, b in itertools.pairwise([0, *cuts])) + sum(penalties[ends.index(c)] for c in cuts)

        best = {0: 0.0}
        for end, penalty in zip(ends, penalties):
            best[end] = min(c + size - (end - i) + penalty for i, c in best.items() if end - i <= size)
        cuts = packing.best_cuts(ends, penalties, size)
        assert all(b - a <= size for a, b in itertools.pairwise([0, *cuts]))
        assert cost(cuts) == best[ends[-1]]


@pytest.mark.parametrize("window", [1 << 20, 100])
def test_packed_pieces_hold_every_id_once(docs, none, window, monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    monkeypatch.setattr(packing, "WINDOW", window)
    # run in this process, so that the window above holds
    pieces = packing.pack(docs.coalesce(1), path, size=128).collect()
    library = encoder(path).tokenizer
    expected = sorted((d or -1, tuple(library.encode(t, add_special_tokens=False).ids) + (0,)) for d, t in in_order(docs))
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids.setdefault((p.doc_id or -1, p.doc_tokens), []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    total = sum(len(x) for _, x in expected)
    assert sum(p.length for p in pieces) == total
    for doc_id, own in expected:
        parts = ids[doc_id, len(own)]
        assert {x for s, part in parts for x in enumerate(part, s)} == set(enumerate(own))
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 128 and total >= 0.9 * 128 * (len(sequences) - 1)
    assert packing.pack(none, path).count() == 0


def test_archive_returns_every_document(docs, none, spark, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    token_archive.write_archive(docs, str(tmp_path / "a"), path)
    got = sorted((r.start, r.doc_id, r.n_tokens, bytes(r.ids)) for r in token_archive.read_documents(spark, str(tmp_path / "a"), docs).collect())
    library, start, expected = encoder(path).tokenizer, 0, []
    for doc_id, text in in_order(docs):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        expected.append((start, doc_id, len(ids), ids.tobytes()))
        start += len(ids)
    assert got == expected
    wanted = spark.createDataFrame([(6,), (7,), (999999,)], "doc_id long")
    assert [r.key for r in token_archive.lookup(spark, str(tmp_path / "a"), wanted).collect()] == [6]
    token_archive.write_archive(none, str(tmp_path / "b"), path)
    assert token_archive.read_documents(spark, str(tmp_path / "b"), docs).count() == 0


def test_archive_spreads_a_key_over_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_archive, "SHARD_BYTES", 100)
    rows = [(k, f"text {k}") for k in range(20)] + [(i, f"copy {k} of many") for i in (7, None) for k in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path, archive = tokenizer_file("word_bpe_49k.json"), str(tmp_path / "a")
    token_archive.write_archive(docs, archive, path)
    assert spark.read.parquet(f"{archive}/shards").agg(F.max(F.octet_length("ids"))).first()[0] < 200
    library, start, expected = encoder(path).tokenizer, 0, []
    for doc_id, text in in_order(docs):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        expected.append((start, doc_id, ids.tobytes()))
        start += len(ids)
    assert sorted((r.start, r.doc_id, bytes(r.ids)) for r in token_archive.read_documents(spark, archive, docs).collect()) == expected


def test_fetching_a_document_reads_its_bucket_and_shards_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_archive, "BUCKET_KEYS", 20)
    monkeypatch.setattr(token_archive, "SHARD_BYTES", 100)
    rows = [(k, f"text {k}") for k in range(400)] + [(i, f"copy {k} of many") for i in (7, None) for k in range(60)]
    docs, archive = spark.createDataFrame(rows, "doc_id long, text string"), tmp_path / "a"
    token_archive.write_archive(docs, str(archive), tokenizer_file("word_bpe_49k.json"))
    stored = token_archive.read_documents(spark, str(archive), docs).collect()
    for keys in ([7], [None, 399, 12345], [3, 3, 250], [], [12345]):
        got = sorted((r.doc_id or -1, r.n_tokens, bytes(r.ids)) for r in token_archive.fetch(spark, str(archive), keys).collect())
        assert got == sorted((r.doc_id or -1, r.n_tokens, bytes(r.ids)) for r in stored if r.doc_id in keys)
    for table in ("index", "shards"):
        files = [pq.ParquetFile(f).metadata for f in (archive / table).glob("*.parquet")]
        assert all(f.num_row_groups == f.num_rows for f in files) and sum(f.num_rows for f in files) > 15
    (place,) = token_archive.lookup(spark, str(archive), docs.where("doc_id = 250")).collect()
    for other in (archive / "shards").glob("part-*.parquet"):
        if not other.name.startswith(f"part-{place.slice:05d}-"):
            other.write_bytes(b"unreadable")
    assert token_archive.fetch(spark, str(archive), [250]).count() == 1
    monkeypatch.undo()
    token_archive.write_archive(docs.where("doc_id = 3"), str(tmp_path / "b"), tokenizer_file("word_bpe_49k.json"))
    assert [[r.doc_id for r in token_archive.fetch(spark, str(tmp_path / "b"), [k]).collect()] for k in (3, 4)] == [[3], []]


def test_cuts_keep_the_replacement_characters_of_the_source(spark):
    passage = "".join(random.Random(3).choices("abcdefghij ", k=150))
    rows = [(1, "é" + passage + "é"), (2, "a \ufffd b " + passage + "è c")]  # é and è share their first byte
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got == {1: (rows[0][1], 152), 2: ("a \ufffd b  c", 8)}


def test_perfect_hash_is_minimal():
    for n in (1, 2, 5, 1000, 5000):
        keys = np.random.default_rng(n).choice(1 << 40, n, replace=False).astype(np.uint64)
        assert sorted(token_archive.slots(keys, token_archive.perfect_seeds(keys), n)) == list(range(n))


@pytest.mark.parametrize("most", [decontamination.MAX_BROADCAST, 0])
def test_short_items_fill_a_sentence_or_line(spark, monkeypatch, most):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST", most)
    items = spark.createDataFrame([(1, "Yes"), (2, "What is it?"), (3, "one two three four five six seven eight nine")], "item_id long, text string")
    rows = [
        (1, "He said yes to all of it."), (2, "Nobody knew what is it about."), (3, "Is it true? Yes. I think so"), (4, "a table\n yes \nand more"),
        (5, "Well: what is it?"), (6, "So one two three four five six seven eight nine ten"), (7, None),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, leak_id int")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(3, 1), (4, 1), (5, 2), (6, 3)}
    assert sorted(r.doc_id for r in decontamination.remove_leaks(docs, items).collect()) == [1, 2, 7]


def test_licences_are_read_from_sentences(spark, none):
    mit = licences.SENTENCES["mit-grant"] + "\n\n" + licences.SENTENCES["mit-notice"].upper()
    rows = [
        (1, "Some text. Released under  the MIT License.", ["MIT"]),
        (2, mit, ["MIT"]),
        (3, licences.SENTENCES["mit-notice"] + " " + licences.SENTENCES["mit-grant"], []),  # not in order
        (4, "Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
        (5, None, []), (6, "", []), (None, "We never mention a licence.", []),
    ]
    docs = spark.createDataFrame([(a, b) for a, b, _ in rows], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.find_licences(docs).collect()} == {a: c for a, _, c in rows}
    assert licences.find_licences(none).count() == 0


def test_licence_lines_are_found_below_any_line(spark):
    rows = [
        (1, "| a | b |\n| 1 | 2 |\nReleased under the MIT License.\nmore", ["MIT"]),
        (2, "A heading\r\n# Licensed under the Apache\r\n# License, Version 2.0.\r\n", ["Apache-2.0"]),
        (3, "Not everything is released under the MIT License.", []),
    ]
    docs = spark.createDataFrame([(a, b) for a, b, _ in rows], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.find_licences(docs).collect()} == {a: c for a, _, c in rows}


def test_every_licence_rule_finds_its_notice(spark):
    rows = [(k, " ".join(licences.SENTENCES[i] for i in ids)) for k, (_, ids) in enumerate(licences.RULES)]
    rows += [(100 + k, "Title\n" + textwrap.fill(text, 40, initial_indent=" * ", subsequent_indent=" * ")) for k, text in rows]
    got = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, (name, ids) in enumerate(licences.RULES):
        for row in (got[k], got[100 + k]):
            assert row.licences == [name] and row.sentence_ids == list(ids)


def test_real_notices_state_one_licence(spark):
    bsd = [licences.SENTENCES[i] for i in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")]
    rows = [
        (1, "Copyright (c) 2020, Example Inc. All rights reserved.\n" + "\n * ".join(bsd).format("Example Inc."), ["BSD-3-Clause"]),
        (2, "This project is licensed under the MIT License. See LICENSE.", ["MIT"]),
        (3, "// SPDX-License-Identifier: MIT\nint main;", ["MIT"]),
        (4, "# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        (5, licences.SENTENCES["lgpl2-grant"].format("library"), ["LGPL-2.1"]),
        (6, "All rights reserved.", ["all rights reserved"]),
    ]
    docs = spark.createDataFrame([(a, b) for a, b, _ in rows], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.find_licences(docs).collect()} == {a: c for a, _, c in rows}


def slow_simhash(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("part", [4096, 2])
def test_near_duplicates_form_components(docs, none, part, monkeypatch):
    monkeypatch.setattr(simhash, "PART", part)
    rows = [(r.doc_id, slow_simhash(r.text or "", 4)) for r in docs.collect()]
    parent = {m: m for _, m in rows}

    def root(m):
        while parent[m] != m:
            m = parent[m]
        return m

    for a, b in itertools.combinations(parent, 2):
        if (a ^ b).bit_count() <= 4:
            parent[root(a)] = root(b)
    least = {}
    for d, m in rows:
        if d is not None:
            least[root(m)] = min(d, least.get(root(m), d))
    got = simhash.near_duplicates(docs).collect()
    expected = [(d, m, least.get(root(m))) for d, m in rows]
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=str) == sorted(expected, key=str)
    assert simhash.near_duplicates(none).count() == 0
    kept = simhash.representatives(docs)
    assert kept.columns == docs.columns
    assert {slow_simhash(r.text or "", 4) for r in kept.collect()} <= set(parent) and kept.count() == len({root(m) for m in parent})


def test_chains_of_close_fingerprints_are_one_component(spark):
    """Every pair within the radius is linked, under each choice of blocks."""
    rng = random.Random(6)
    marks = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(200):
        mark = rng.choice(marks)
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            mark ^= 1 << bit
        marks.append(mark)
    for n in (1, 10**8, 10**11):
        masks = simhash.block_masks(n, 4)
        for a, b in itertools.combinations(marks, 2):
            if (a ^ b).bit_count() <= 4:
                assert any(a & m == b & m for m in masks)
    ordered = np.array(sorted(marks, key=int.bit_count), np.uint64)
    found = {(int(ordered[i]), int(ordered[j])) for x, y in simhash.close_pairs(ordered, ordered, 4) for i, j in zip(x, y)}
    assert {frozenset(p) for p in found if p[0] != p[1]} == {frozenset(p) for p in itertools.combinations(set(marks), 2) if (p[0] ^ p[1]).bit_count() <= 4}


def test_toxicity_is_learned_and_held_out(spark, none):
    rng = random.Random(8)
    insults = ["blargh", "snurk", "gromple"]  # invented insults for the test
    rows = []
    for k in range(900):
        text, toxic = sentences(rng, rng.randint(20, 200)), k % 6 == 0
        if toxic:
            words = text.split(" ")
            for _ in range(len(words) // 25 + 1):
                words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", "s", "ing"]))
            text = " ".join(words)
        rows.append((k, text, int(toxic)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = F.col("doc_id") % 3 == 1
    lexicon = toxicity.learn_lexicon(data.select("doc_id", "text"), data.select("doc_id", "toxic"), ~held_out)
    scored = data.where(held_out).withColumn("score", toxicity.toxicity(F.col("text"), lexicon)).collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in scored) >= 0.98 * len(scored)
    clean = sentences(rng, 30)
    assert lexicon.score(clean + " snurk gromple") == lexicon.score(clean + " 5nurk grоmp1e") > 0.7  # a Cyrillic o, and digits
    spared = toxicity.Lexicon(lexicon.weights, ("snurk bag",), lexicon.offset, lexicon.slope)
    assert spared.score(clean + " snurk bag") == lexicon.score(clean + " other bag")
    empty = toxicity.learn_lexicon(none, data.select("doc_id", "toxic"))
    assert not empty.weights and 0 <= empty.score("") <= 1
    scores = spark.createDataFrame([(None,), ("",), ("a" * 10**6,)], "text string").select(toxicity.toxicity(F.col("text"), lexicon))
    assert all(0 <= r[0] < 0.7 for r in scores.collect())


def test_toxicity_counts_the_longest_stem_of_each_word():
    weights = {"sno": 1.0, "snork": 2.0, "bla ": 3.0, "x": 0.5}  # invented insults for the test
    lexicon = toxicity.Lexicon(weights, ("snork can", "old bla"))

    def expected(text):
        words = re.findall(r"[^\W_]+", toxicity.fold(text))
        spared = set()
        for k, pair in enumerate(itertools.pairwise(words)):
            if pair[0] + " " + pair[1].rstrip("s") in ("snork can", "oid bia") or pair in (("snork", "can"), ("oid", "bia")):
                spared |= {k, k + 1}
        total = 0
        for k, word in enumerate(words):
            known = [s for s in map(toxicity.fold, weights) if (word + " ").startswith(s)]
            if known and k not in spared:
                total += {toxicity.fold(s): w for s, w in weights.items()}[max(known, key=len)]
        return math.log1p(total * 1000 / (len(text) + 200))

    lexicon.weights = {toxicity.fold(s): w for s, w in weights.items()}
    rng = random.Random(4)
    words = ["snork", "snorkel", "sno", "bla", "blah", "can", "cans", "cannot", "old", "x", "5nork", "snоrk", "ok"]
    for _ in range(500):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "-", ", ", "_", "’"]) for _ in range(rng.randint(0, 12)))
        assert lexicon.weight(text) == pytest.approx(expected(text)), text


def test_short_insults_are_learned_as_words(spark):
    rng = random.Random(6)
    rows = []
    for k in range(400):
        text = sentences(rng, 40) + " zub" + rng.choice("aeiou") + "n " + sentences(rng, 5)  # harmless words with the same start
        rows.append((k, text.replace(" ", " zub ", 6) if k % 4 == 0 else text, int(k % 4 == 0)))  # an invented insult
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert "zub " in toxicity.learn_lexicon(data.select("doc_id", "text"), data.select("doc_id", "toxic")).weights


def test_word_memory_gives_the_library_ids():
    rng = random.Random(9)
    signs = "aBé ñ'sStTll\n\t\x0b\x1c\x85\xa0 0²9½ßİıŁ!?.#_ºſ中́"
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        words = encoder(tokenizer_file(name))
        for _ in range(2000):
            text = "".join(rng.choices(signs, k=rng.randint(0, 25)))
            assert words.encode(text) == words.whole(text), text
    assert zlib.crc32(words.encode("")) == 0
