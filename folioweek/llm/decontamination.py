"""Benchmark questions in a corpus, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units of measure are replaced by
typed placeholders. Windows of template words are hashed and joined with those of the benchmark's
questions. Windows that lie alike in the document and in the question form one
occurrence; it counts if each value of the question stands for one value of the document
throughout, and enough of the question is there. All of it is DataFrame functions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of a window, and how many of them at least are words rather than placeholders.
WINDOW, LITERALS = 8, 4
# Share of a question's windows that an occurrence, or several, must hold.
MIN_COVERAGE = 0.3
# Benchmark windows that are sent to every executor at most; beyond it the join shuffles.
MAX_BROADCAST = 500_000

# Units of measure that are placeholders after a number.
UNITS = (
    "mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres mg g kg t lb lbs oz grams "
    "kilograms pounds ounces tons ml l liters litres gallons s min h sec seconds minutes hours days weeks months years "
    "percent dollars euros cents usd eur mph kmh watts volts degrees"
).split()
# Private characters that mark a word as a name or a unit.
_NAME, _UNIT = "\ue000", "\ue001"
# One that stands between sentences and lines.
_BREAK = "\ue002"


def _marked_words(text: Column) -> Column:
    """A text's words without punctuation; names (capitals inside a sentence) and units bear their mark."""
    text = F.regexp_replace(text, r"\s+", " ")
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})", _NAME)
    text = F.regexp_replace(text, rf"(?<=\p{{N}} )(?=(?i:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))", _UNIT)
    text = F.regexp_replace(text, r"(?<=\p{N})[.,](?=\p{N})", "")
    return F.split(F.trim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}{_NAME}{_UNIT}]+", " ")), " ")


def _placeholder(word: Column) -> Column:
    """What stands for a marked word in the template; NULL for one that stands for itself."""
    first = F.substring(word, 1, 1)
    return (
        F.when(first == _NAME, F.lit(_NAME)).when(first == _UNIT, F.lit(_UNIT)).when(first.between("0", "9"), F.lit("0"))
    )


def _plain(words: Column) -> Column:
    """Marked words without their marks."""
    return F.transform(words, lambda w: F.translate(w, _NAME + _UNIT, ""))


def _words_in_sentences(text: Column) -> Column:
    """A text's words, with a mark before and after each sentence or line."""
    text = F.regexp_replace(F.concat(F.lit("\n"), text, F.lit("\n")), r"(?<=\p{N})[.,](?=\p{N})", "")
    text = F.regexp_replace(F.lower(text), r"[.!?:;]+(?![\p{L}\p{N}])|[\r\n]+", _BREAK)
    text = F.regexp_replace(F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}{_BREAK}]+", " "), rf" ?{_BREAK}[ {_BREAK}]*", f" {_BREAK} ")
    return F.split(F.trim(text), " ")


def _windows(words: Column, size: int | Column, exact: bool = False) -> Column:
    """Hash of the template of each ``size`` words in a row, or of the words themselves."""
    hashes = F.transform(words, lambda w: F.xxhash64(w if exact else F.coalesce(_placeholder(w), w)))

    def of(h: Column) -> Column:
        starts = F.when(F.size(h) >= size, F.sequence(F.lit(1), F.size(h) - size + 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, size)))

    # a lambda's argument is computed once, where an outer expression would be for each window
    return F.element_at(F.transform(F.array(hashes), of), 1)


def _sized_windows(words: Column, size: int) -> Column:
    """Windows of words as they are, each with its place and size."""
    windows = F.coalesce(_windows(words, size, True), F.array().cast("array<long>"))
    return F.transform(windows, lambda w, at: F.struct(at.alias("at"), w.alias("window"), F.lit(size).alias("n")))


def benchmark_windows(items: DataFrame, size: int = WINDOW, literals: int = LITERALS) -> DataFrame:
    """The windows of each benchmark text, with their words and the number of windows of the text.

    Windows of little but placeholders tell nothing. Texts that have no others get windows of their words as they are (``kind`` is
    "exact"). Texts shorter than a window may occur in any running text by chance; they are one window with the sentences' ends
    ("whole"), so that only whole sentences or lines match.
    """
    text = F.coalesce("text", F.lit(""))
    words = items.where("item_id is not null").select("item_id", _marked_words(text).alias("words"), _words_in_sentences(text).alias("whole"))
    words = words.where(F.col("words")[0] != "")

    def cut(words: DataFrame, size: int | Column, kind: str) -> DataFrame:
        windows = words.select("item_id", "words", F.posexplode(_windows(F.col("words"), size, kind != "template")).alias("item_at", "window"))
        own = F.slice("words", F.col("item_at") + 1, size)
        return windows.select("item_id", "item_at", "window", own.alias("item_words"), F.lit(kind).alias("kind"))

    short = F.size("words") < size
    windows = cut(words.where(~short), size, "template").where(F.size(F.filter("item_words", lambda w: _placeholder(w).isNull())) >= literals)
    others = words.where(~short).join(windows.select("item_id").distinct(), "item_id", "left_anti")
    windows = windows.union(cut(others.select("item_id", _plain(F.col("words")).alias("words")), size, "exact"))
    windows = windows.union(cut(words.where(short).select("item_id", F.col("whole").alias("words")), F.size("words"), "whole"))
    totals = windows.groupBy("item_id").agg(F.count("*").alias("item_windows"))
    return windows.join(totals, "item_id")


def find_leaks(
    docs: DataFrame, items: DataFrame, size: int = WINDOW, literals: int = LITERALS, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Documents that hold a benchmark text: one row for each document and item.

    ``coverage`` is the share of the item's windows found, ``changed`` whether a number, name or unit differs. Items of fewer
    than ``size`` words are found where they are a whole sentence or line, and those of little but numbers, names and units where the
    words are the same.
    ``text_hash`` tells rows of one ``doc_id`` apart (repeated rows are one). Empty and NULL texts hold nothing; a NULL
    ``doc_id`` is kept as such. Without items there are no rows.
    """
    known = benchmark_windows(items, size, literals)
    counts = known.groupBy("kind", F.size("item_words").alias("size")).agg(F.count("*").alias("n")).collect()
    small = sum(c["n"] for c in counts) <= MAX_BROADCAST
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))

    def matches(words: Column, kind: str, sizes: list[int]) -> DataFrame:
        windows = docs.select("doc_id", "text_hash", words.alias("words"))
        if len(sizes) == 1:
            windows = windows.select("*", F.posexplode(_windows(F.col("words"), sizes[0], kind != "template")).alias("at", "window"), F.lit(sizes[0]).alias("n"))
        else:
            windows = windows.select("*", F.inline(F.flatten(F.array(*(_sized_windows(F.col("words"), n) for n in sizes)))))
        ours = F.slice("words", F.col("at") + 1, F.col("n"))
        wanted = known.where(F.col("kind") == kind)
        if small:
            found = windows.join(F.broadcast(wanted), "window").withColumn("ours", ours)
        else:  # only the window's own words are shuffled
            found = windows.withColumn("ours", ours).drop("words").join(wanted, "window")
        slots = F.filter(F.arrays_zip(F.col("item_words").alias("theirs"), "ours"), lambda w: _placeholder(w["theirs"]).isNotNull())
        shift = (F.col("at") - F.col("item_at")).alias("shift")
        return found.select("doc_id", "text_hash", "item_id", "item_windows", "item_at", shift, slots.alias("slots"))

    found = matches(_marked_words(F.col("text")), "template", [size])
    if any(c["kind"] == "exact" for c in counts):
        found = found.union(matches(_plain(_marked_words(F.col("text"))), "exact", [size]))
    if sizes := sorted(c["size"] for c in counts if c["kind"] == "whole"):
        found = found.union(matches(_words_in_sentences(F.col("text")), "whole", sizes))
    # an occurrence has no more windows than the item, which bounds what is gathered here
    keys = ["doc_id", "text_hash", "item_id", "item_windows"]
    occurrences = found.groupBy(*keys, "shift").agg(
        F.collect_set("item_at").alias("held"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    )
    values = F.size(F.array_distinct("slots.theirs"))
    consistent = occurrences.where(F.size("slots") == values)
    changed = F.exists("slots", lambda w: w["theirs"] != w["ours"])
    # a window that several occurrences hold counts once
    held = F.size(F.array_distinct(F.flatten(F.collect_set(F.sort_array("held")))))
    leaks = consistent.groupBy(*keys).agg((held / F.col("item_windows")).alias("coverage"), F.max(changed).alias("changed"))
    return leaks.where(F.col("coverage") >= min_coverage).select("doc_id", "text_hash", "item_id", "coverage", "changed")


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, as they are, without those that hold a benchmark text."""
    taken = {c.lower() for c in docs.columns}
    leak_id, leak_hash = (next(n for k in count() if (n := f"{name}{k}") not in taken) for name in ("leak_id", "leak_hash"))
    leaks = find_leaks(docs, items).select(F.col("doc_id").alias(leak_id), F.col("text_hash").alias(leak_hash)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(leak_id)) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col(leak_hash))
    return docs.join(leaks, same, "left_anti")
