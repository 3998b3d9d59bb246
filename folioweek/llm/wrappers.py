"""The main text of web pages, by a wrapper inferred for each host.

Pages of one host come from few templates. A wrapper is a regular expression over a page's tokens (tags and texts) without
alternatives: it starts as the first page and is aligned with one page after the other. Where texts differ, it gets a slot. Where
tags differ, it gets a repeated group, if what is unexpected was there before, or an optional one. Tasks infer
wrappers from their own pages; then those of a host are aligned with each other in the same way, first a few at a time.

A finished wrapper tells which of its slots hold the main text: those in the article, if there is one, else those that
differ from page to page and are not links. Each page is then read along its host's wrapper.

A wrapper is a list of entries ``[repeated, optional, contents]``. ``contents`` names what may stand there: an element's label, with the
list of entries in it, or ``""`` for a text, with its checksum (None for a slot), its characters, how many of them are links, and how many texts it stands for.
A single page has the same form.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from itertools import chain
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioweek.llm.batches import record_batch, share_imports
from folioweek.llm.staging import stage

# Elements that are no part of the text, with all that is in them.
_HIDDEN = "script|style|template|noscript|iframe|object|svg|math|canvas|video|audio|select|textarea|button|title"
_ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>|<[!?/][^>]*+>",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Elements within a line of text; those without a closing tag that hold no text; and those that end another one before them.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("html head body br hr meta link base col source track area embed param".split())
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
# Elements, and words in their names, that mark what surrounds a text; and words that mark the text itself.
_AROUND = frozenset("nav footer aside form menu dialog".split())
_AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal sidebar nav navbar "
    "navigation menu breadcrumb breadcrumbs footer contentinfo masthead comment comments replies share social newsletter subscribe "
    "signup related recommended widget toolbar pagination search complementary dialog alert".split()
)
_TEXT_NAMES = frozenset("article content entry main post story".split())
# Elements nested deeper are read as part of the one around them.
MAX_DEPTH = 60
# Texts and elements that a task's wrappers may hold before it sends them on.
MAX_HELD = 500_000


@lru_cache(maxsize=10_000)
def _label(tag: str, attributes: str) -> str:
    """The element's tag, with ``-`` if its names speak of what surrounds a text, or ``+`` if of a text."""
    names = {w.lower() for value in _NAMES.findall(attributes) for w in _WORD.findall(value)}
    return tag + ("-" if names & _AROUND_NAMES else "+" if names & _TEXT_NAMES else "")


def read_page(html: str, value: Callable[[str], object] = lambda text: crc32(text.encode("utf-8", "replace"))) -> list:
    """A page as a wrapper that fits only this page. Texts are decoded, with single spaces; ``value`` is what is kept of them."""
    page: list = []
    open_: list[tuple[str, list]] = [("", page)]
    text: list[str] = []
    links, linked, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        whole = " ".join("".join(text).split())
        if whole:
            open_[-1][1].append([0, 0, {"": [value(whole), len(whole), min(linked, len(whole)), 1]}])
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            text.append(unescape(html[at : token.start()]))
            linked += len(text[-1]) if links else 0
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if tag in _INLINE:
            links = links + (-1 if closing else 1) if tag == "a" else links
            links = min(max(links, 0), 1)  # links don't nest
        elif tag in _EMPTY:
            text.append(" ")
        elif tag:
            end_block()
            links = 0
            if closing:
                depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == tag), None)
                del open_[depth or len(open_) :]
                continue
            while open_[-1][0] in _ENDS.get(tag, ()) or open_[-1][0] == "p":
                open_.pop()
            if len(open_) < MAX_DEPTH:
                inner: list = []
                open_[-1][1].append([0, 0, {_label(tag, token[4]): inner}])
                open_.append((tag, inner))
    text.append(unescape(html[at:]))
    end_block()
    return page


def _merge(x: list, y: list) -> list:
    """One entry for two that share a label."""
    for label, content in y[2].items():
        own = x[2].get(label)
        if own is None:
            x[2][label] = content
        elif label:
            x[2][label] = align(own, content)
        else:
            x[2][label] = [own[0] if own[0] == content[0] else None, *(m + n for m, n in zip(own[1:], content[1:]))]
    return [x[0] or y[0], x[1] or y[1], x[2]]


def _add_unexpected(wrapper: list, entry: list) -> None:
    """An entry that one side lacks: part of a repeated group if it was there before, else optional."""
    for k in range(len(wrapper) - 1, -1, -1):
        if not wrapper[k][2].keys().isdisjoint(entry[2]):
            group = wrapper[k]
            for other in [*wrapper[k + 1 :], entry]:
                group = _merge(group, other)
            wrapper[k:] = [[1, group[1], group[2]]]
            return
    wrapper.append([entry[0], 1, entry[2]])


def align(a: list, b: list) -> list:
    """A wrapper for all that two wrappers fit."""

    def ahead(entries: list, start: int, entry: list | None) -> int | None:
        if entry is None:
            return None
        return next((k for k in range(start, len(entries)) if not entries[k][2].keys().isdisjoint(entry[2])), None)

    out: list = []
    i = j = 0
    while i < len(a) or j < len(b):
        x, y = a[i] if i < len(a) else None, b[j] if j < len(b) else None
        if x and y and not x[2].keys().isdisjoint(y[2]):
            out.append(_merge(x, y))
            i, j = i + 1, j + 1
            continue
        to_a, to_b = ahead(a, i, y), ahead(b, j, x)
        if to_a is None and to_b is None:
            to_a, to_b = min(i + 1, len(a)), min(j + 1, len(b))
        elif to_b is None or (to_a is not None and to_a - i <= to_b - j):
            to_b = j
        else:
            to_a = i
        for entry in [*a[i:to_a], *b[j:to_b]]:
            _add_unexpected(out, entry)
        i, j = to_a, to_b
    return out


def _texts(entries: list, is_main: Callable[[str], bool], inside: bool = False, anywhere: bool = False) -> Iterator[tuple[list, bool]]:
    """The texts of a wrapper that aren't in what surrounds a text, and whether they are in the main element."""
    for _, _, contents in entries:
        for label, content in contents.items():
            tag = label.rstrip("+-")
            if not label:
                yield content, inside
            elif not (tag in _AROUND or label.endswith("-") or (tag == "header" and not inside)) or (anywhere and not inside):
                yield from _texts(content, is_main, inside or is_main(label), anywhere)


def reading_guide(wrapper: list) -> list:
    """The wrapper with, for each text, 2 if it is main text, 1 if it may be on pages without any, or 0."""
    mains = [lambda label: label in ("article", "article+"), lambda label: label in ("main", "main+"), lambda label: label.endswith("+")]
    kept: dict[int, int] = {}
    free = list(_texts(wrapper, lambda label: False))
    varied = any(text[0] is None for text, _ in free)
    for text, _ in free:
        kept[id(text)] = int(2 * text[2] < text[1] and (text[0] is None or text[3] == 1 or not varied))
    for anywhere in (False, True):  # a whole page may lie in a form
        for is_main in mains:
            main = [text for text, inside in _texts(wrapper, is_main, anywhere=anywhere) if inside]
            if main and not any(k == 2 for k in kept.values()):
                kept |= {id(text): 2 for text in main}

    def guide(entries: list) -> list:
        return [[many, 0, {k: guide(v) if k else kept.get(id(v), 0) for k, v in contents.items()}] for many, _, contents in entries]

    return guide(wrapper)


def main_text(html: str, guide: list) -> str:
    """The page's main text, read along its host's guide."""
    found: list[tuple[int, str]] = []

    def read(page: list, entries: list) -> None:
        at = 0
        for _, _, contents in page:
            ((label, content),) = contents.items()
            k = next((k for k in chain(range(at, len(entries)), range(at)) if label in entries[k][2]), None)
            if k is None:
                continue
            at = k if entries[k][0] else k + 1
            if label:
                read(content, entries[k][2][label])
            else:
                found.append((entries[k][2][label], content[0]))

    read(read_page(html, value=str), guide)
    best = max((keep for keep, _ in found), default=0)
    return " ".join(text for keep, text in found if keep == best and keep)


WRAPPERS = T.StructType([T.StructField("host", T.StringType()), T.StructField("part", T.LongType()), T.StructField("wrapper", T.StringType())])


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of the hosts whose pages a task has."""
    wrappers: dict[str, list] = {}
    held, part = 0, TaskContext.get().partitionId()

    def sent() -> pa.RecordBatch:
        return record_batch(WRAPPERS, [list(wrappers), [part] * len(wrappers), [json.dumps(w) for w in wrappers.values()]])

    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            page = read_page(html.as_py())
            wrappers[host] = align(wrappers[host], page) if host in wrappers else page
            held += len(page) + 10
            if held >= MAX_HELD:
                yield sent()
                wrappers, held = {}, 0
    yield sent()


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for neighbouring rows of a host."""
    last: tuple[str, int, list] | None = None
    for batch in batches:
        for host, part, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            wrapper = json.loads(text)
            if last and last[0] == host:
                last = (host, last[1], align(last[2], wrapper))
                continue
            if last:
                yield record_batch(WRAPPERS, [[last[0]], [last[1]], [json.dumps(last[2])]])
            last = (host, part, wrapper)
    if last:
        yield record_batch(WRAPPERS, [[last[0]], [last[1]], [json.dumps(last[2])]])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` of all pages (``host``, ``html``), those of a large host joined in two rounds."""
    found = pages.mapInArrow(_infer, WRAPPERS)
    few = F.pmod("part", F.lit(32))
    found = found.repartition("host", few).sortWithinPartitions("host", few, "part").mapInArrow(_join, WRAPPERS)
    return found.repartition("host").sortWithinPartitions("host", "part").mapInArrow(_join, WRAPPERS).select("host", "wrapper")


@lru_cache(maxsize=500)
def _guide(wrapper: str) -> list:
    return reading_guide(json.loads(wrapper))


def extract_text(pages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The main text of each page (``url``, ``html``), without menus, headers, footers, notices, forms, comments and markup.

    Returns ``row`` (the columns in ``carry``, by default all, as a struct) and ``text``: its blocks in page order, joined by
    single spaces, with character references decoded.

    Pages without a host in their ``url`` share a wrapper. A host with a single page has that page as its wrapper. NULL and empty
    pages have an empty text, repeated rows have the same text, and an empty table gives an empty one.
    """
    share_imports(pages)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    html = F.coalesce(F.col("html"), F.lit(""))
    wrappers = stage(host_wrappers(pages.select(host.alias("host"), html.alias("html"))), "wrappers")
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in carry or pages.columns)).alias("row"), host.alias("host"), html.alias("html"))
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), _guide(w.as_py())) for page, w in zip(batch.column(1), batch.column(2), strict=True)]
            yield record_batch(schema, [batch.column(0), texts])

    return rows.join(wrappers, "host").select("row", "html", "wrapper").mapInArrow(read, schema)
