"""Exact token ids from a ``tokenizers`` file, remembering the ids of words already seen.

Byte-pair merges never cross the tokenizer's word boundaries, so the ids of a
text are those of its words in turn. Corpora repeat their words, which makes
looking a word up several times cheaper than encoding the text anew. Texts with
characters outside the Latin blocks, or with a special token's string, go
through the library whole.
"""

from __future__ import annotations

import json
import os
import re
import struct

# Characters of the Latin blocks (up to U+017F) by Unicode category, in the tokenizers' patterns.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ſ"
_NUMBER = "0-9²³¹¼½¾"
_SPACE = "\t-\r \x85\xa0"
_OUTSIDE_LATIN = re.compile("[^\x00-ſ]|İ")
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
# Words as split by byte-level BPE with its own pattern, and by BPE with word ends.
_BYTE_LEVEL = re.compile(
    f"{_ENDINGS}| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_WORD_ENDS = re.compile(f"{_ENDINGS}|[{_LETTER}]+|[{_NUMBER}]|[^{_SPACE}{_LETTER}{_NUMBER}]+")

# Words remembered by a task; beyond it the memory starts afresh.
MAX_WORDS = 600_000


class WordEncoder(dict):
    """Little-endian unsigned 32-bit ids of texts; as a dict, those of single words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        words = bool(spec["model"]["end_of_word_suffix"])
        known = spec["model"]["type"] == "BPE" and self.lower == words
        self.words = (_WORD_ENDS if words else _BYTE_LEVEL).findall if known else None

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        ids = self[word] = self.whole(word)
        return ids

    def encode(self, text: str) -> bytes:
        if self.words is None or any(s in text for s in self.special) or (
            not text.isascii() and _OUTSIDE_LATIN.search(text)
        ):
            return self.whole(text)
        return b"".join(map(self.__getitem__, self.words(text.lower() if self.lower else text)))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the tasks that follow in the same Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
