"""Decoding of one Office Open XML workbook (``.xlsx``) held in memory.

This is the per-file helper run inside Spark tasks by
``folioweek.sources.workbooks``; it uses only the standard library
(``zipfile`` and ``xml.etree``). A workbook cannot be split, so Spark
parallelises across files.
"""

from __future__ import annotations

import io
import posixpath
import re
import unicodedata
import zipfile
import xml.etree.ElementTree as ET

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_OFFICE_DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"

# Header texts of the two columns read from each sheet, compared after NFC
# normalisation, trimming and lower-casing.
TICKER_HEADER = "código de negociação"
QUANTITY_HEADER = "quantidade"

_PLAIN_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
_CELL_REF = re.compile(r"([A-Za-z]+)([0-9]*)")


class UnreadableWorkbook(Exception):
    """The bytes are not a complete workbook."""


def normalise_header(text: str | None) -> str:
    return unicodedata.normalize("NFC", text or "").strip().lower()


def is_plain_number(text: str) -> bool:
    return _PLAIN_NUMBER.fullmatch(text.strip()) is not None


def _column_index(ref: str | None) -> int | None:
    if not ref:
        return None
    m = _CELL_REF.match(ref)
    if not m:
        return None
    n = 0
    for ch in m.group(1).upper():
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(el) -> str:
    """Text of a shared-string or inline-string element and its formatted runs, without phonetic guides."""
    return "".join(t.text or "" for part in (el, *el.findall(f"{_MAIN}r")) for t in part.findall(f"{_MAIN}t"))


def _read(z: zipfile.ZipFile, name: str) -> bytes:
    try:
        return z.read(name)
    except KeyError as e:
        raise UnreadableWorkbook(f"missing part {name}") from e


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _rels(z: zipfile.ZipFile, part: str) -> dict:
    d, f = posixpath.split(part)
    name = posixpath.join(d, "_rels", f + ".rels")
    if name not in z.namelist():
        return {}
    root = ET.fromstring(z.read(name))
    return {
        r.get("Id"): (r.get("Type"), _resolve(d, r.get("Target", "")))
        for r in root.iter(f"{_PKG_REL}Relationship")
    }


def _workbook_part(z: zipfile.ZipFile) -> str:
    for typ, target in _rels(z, "").values() if "_rels/.rels" in z.namelist() else []:
        if typ == _OFFICE_DOC:
            return target
    return "xl/workbook.xml"


def decode(content: bytes):
    """Return ``(sheets, cells)`` of a workbook or raise ``UnreadableWorkbook``.

    ``sheets`` is a list of sheet names in workbook order; ``cells`` a list of
    ``(sheet_pos, row_num, ticker, quantity, quantity_raw, quantity_is_text)``
    for every data row with at least one non-empty cell.
    """
    if not content:
        raise UnreadableWorkbook("empty file")
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        bad = z.testzip()
    except (zipfile.BadZipFile, EOFError, ValueError, OSError) as e:
        raise UnreadableWorkbook(f"not a complete zip archive: {e}") from e
    except Exception as e:
        raise UnreadableWorkbook(f"not a complete zip archive: {e}") from e
    if bad is not None:
        raise UnreadableWorkbook(f"corrupt zip member {bad}")
    try:
        wb_part = _workbook_part(z)
        wb = ET.fromstring(_read(z, wb_part))
        rels = _rels(z, wb_part)
        shared = []
        for typ, target in rels.values():
            if typ and typ.endswith("/sharedStrings") and target in z.namelist():
                sst = ET.fromstring(z.read(target))
                shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
        sheets, parts = [], []
        for sh in wb.iter(f"{_MAIN}sheet"):
            rid = sh.get(f"{_REL}id")
            if rid not in rels:
                raise UnreadableWorkbook(f"sheet {sh.get('name')!r} has no relationship")
            sheets.append(sh.get("name") or "")
            parts.append(rels[rid][1])
        out = []
        for pos, part in enumerate(parts, start=1):
            out.extend(_sheet_rows(ET.fromstring(_read(z, part)), pos, shared))
    except UnreadableWorkbook:
        raise
    except (ET.ParseError, zipfile.BadZipFile, EOFError, KeyError, ValueError, OSError) as e:
        raise UnreadableWorkbook(f"unreadable workbook part: {e}") from e
    return sheets, out


def _cell_value(c, shared):
    """(text, is_text) of a cell; text None when the cell is empty, is_text None when it is no number either."""
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(f"{_MAIN}is")
        return (_text_of(is_) if is_ is not None else None), True
    v = c.find(f"{_MAIN}v")
    raw = v.text if v is not None else None
    if raw is None:
        return None, t in ("s", "str")
    if t == "s":
        try:
            return shared[int(raw)], True
        except (ValueError, IndexError):
            return None, True
    if t == "str":
        return raw, True
    if t in ("b", "e"):  # a Boolean or an error: neither number nor text
        return raw, None
    return raw, False


def _sheet_rows(root, pos: int, shared):
    rows = []
    next_row = 1
    for r in root.iter(f"{_MAIN}row"):
        num = int(r.get("r")) if r.get("r") else next_row
        next_row = num + 1
        cells = {}
        next_col = 0
        for c in r.iter(f"{_MAIN}c"):
            col = _column_index(c.get("r"))
            if col is None:
                col = next_col
            next_col = col + 1
            cells[col] = _cell_value(c, shared)
        rows.append((num, cells))
    header = next((cells for num, cells in rows if num == 1), {})
    tcol = qcol = None
    for col, (text, _) in sorted(header.items()):
        h = normalise_header(text)
        if h == TICKER_HEADER and tcol is None:
            tcol = col
        elif h == QUANTITY_HEADER and qcol is None:
            qcol = col
    out = []
    for num, cells in rows:
        if num == 1 or not any(text not in (None, "") for text, _ in cells.values()):
            continue
        ticker = None
        if tcol is not None and tcol in cells and cells[tcol][0] not in (None, ""):
            ticker = cells[tcol][0]
        qty, raw, is_text = None, None, False
        if qcol is not None and qcol in cells:
            raw, is_text = cells[qcol]
            if raw not in (None, ""):
                if is_text is False:
                    try:
                        qty = float(raw)
                    except ValueError:
                        qty = None
                elif is_text and is_plain_number(raw):
                    qty = float(raw.strip())
        out.append((pos, num, ticker, qty, raw, bool(is_text)))
    return out
