"""Workbook round trip: .xlsx files made up for the test, decoded on executors."""

import datetime as dt
import io
import unicodedata
import zipfile
from xml.sax.saxutils import escape

import pytest

from folioweek.sources import workbooks as W
from folioweek.sources.xlsx import decode, is_plain_number

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def col_letter(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def sheet_xml(rows, shared):
    """rows: list of (row_num, {col_index: value}); str values become shared or inline strings."""
    out = []
    for num, cells in rows:
        cs = []
        for ci, v in sorted(cells.items()):
            ref = f"{col_letter(ci)}{num}"
            if isinstance(v, tuple) and v[0] == "inline":
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v[1])}</t></is></c>')
            elif isinstance(v, str):
                if v not in shared:
                    shared.append(v)
                cs.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{num}">{"".join(cs)}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(out)}</sheetData></worksheet>'


def make_xlsx(sheets, reverse_parts=True, drop_part=None):
    """sheets: list of (name, rows). Part files are numbered in reverse of workbook order."""
    shared = []
    n = len(sheets)
    parts = {}
    rels, entries = [], []
    for i, (name, rows) in enumerate(sheets):
        part_no = n - i if reverse_parts else i + 1
        parts[f"xl/worksheets/sheet{part_no}.xml"] = sheet_xml(rows, shared)
        rels.append(f'<Relationship Id="rId{i+1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{part_no}.xml"/>')
        entries.append(f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i+1}" r:id="rId{i+1}"/>')
    rels.append(f'<Relationship Id="rId{n+1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>')
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {NS} {RNS}><sheets>{"".join(entries)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{"".join(rels)}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {NS}>{sst}</sst>')
        for name, xml in parts.items():
            if name != drop_part:
                z.writestr(name, xml)
    return buf.getvalue()


NFD_TICKER = unicodedata.normalize("NFD", "Código de Negociação")

# A dirty statement: decomposed, padded and upper-case headers, a Tipo column,
# text and dash quantities, a sparse row, a footer, an empty and a header-only sheet.
DIRTY = [
    ("Ações", [
        (1, {0: "Produto", 1: NFD_TICKER + " ", 2: "Tipo", 3: "QUANTIDADE"}),
        (2, {0: "AAAA3 - EMPRESA", 1: "AAAA3", 2: "ON", 3: 100}),
        (3, {0: "BBBB4 - OUTRA", 1: ("inline", " BBBB4"), 3: "300"}),
        (4, {1: "CCCC3", 3: "-"}),
        (6, {0: "DDDD3 - SPARSE", 3: 2.5}),
        (7, {0: "Total", 3: 402.5}),
    ]),
    ("Renda Fixa", [(1, {0: "Produto", 1: "Quantidade"}), (2, {0: "CDB X", 1: 1.75})]),
    ("Opções & Termo <vencidos>", []),
    ("ETF", [(1, {0: "Código de Negociação", 1: "Quantidade"})]),
]


def listing(spark, files):
    rows = [(p, dt.datetime(2025, 6, 2, 10, i), len(c), c) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary").repartition(3)


@pytest.fixture(scope="module")
def decoded(spark):
    good = make_xlsx(DIRTY)
    missing = make_xlsx(DIRTY, drop_part="xl/worksheets/sheet1.xml")
    files = [
        ("/up/2025-06-02/1001.xlsx", good),
        ("/up/2025-06-02/1002.xlsx", good[: len(good) // 2]),
        ("/up/2025-06-02/1003.xlsx", b""),
        ("/up/2025-06-02/1004.xlsx", b"not a zip at all"),
        ("/up/2025-06-02/1005.xlsx", missing),
        ("/up/2025-06-03/1006.xlsx", make_xlsx([("BDR", [(1, {0: "Código de Negociação", 1: "Quantidade"}), (2, {0: "EEEE34", 1: 5})])])),
    ]
    return W.decode_workbooks(listing(spark, files)).cache()


def test_sheets_in_workbook_order(decoded):
    rows = sorted((r.portfolio_id, r.sheet_pos, r.sheet_name) for r in W.workbook_sheets(decoded).collect())
    assert rows == [
        (1001, 1, "Ações"), (1001, 2, "Renda Fixa"), (1001, 3, "Opções & Termo <vencidos>"), (1001, 4, "ETF"),
        (1006, 1, "BDR"),
    ]


def test_positions_rows(decoded):
    rows = sorted(tuple(r) for r in W.workbook_positions(decoded).collect())
    assert rows == [
        (1001, 1, 2, "Ações", "AAAA3", 100.0),
        (1001, 1, 3, "Ações", " BBBB4", 300.0),
        (1001, 1, 4, "Ações", "CCCC3", None),
        (1001, 1, 6, "Ações", None, 2.5),
        (1001, 1, 7, "Ações", None, 402.5),
        (1001, 2, 2, "Renda Fixa", None, 1.75),
        (1006, 1, 2, "BDR", "EEEE34", 5.0),
    ]


def test_quarantine_lists_each_unreadable_file_once(decoded):
    q = {r.path: r for r in W.workbook_quarantine(decoded).collect()}
    assert sorted(q) == [f"/up/2025-06-02/{i}.xlsx" for i in (1002, 1003, 1004, 1005)]
    assert q["/up/2025-06-02/1003.xlsx"].length == 0
    assert all(r.reason for r in q.values())


def test_cell_rejects_are_text_quantities_that_are_not_numbers(decoded):
    rows = [tuple(r) for r in W.workbook_cell_rejects(decoded).collect()]
    assert rows == [(1001, 1, 4, "Ações", "CCCC3", "-")]


def test_decoding_does_not_depend_on_partitioning(spark, decoded):
    again = W.decode_workbooks(
        listing(spark, [("/up/2025-06-02/1001.xlsx", make_xlsx(DIRTY, reverse_parts=False))]).coalesce(1)
    )
    a = sorted(tuple(r) for r in W.workbook_positions(again).collect())
    b = sorted(tuple(r) for r in W.workbook_positions(decoded).where("portfolio_id = 1001").collect())
    assert a == b


@pytest.mark.parametrize("text,ok", [("300", True), (" -12.5 ", True), ("+3", True), ("-", False), ("1e3", False), ("5.", False), ("", False)])
def test_plain_number(text, ok):
    assert is_plain_number(text) is ok


def test_decode_helper_directly():
    sheets, rows = decode(make_xlsx(DIRTY))
    assert sheets[2] == "Opções & Termo <vencidos>" and len(rows) == 6


def test_phonetic_guides_are_no_text():
    from xml.etree import ElementTree

    from folioweek.sources.xlsx import _MAIN, _text_of

    ns = _MAIN.strip("{}")
    text = f'<si xmlns="{ns}"><r><t>AB</t></r><r><t>C</t></r><rPh sb="0" eb="1"><t>xyz</t></rPh></si>'
    assert _text_of(ElementTree.fromstring(text)) == "ABC"
    assert _text_of(ElementTree.fromstring(f'<is xmlns="{ns}"><t>DEF</t></is>')) == "DEF"
