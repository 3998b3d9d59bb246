"""Distributed decoding of uploaded holdings workbooks.

The input is a binary-file listing (``path, modification_time, length,
content``), as ``spark.read.format('binaryFile')`` returns. Each file is
decoded inside a task by ``mapInPandas`` into one long table of three kinds
of rows -- 'sheet' (one per sheet), 'row' (one per data row) and 'error'
(one per unreadable file) -- from which the selectors below project the
sheets, the position lots, the quarantine and the cell rejects with
ordinary DataFrame operations. A file's rows depend only on that file.
"""

from __future__ import annotations

import posixpath
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioweek.functions.columns import trimmed
from folioweek.sources import xlsx

DECODED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("quantity_raw", T.StringType()),
        T.StructField("quantity_is_text", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)
_NAMES = [f.name for f in DECODED.fields]


def portfolio_of(path: str) -> int:
    """Portfolio id from the file stem: ``/x/2025-06-02/7000000000080.xlsx`` -> 7000000000080."""
    stem = posixpath.basename(path)
    if stem.lower().endswith(".xlsx"):
        stem = stem[: -len(".xlsx")]
    return int(stem)


def _decode_file(path, length, content):
    try:
        pid = portfolio_of(path)
    except ValueError:
        return [(path, length, None, "error") + (None,) * 7 + ("file name is not a portfolio id",)]
    try:
        sheets, rows = xlsx.decode(content)
    except xlsx.UnreadableWorkbook as e:
        return [(path, length, pid, "error") + (None,) * 7 + (str(e),)]
    out = [(path, length, pid, "sheet", i, name, None, None, None, None, None, None) for i, name in enumerate(sheets, 1)]
    for pos, num, ticker, qty, raw, is_text in rows:
        out.append((path, length, pid, "row", pos, sheets[pos - 1], num, ticker, qty, raw, is_text, None))
    return out


def _decode_batches(batches):
    for pdf in batches:
        out = []
        for path, length, content in zip(pdf["path"], pdf["length"], pdf["content"]):
            out.extend(_decode_file(path, None if pd.isna(length) else int(length), content))
        frame = pd.DataFrame(out, columns=_NAMES)
        for c in ("portfolio_id", "length"):
            frame[c] = frame[c].astype("Int64")
        for c in ("sheet_pos", "row_num"):
            frame[c] = frame[c].astype("Int32")
        frame["quantity"] = frame["quantity"].astype("float64")
        frame["quantity_is_text"] = frame["quantity_is_text"].astype("boolean")
        yield frame


def _ship_by_value() -> None:
    """Send the decoder's code with the task, so executors need no installed package."""
    for name in (__name__, xlsx.__name__):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def decode_workbooks(listing: DataFrame) -> DataFrame:
    """Decode every file of a binary-file listing into the long DECODED table."""
    _ship_by_value()
    return listing.select("path", "length", "content").mapInPandas(_decode_batches, DECODED)


def workbook_sheets(decoded: DataFrame) -> DataFrame:
    """Sheets of each readable workbook in workbook order, empty sheets included."""
    return decoded.where(F.col("kind") == "sheet").select("portfolio_id", "sheet_pos", "sheet_name")


def workbook_positions(decoded: DataFrame) -> DataFrame:
    """One lot per data row: portfolio from the file stem, asset type from the sheet name."""
    return decoded.where(F.col("kind") == "row").select(
        "portfolio_id",
        "sheet_pos",
        "row_num",
        F.col("sheet_name").alias("asset_type"),
        "ticker",
        "quantity",
    )


def workbook_quarantine(decoded: DataFrame) -> DataFrame:
    """Files that cannot be read as workbooks, with the reason."""
    return decoded.where(F.col("kind") == "error").select("path", "length", "reason")


def workbook_cell_rejects(decoded: DataFrame) -> DataFrame:
    """Data rows whose quantity cell holds non-blank text that is not a plain number."""
    raw = F.col("quantity_raw")
    return decoded.where(
        (F.col("kind") == "row")
        & F.col("quantity_is_text")
        & F.col("quantity").isNull()
        & raw.isNotNull()
        & (trimmed(raw) != "")
    ).select(
        "portfolio_id",
        "sheet_pos",
        "row_num",
        F.col("sheet_name").alias("asset_type"),
        "ticker",
        F.col("quantity_raw").alias("raw"),
    )
