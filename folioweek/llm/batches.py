"""Small helpers for functions that run over Arrow batches of documents."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def share_imports(docs: DataFrame) -> None:
    """Lets Python workers import this package from where the driver has it.

    Local sessions need no more. On a cluster the package is installed on the
    executors, or shipped with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = docs.sparkSession.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the key and the text, as ``doc_id`` and ``text``; a NULL text is an empty one.

    Selecting by name up front keeps any other column of ``docs``, whatever it
    is called, out of the way and out of the scan.
    """
    share_imports(docs)
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def id_and_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like :func:`id_and_text`, with the text as UTF-8 bytes in ``body``."""
    return id_and_text(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary").alias("body"))


def record_batch(schema: T.StructType, columns: list) -> pa.RecordBatch:
    """Columns (lists, numpy arrays or Arrow arrays) as a batch of a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = to_arrow_schema(schema)
    arrays = [
        c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type)
        for c, f in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)
