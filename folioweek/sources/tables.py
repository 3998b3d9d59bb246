"""Read the input tables with fixed schemas and check them before use."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioweek import schemas


class InputCheckError(ValueError):
    """An input table does not have the shape a job needs."""


def _check_columns(name: str, found: T.StructType, expected: T.StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in expected.fields:
        if field.name not in have:
            raise InputCheckError(f"{name}: missing column {field.name}")
        got = have[field.name]
        if got != field.dataType and not (
            isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType))
            and isinstance(got, (T.TimestampNTZType, T.TimestampType))
        ):
            raise InputCheckError(
                f"{name}: column {field.name} is {got.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema after checking its footer schema.

    The check reads only file metadata. Columns outside ``schema`` are not read.
    """
    found = spark.read.parquet(path).schema
    _check_columns(name, found, schema)
    return spark.read.schema(schema).parquet(path)


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "quotes", schemas.QUOTES)


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "positions", schemas.POSITIONS)


def read_recipients(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "recipients", schemas.RECIPIENTS)


def read_workbook_listing(spark: SparkSession, path: str) -> DataFrame:
    """A stored binary-file listing (path, modification_time, length, content)."""
    return read_table(spark, path, "workbooks", schemas.WORKBOOKS)


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded ``.xlsx`` files under ``folder`` as a binary-file listing."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def check_not_null(df: DataFrame, name: str, columns) -> None:
    """Fail when any of ``columns`` holds a NULL. One aggregate pass, no collect of rows."""
    if not columns:
        return
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise InputCheckError(f"{name}: NULL values in promised columns {bad}")


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether rows may be stored at ``path``.

    Only a missing path or a folder without data files (as an empty partitioned table is) means no table. Any other failure, such as a damaged
    file or a lost connection, is raised: taken for a missing table, it would
    make an upsert drop the rows it could not read.
    """
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
