"""Ingest holdings workbooks as files land.

Files are read with the ``binaryFile`` stream source, oldest modification
time first. Each micro-batch is decoded once (written to a staging table), then its lots
and its unreadable files are written into folders named after the batch id
of the positions and quarantine tables. A replayed batch overwrites its own
folders, and the stream checkpoint records which files were processed, so
a stop and restart neither loses nor repeats any file's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioweek import schemas
from folioweek.config import MAX_FILE_AGE, materialize, removes_staged_tables
from folioweek.sources import workbooks as W

# Schema of Spark's binaryFile source.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
# Bytes of files that one micro-batch takes.
BATCH_BYTES = 1 << 30


def workbook_stream(spark: SparkSession, landing: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """``.xlsx`` files under ``landing`` as a stream of binary-file rows.

    Workbooks are small and many. A micro-batch is therefore bounded by its bytes, not by its number of
    files: each has fixed costs, which would outweigh the decoding.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(landing)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


class WorkbookBatchWriter:
    """``foreachBatch`` function appending decoded lots and quarantined files."""

    def __init__(self, positions_path: str, quarantine_path: str):
        self.positions_path = positions_path
        self.quarantine_path = quarantine_path

    @removes_staged_tables
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = materialize(W.decode_workbooks(batch), "stream-workbooks")
        W.workbook_positions(decoded).write.mode("overwrite").parquet(
            f"{self.positions_path}/batch_id={batch_id}"
        )
        W.workbook_quarantine(decoded).write.mode("overwrite").parquet(
            f"{self.quarantine_path}/batch_id={batch_id}"
        )


def start_workbook_stream(stream: DataFrame, positions_path: str, quarantine_path: str, checkpoint: str):
    return (
        stream.writeStream.foreachBatch(WorkbookBatchWriter(positions_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_positions(spark: SparkSession, positions_path: str) -> DataFrame:
    """The positions table written by the stream, without its batch folders' column."""
    return spark.read.parquet(positions_path).select(*[f.name for f in schemas.WORKBOOK_POSITIONS.fields])
