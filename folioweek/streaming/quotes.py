"""Continuous maintenance of clean quotes, weekly bars and portfolio returns.

Quote messages arrive as files in arrival order. Each micro-batch runs in
``foreachBatch`` and every step is an idempotent recomputation, so a batch
replayed after a failure leaves the tables as they were:

1. rows without a trade time go to the quarantine table, into a folder
   named after the batch id (a replay overwrites it);
2. the batch's distinct quotes not yet in the clean-quotes table are
   appended to it, partitioned by trade date; the clean table itself is the
   de-duplication state, so lateness is unbounded and no key is ever
   forgotten, while the lookup reads only the trade dates the batch touches;
3. every (symbol, week) the batch touches is recomputed from all of its
   clean quotes and upserted into the bars table;
4. every week the batch touches gets its portfolio returns recomputed from
   the bars and the positions, replacing that week's partition.

Progress (source offsets) is kept in the stream's checkpoint folder, so a
stop and restart neither loses nor repeats a file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioweek import schemas
from folioweek.config import DEFAULT_END, DEFAULT_START, MAX_FILE_AGE, materialize, removes_staged_tables
from folioweek.operators import bars as B
from folioweek.operators import holdings as H
from folioweek.operators import portfolio as P
from folioweek.plans.outbox import write_weeks
from folioweek.sources import quotes as Q
from folioweek.sources.tables import table_exists

CLEAN_COLUMNS = [f.name for f in schemas.QUOTES.fields]
# What two copies of a quote may add to each other.
_VALUES = (*schemas.QUOTE_VALUES, "received_at")
# Bytes of files that one micro-batch takes.
BATCH_BYTES = 2 << 30


def quote_stream(spark: SparkSession, landing: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Quote message files under ``landing`` as a stream, oldest file first.

    Late quotes make nearly every micro-batch look up weeks of stored quotes. A batch is therefore bounded
    by its bytes, not by its number of files, so that a backlog is worked off in few of them.
    """
    return (
        spark.readStream.schema(schemas.QUOTES)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing)
    )


@dataclass
class QuoteTables:
    """Locations of the tables the quote stream maintains. ``bars``/``returns`` are optional."""

    clean: str
    quarantine: str
    bars: str | None = None
    returns: str | None = None
    start: object = DEFAULT_START
    end: object = DEFAULT_END


class QuoteStreamMaintainer:
    """The ``foreachBatch`` function of the quote stream."""

    def __init__(self, tables: QuoteTables, positions: DataFrame | None = None):
        self.t = tables
        self.positions = positions
        if tables.returns and positions is None:
            raise ValueError("maintaining portfolio returns needs the positions table")

    @removes_staged_tables
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._quarantine(batch, batch_id)
        self._append_new_quotes(spark, batch)
        if self.t.bars:
            weeks = self._upsert_bars(spark, batch)
            if self.t.returns and weeks:
                self._refresh_returns(spark, weeks)

    def _quarantine(self, batch: DataFrame, batch_id: int) -> None:
        Q.quote_quarantine(batch).write.mode("overwrite").parquet(f"{self.t.quarantine}/batch_id={batch_id}")

    def _append_new_quotes(self, spark: SparkSession, batch: DataFrame) -> None:
        """Upsert the batch's quotes into the clean table.

        One join finds the stored copy of each quote. Keys not seen before are
        appended. A key already stored is merged with the batch's copies
        (non-NULL values win, earliest arrival kept); only when that changes the stored row are the trade-date partitions
        holding such keys rewritten. Replaying a batch appends and rewrites
        nothing.
        """
        fresh = Q.clean_quotes(batch).withColumn("trade_date", F.to_date("ts"))
        cols = [*CLEAN_COLUMNS, "trade_date"]
        if not table_exists(spark, self.t.clean):
            fresh.select(*cols).write.mode("append").partitionBy("trade_date").parquet(self.t.clean)
            return
        key = list(Q.QUOTE_KEY)
        dates = [r[0] for r in batch.where(F.col("ts").isNotNull()).select(F.to_date("ts")).distinct().collect()]
        held = F.struct(*_VALUES).alias("held")
        stored = spark.read.parquet(self.t.clean).where(F.col("trade_date").isin(dates)).select(*key, held)
        merged = [F.greatest(c, f"held.{c}").alias(c) for c in schemas.QUOTE_VALUES]
        merged.append(F.least("received_at", "held.received_at").alias("received_at"))
        found = fresh.join(stored, key, "left").select(*key, "trade_date", "held", F.struct(*merged).alias("merged"))
        found = found.where(~F.col("merged").eqNullSafe(F.col("held")))
        found = found.select(*key, "merged.*", "trade_date", F.col("held").isNotNull().alias("known"))
        found = materialize(found, "stream-batch-quotes")
        found.where(~F.col("known")).select(*cols).write.mode("append").partitionBy("trade_date").parquet(self.t.clean)
        # A table of its own shows how few rows these are, so that joins can send them to the stored ones.
        changed = materialize(found.where("known").select(*cols), "stream-changed-quotes")
        changed_dates = [r[0] for r in changed.select("trade_date").distinct().collect()]
        if not changed_dates:
            return
        rewritten = (
            spark.read.parquet(self.t.clean)
            .where(F.col("trade_date").isin(changed_dates))
            .select(*cols)
            .join(changed.select(*key), key, "left_anti")
            .unionByName(changed)
        )
        write_weeks(spark, materialize(rewritten, "stream-rewrite"), self.t.clean, changed_dates, changed_dates, "trade_date")

    def _upsert_bars(self, spark: SparkSession, batch: DataFrame) -> list:
        keys = B.weekday_quotes(batch, self.t.start, self.t.end).select("symbol", "week_start").distinct()
        keys = materialize(keys, "stream-bar-keys")
        weeks = sorted(r[0] for r in keys.select("week_start").distinct().collect())
        if not weeks:
            return []
        days = F.col("trade_date").between(F.lit(weeks[0]), F.date_add(F.lit(weeks[-1]), 6))
        clean = spark.read.parquet(self.t.clean).where(days).select(*CLEAN_COLUMNS)
        # Bars are few and quotes many: the symbols to renew are picked after the bars are built.
        fresh = B.weekly_bars(clean, self.t.start, self.t.end, deduplicated=True).join(keys, ["symbol", "week_start"], "left_semi")
        cols = [f.name for f in schemas.WEEKLY_BARS.fields]
        merged = fresh.select(*cols)
        if table_exists(spark, self.t.bars):
            kept = (
                spark.read.schema(schemas.WEEKLY_BARS)
                .parquet(self.t.bars)
                .where(F.col("week_start").isin(weeks))
                .join(keys, ["symbol", "week_start"], "left_anti")
            )
            merged = kept.select(*cols).unionByName(merged)
        merged = materialize(merged, "stream-bars")
        write_weeks(spark, merged, self.t.bars, weeks, weeks)
        return weeks

    def _refresh_returns(self, spark: SparkSession, weeks: list) -> None:
        bars = spark.read.schema(schemas.WEEKLY_BARS).parquet(self.t.bars).where(F.col("week_start").isin(weeks))
        holdings = H.holding_returns(self.positions, B.priced_bars(bars))
        returns = materialize(P.portfolio_return(holdings), "stream-returns")
        present = [r[0] for r in returns.select("week_start").distinct().collect()]
        write_weeks(spark, returns, self.t.returns, weeks, present)


def start_quote_stream(
    stream: DataFrame,
    tables: QuoteTables,
    checkpoint: str,
    positions: DataFrame | None = None,
    query_name: str | None = None,
):
    """Start the maintenance query; returns the ``StreamingQuery``."""
    writer = stream.writeStream.foreachBatch(QuoteStreamMaintainer(tables, positions)).option(
        "checkpointLocation", checkpoint
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_clean_quotes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.QUOTES).parquet(path).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)
