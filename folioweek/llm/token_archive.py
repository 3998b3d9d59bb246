"""Token ids of a corpus as files with keyed access.

An archive is a folder with two Parquet tables. ``shards`` holds the raw ids of
consecutive documents, in ascending key order, a few megabytes to a row.
``index`` maps each document key to its place there with a minimal perfect hash:
keys are dealt to buckets, and each bucket keeps one seed for every few keys,
chosen so that its keys fall on distinct slots without gaps. A slot stores a
fingerprint of its key, so a key that isn't in the archive is recognised.

A slice of keys has its shards in one file, and a bucket's number gives the file
that it is in. Each shard and each bucket is a row group. Fetching a document thus reads one
bucket and the shards that it lies in, whatever the archive's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioweek.llm.batches import id_and_text, record_batch
from folioweek.llm.encoding import encoder
from folioweek.llm.ordering import NO_KEY, partitions_of, with_slices

# Bytes of ids in a shard, and keys in a bucket of the index, about.
SHARD_BYTES = 4 << 20
BUCKET_KEYS = 4096
# Every row is a row group, so that it can be read without its neighbours.
_SINGLE_ROWS = {"parquet.block.row.count.limit": 1}
# Keys that share a seed, on average.
KEYS_PER_SEED = 3

SHARDS = T.StructType(
    [
        T.StructField("slice", T.IntegerType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("keys", T.BinaryType()),
        T.StructField("lengths", T.BinaryType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("ids", T.BinaryType()),
    ]
)
PLACES = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("slice", T.IntegerType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("parts", T.IntegerType()),
    ]
)
INDEX = T.StructType(
    [
        T.StructField("bucket", T.LongType()),
        T.StructField("seeds", T.BinaryType()),
        T.StructField("fingerprints", T.BinaryType()),
        T.StructField("places", T.BinaryType()),
    ]
)
_PLACE = np.dtype([("slice", "<i4"), ("part", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8"), ("parts", "<i4")])


def _mixed(x: np.ndarray, seed) -> np.ndarray:
    """64 well-mixed bits of unsigned keys and a seed (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15) * (np.asarray(seed, np.uint64) + np.uint64(1))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def perfect_seeds(keys: np.ndarray) -> np.ndarray:
    """Seeds under which :func:`slots` maps distinct unsigned 64-bit ``keys`` one to one onto 0..n-1."""
    n = len(keys)
    seeds = np.zeros(max(1, -(-n // KEYS_PER_SEED)), np.uint32)
    group = (_mixed(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group, minlength=len(seeds))
    starts = np.cumsum(sizes) - sizes
    taken = np.zeros(n, bool)
    for g in np.argsort(-sizes, kind="stable"):  # the largest first, while most slots are free
        if not sizes[g]:
            break
        own = keys[order[starts[g] : starts[g] + sizes[g]]]
        seed = 1
        while True:  # a block of seeds at a time
            block = np.arange(seed, seed + 64, dtype=np.uint64)
            to = (_mixed(own[None, :], block[:, None]) % np.uint64(n)).astype(np.int64)
            fits = ~taken[to].any(axis=1)
            if len(own) > 1:
                fits &= (np.diff(np.sort(to, axis=1), axis=1) > 0).all(axis=1)
            if fits.any():
                k = int(fits.argmax())
                seeds[g] = block[k]
                taken[to[k]] = True
                break
            seed += 64
    return seeds


def slots(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """Slot of each key under a minimal perfect hash of ``n`` keys."""
    group = (_mixed(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
    return (_mixed(keys, seeds[group]) % np.uint64(n)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that its slot does not depend on."""
    return (_mixed(keys, 2**40) >> np.uint64(32)).astype(np.uint32)


def _encode_shards(tokenizer: str, end_id: int):
    """Rows sorted by slice and key, as shards; a key's documents may go on in the next ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        width = 2 if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        at, part, held = None, 0, 0
        keys, lengths, ids = [], [], []

        def shard():
            return record_batch(
                SHARDS,
                [[at], [part], [sum(lengths)], [np.array(keys, "<i8").tobytes()], [np.array(lengths, "<i4").tobytes()], [width], [b"".join(ids)]],
            )

        for batch in batches:
            for slice_, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if keys and (slice_ != at or held >= SHARD_BYTES):
                    yield shard()
                    part, held = part + 1 if slice_ == at else 0, 0
                    keys, lengths, ids = [], [], []
                at = slice_
                own = np.frombuffer(words.encode(text) + end, "<u4").astype(f"<u{width}").tobytes()
                keys.append(key)
                lengths.append(len(own) // width)
                ids.append(own)
                held += len(own)
        if keys:
            yield shard()

    return run


def _ranges(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, first tokens and lengths of a shard's documents."""
    lengths = np.frombuffer(row["lengths"], "<i4").astype(np.int64)
    return np.frombuffer(row["keys"], "<i8"), np.cumsum(lengths) - lengths, lengths


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each distinct key's documents lie in each shard, from the shards' directories."""
    for batch in batches:
        for row in batch.to_pylist():
            keys, starts, lengths = _ranges(row)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            yield record_batch(
                PLACES,
                [
                    keys[first], np.full(len(first), row["slice"]), np.full(len(first), row["part"]), starts[first],
                    np.add.reduceat(lengths, first), np.ones(len(first), np.int32),
                ],
            )


def _index_bucket(key: tuple, table: pa.Table) -> pa.Table:
    # a key's place is that in its first shard, with the tokens and the number of all its shards
    table = table.sort_by([("key", "ascending"), ("part", "ascending")])
    keys = table["key"].to_numpy()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    columns = {n: table[n].to_numpy() for n in _PLACE.names}
    columns = {n: np.add.reduceat(c, first) if n in ("n_tokens", "parts") else c[first] for n, c in columns.items()}
    keys = keys[first].view(np.uint64)
    seeds = perfect_seeds(keys)
    slot = slots(keys, seeds, len(keys))
    marks, places = np.empty(len(keys), np.uint32), np.empty(len(keys), _PLACE)
    marks[slot] = fingerprints(keys)
    for name in _PLACE.names:
        places[name][slot] = columns[name]
    return pa.Table.from_batches([record_batch(INDEX, [[key[0].as_py()], [seeds.tobytes()], [marks.tobytes()], [places.tobytes()]])])


def _bucket(key, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def write_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, below ``path``.

    Documents lie in ascending ``doc_id`` order, those without one first; repeated
    keys lie side by side, in the order of their texts, and share an index entry.
    An empty or NULL text is a lone end id. No rows give an archive without shards.
    """
    n = partitions_of(docs)
    sliced = with_slices(id_and_text(docs), "doc_id", n).select("slice", "sort_key", "text")
    (
        sliced.repartitionById(n, "slice")
        .sortWithinPartitions("slice", "sort_key", "text")
        .mapInArrow(_encode_shards(tokenizer, end_id), SHARDS)
        .write.options(compression="zstd", **_SINGLE_ROWS)
        .parquet(f"{path}/shards")
    )
    spark = docs.sparkSession
    places = (
        spark.read.schema(SHARDS).parquet(f"{path}/shards").select("slice", "part", "keys", "lengths").mapInArrow(_places, PLACES)
    )
    buckets = -(-docs.count() // BUCKET_KEYS) or 1
    (
        places.withColumn("bucket", _bucket("key", buckets))
        .groupBy("bucket")
        .applyInArrow(_index_bucket, INDEX)
        .select("*", F.lit(buckets).alias("buckets"), F.lit(n).alias("files"))
        .repartitionById(n, F.pmod("bucket", F.lit(n)).cast("int"))
        .write.options(**_SINGLE_ROWS)
        .parquet(f"{path}/index")
    )


def _found(key: tuple, wanted: pa.Table, index: pa.Table) -> pa.Table:
    """Places of the wanted keys in one bucket of the index."""
    keys = wanted["key"].to_numpy()
    if index.num_rows == 0 or len(keys) == 0:
        return pa.Table.from_batches([record_batch(PLACES, [[]] * len(PLACES))])
    row = index.to_pylist()[0]
    marks = np.frombuffer(row["fingerprints"], np.uint32)
    slot = slots(keys.view(np.uint64), np.frombuffer(row["seeds"], np.uint32), len(marks))
    known = marks[slot] == fingerprints(keys.view(np.uint64))
    places = np.frombuffer(row["places"], _PLACE)[slot[known]]
    return pa.Table.from_batches([record_batch(PLACES, [keys[known], *(places[n] for n in _PLACE.names)])])


def _index(spark: SparkSession, path: str, files: str = "") -> DataFrame:
    schema = T.StructType([*INDEX.fields, T.StructField("buckets", T.IntegerType()), T.StructField("files", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{path}/index{files}")


def _in_partitions(numbers) -> str:
    """Pattern of the files that the numbered partitions were written to."""
    return "/part-{" + ",".join(f"{n:05d}" for n in sorted(set(numbers))) + "}-*"


def _places_of(wanted: DataFrame, index: DataFrame) -> DataFrame:
    return wanted.groupBy("bucket").cogroup(index.select(INDEX.names).groupBy("bucket")).applyInArrow(_found, PLACES)


def lookup(spark: SparkSession, path: str, keys: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Place of each distinct key that the archive holds: shard (``slice``, ``part``), first token, tokens and ``parts``.

    A key's documents may fill several shards: ``parts`` in a row, of which the place names the first.

    A key that it doesn't hold has no row (but for one in four billion, which another's fingerprint fits).
    """
    index = _index(spark, path)
    written = index.select("buckets").first()
    wanted = keys.select(F.coalesce(F.col(key_col).cast("long"), F.lit(NO_KEY)).alias("key")).distinct()
    return _places_of(wanted.withColumn("bucket", _bucket("key", written[0] if written else 1)), index)


DOCUMENT_IDS = T.StructType(
    [
        T.StructField("slice", T.IntegerType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("place", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ]
)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each document of a shard; ``place``: the first token there of its key's documents."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            keys, starts, lengths = _ranges(row)
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            place = np.repeat(starts[first], np.diff(np.append(first, len(keys))))
            bounds = np.append(starts, len(ids)).astype(np.int32) * 4
            payload = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            same = np.full(len(keys), 1)
            yield record_batch(DOCUMENT_IDS, [same * row["slice"], same * row["part"], place, starts, lengths, payload])


def read_documents(
    spark: SparkSession, path: str, keys: DataFrame, key_col: str = "doc_id", values: dict[str, Column] | None = None
) -> DataFrame:
    """The stored documents of ``keys``: key, ``start`` among all tokens, ``n_tokens`` and ``ids``.

    The index gives each key's place, and the shards the ids that lie there. ``ids`` are
    little-endian unsigned 32-bit integers, the end id included. ``values`` are columns to return
    in their stead, computed from ``ids`` where these are read, before anything is shuffled. Keys
    held more than once have a row for each document; the key of documents without one is NULL.
    """
    values = values or {"ids": F.col("ids")}
    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = shards.groupBy("slice").agg(F.sum("n_tokens").alias("n"))
    slices = slices.select("slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("slice_start"))
    within = Window.partitionBy("slice").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        shards.select("slice", "part", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("part_start"))
        .join(slices, "slice")
        .select("slice", "part", (F.col("slice_start") + F.col("part_start")).alias("shard_start"))
    )
    places = lookup(spark, path, keys, key_col).select(
        "key", "slice", F.col("part").alias("first"), "offset", F.explode(F.sequence("part", F.col("part") + F.col("parts") - 1)).alias("part")
    )
    # in later shards, a key's documents come first
    places = places.select("key", "slice", "part", F.when(F.col("part") == F.col("first"), F.col("offset")).otherwise(0).alias("place"))
    return (
        shards.mapInArrow(_documents, DOCUMENT_IDS)
        .select("slice", "part", "place", "offset", "n_tokens", *(v.alias(k) for k, v in values.items()))
        .join(places.join(starts, ["slice", "part"]), ["slice", "part", "place"])
        .select(
            F.nullif("key", F.lit(NO_KEY)).alias(key_col),
            (F.col("shard_start") + F.col("offset")).alias("start"),
            "n_tokens",
            *values,
        )
    )


def fetch(spark: SparkSession, path: str, keys: list[int | None], key_col: str = "doc_id") -> DataFrame:
    """The stored documents of a few keys: key, ``n_tokens`` and ``ids``, as :func:`read_documents` gives them.

    Only the keys' buckets and shards are read. None stands for documents without a key. For large
    parts of an archive, :func:`read_documents` does with one pass over it.
    """
    nothing = spark.createDataFrame([], T.StructType([T.StructField(key_col, T.LongType()), *DOCUMENT_IDS.fields[-2:]]))
    written = _index(spark, path).select("bucket", "buckets", "files").first()
    if not keys or not written:
        return nothing
    wanted = spark.createDataFrame([(NO_KEY if k is None else k,) for k in set(keys)], "key long").withColumn("bucket", _bucket("key", written.buckets))
    buckets = [r.bucket for r in wanted.select("bucket").distinct().collect()]
    # a bucket without keys has no row and maybe no file, but that of the row just read exists
    index = _index(spark, path, _in_partitions(b % written.files for b in [written.bucket, *buckets])).where(F.col("bucket").isin(buckets))
    found = _places_of(wanted, index).collect()  # one row per key
    if not found:
        return nothing
    places = F.broadcast(spark.createDataFrame(found, PLACES).drop("n_tokens").toDF("key", "of", "first", "first_place", "parts"))
    held = F.lit(False)
    for r in found:
        held |= (F.col("slice") == r.slice) & F.col("part").between(r.part, r.part + r.parts - 1)
    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards" + _in_partitions(r.slice for r in found)).where(held)
    # in later shards, a key's documents come first
    place = F.when(F.col("part") == F.col("first"), F.col("first_place")).otherwise(0)
    same = (F.col("slice") == F.col("of")) & F.col("part").between(F.col("first"), F.col("first") + F.col("parts") - 1) & (F.col("place") == place)
    documents = shards.mapInArrow(_documents, DOCUMENT_IDS).join(places, same)
    return documents.select(F.nullif("key", F.lit(NO_KEY)).alias(key_col), "n_tokens", "ids")
