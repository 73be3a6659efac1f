"""Questions about record keys: which of them are spellings of one name, and how
they would spread over more partitions.

Records are counted by key first; only distinct keys go through Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# All characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def plain_name(key: str) -> str:
    """``key`` without outer white space, case and Unicode form."""
    return normalize("NFD", normalize("NFD", key.strip(WHITE_SPACE)).casefold())


def key_spellings(rows: DataFrame) -> DataFrame:
    """Each key whose name has other spellings too, with the number of its
    distinct records (``seq``) and ``main_key``, the spelling with the most."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.array([plain_name(key) for key in batch["key"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, names], ["key", "records", "name"])

    counts = rows.where("key is not null").select("key", "seq").distinct().groupBy("key").agg(F.count("*").alias("records"))
    keys = counts.mapInArrow(named, "key string, records long, name string")
    most = F.min(F.struct((-F.col("records")).alias("fewer"), "key"))["key"]
    mains = keys.groupBy("name").agg(most.alias("main_key"), F.count("*").alias("spellings")).where("spellings > 1")
    return keys.join(mains, "name").select("key", "main_key", "records")


def producer_hash(key: bytes) -> int:
    """The number from which the topic's producer derives a key's partition: the
    32-bit MurmurHash2 of its bytes without the highest bit."""
    factor, whole = 0x5BD1E995, len(key) & ~3
    found = 0x9747B28C ^ len(key)
    for at in range(0, whole, 4):
        block = int.from_bytes(key[at : at + 4], "little") * factor & 0xFFFFFFFF
        found = (found * factor ^ (block ^ block >> 24) * factor) & 0xFFFFFFFF
    if whole < len(key):
        found = (found ^ int.from_bytes(key[whole:], "little")) * factor & 0xFFFFFFFF
    found = (found ^ found >> 13) * factor & 0xFFFFFFFF
    return (found ^ found >> 15) & 0x7FFFFFFF


def partition_forecast(raw: DataFrame, partitions: tuple[int, ...] = (2, 4, 8, 24)) -> DataFrame:
    """For each number of ``partitions``, what every new partition would hold of
    the distinct records in ``raw``: records, keys, and records of its most
    frequent key. Null keys may go anywhere and are left out."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"hash": pa.array(map(producer_hash, batch["key"].to_pylist()), pa.int64()), "records": batch["records"]})

    counts = raw.where("key is not null").select("key", "partition", "offset").distinct().groupBy("key").agg(F.count("*").alias("records"))
    hashes = counts.mapInArrow(hashed, "hash long, records long")
    numbers = F.explode(F.array(*map(F.lit, sorted(set(partitions))))).alias("partitions")
    held = hashes.select("hash", "records", numbers).select("partitions", (F.col("hash") % F.col("partitions")).cast("int").alias("partition"), "records", F.lit(1).alias("key"))
    # Every new partition gets a row, also one without records.
    spark = raw.sparkSession
    empty = spark.range(1).select(numbers).select("partitions", F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("partition"), F.lit(0).cast("long").alias("records"), F.lit(0).alias("key"))
    return held.unionByName(empty).groupBy("partitions", "partition").agg(F.sum("records").alias("records"), F.sum("key").alias("keys"), F.max("records").alias("top_key_records"))
