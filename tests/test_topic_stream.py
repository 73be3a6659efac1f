"""The job over a topic, as a stream and on the stored archive, on a small raw
archive built here: invalid UTF-8 keys, null payloads, repeated deliveries,
out-of-order times and records of another topic."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, spark_rows
from windowpeak.sources.topics import RAW_SCHEMA, read_archive
from windowpeak.streaming.queries import topic_source_query

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def archive_dir(spark):
    rng = random.Random(5)
    rows = []
    for off in range(400):
        key = rng.choice([b"0", b"1", b"gw-\xff", b"gw-\xfe", b" 0", None, "é".encode()])
        value = None if rng.random() < 0.05 else rng.randint(-50, 50).to_bytes(4, "big", signed=True)
        ts = T0 + dt.timedelta(milliseconds=rng.randint(0, 200_000))
        rows.append((key, value, "peak-input", off % 3, off, ts, 0))
    rows += rows[:10]
    rows.append((b"x", b"12345", "peak-input-v0", 0, 1, T0, 0))
    folder = tempfile.mkdtemp(prefix="topic-")
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/t")
    name = [n for n in os.listdir(f"{folder}/t") if n.endswith(".parquet")][0]
    os.rename(f"{folder}/t/{name}", f"{folder}/topic_records.parquet")
    return folder


def test_topic_source_keeps_raw_rows(spark, archive_dir):
    got = topic_source_query(spark, archive_dir)
    expected = read_archive(spark, f"{archive_dir}/topic_records.parquet").where(
        F.col("topic") == "peak-input"
    )
    assert_same(spark_rows(got), spark_rows(expected))


def test_topic_source_reads_a_table_stored_as_a_folder(spark, archive_dir):
    folder = tempfile.mkdtemp(prefix="topic-parts-")
    raw = read_archive(spark, f"{archive_dir}/topic_records.parquet")
    raw.repartition(3).write.parquet(f"{folder}/topic_records.parquet")
    raw.write.parquet(f"{folder}/other_records.parquet")
    assert_same(spark_rows(topic_source_query(spark, folder)), spark_rows(raw.where(F.col("topic") == "peak-input")))


def _decoded(archive_dir):
    import re

    import pyarrow.parquet as pq

    out = []
    for r in pq.read_table(f"{archive_dir}/topic_records.parquet").to_pylist():
        if r["topic"] != "peak-input":
            continue
        key = None if r["key"] is None else re.sub(
            "[\udc80-\udcff]+", "�", r["key"].decode("utf-8", "surrogateescape")
        )
        value = None if r["value"] is None else int.from_bytes(r["value"], "big", signed=True)
        ms = int(r["timestamp"].timestamp() * 1000)
        out.append((key, value, ms))
    return out
