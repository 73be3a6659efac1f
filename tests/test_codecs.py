import os
import re

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same, spark_rows

VALUES = [
    ("00000000", 0),
    ("0001869F", 99999),
    ("7FFFFFFF", 2147483647),
    ("80000000", -2147483648),
    ("FFFFFFFF", -1),
    ("31323334", 825373492),
]


def _reference_decode(raw: bytes) -> str:
    """Each maximal run of bytes that are not part of a valid UTF-8 sequence
    becomes one U+FFFD."""
    text = raw.decode("utf-8", "surrogateescape")
    return re.sub("[\udc80-\udcff]+", "�", text)


def test_kafka_source_options():
    from windowpeak.sources.topics import kafka_source_options

    opts = kafka_source_options("broker-a:9092,broker-b:9092", "peak-input", {"kafka.group.id": "test"})
    assert opts == {
        "kafka.bootstrap.servers": "broker-a:9092,broker-b:9092",
        "subscribe": "peak-input",
        "startingOffsets": "latest",
        "kafka.group.id": "test",
    }
