"""Key spellings and the forecast of new partitions."""

import datetime as dt

from windowpeak.operators.keys import key_spellings, partition_forecast, producer_hash
from windowpeak.sources.topics import RAW_SCHEMA

T0 = dt.datetime(2024, 3, 4)


def test_spellings_of_one_name(spark):
    keys = ["Straße", "STRASSE ", "strasse", "strasse", "\u00e9", "e\u0301", "", "\u3000", "a b", "a  b", "only", None, "\x1fx", "x"]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)] + [("Straße", 0)], "key string, seq long")
    found = {(r.key, r.main_key, r.records) for r in key_spellings(rows).collect()}
    assert found == {
        ("Straße", "strasse", 1), ("STRASSE ", "strasse", 1), ("strasse", "strasse", 2),
        ("\u00e9", "e\u0301", 1), ("e\u0301", "e\u0301", 1), ("", "", 1), ("\u3000", "", 1),
    }


def test_hash_of_known_keys():
    assert producer_hash(b"0") == 971027396
    # Published examples of the producer's hash, without the highest bit.
    examples = {b"21": -973932308, b"foobar": -790332482, b"a-little-bit-long-string": -985981536, b"a-little-bit-longer-string": -1486304829, b"abc": 479470107}
    assert {k: producer_hash(k) for k in examples} == {k: n & 0x7FFFFFFF for k, n in examples.items()}


def test_forecast_counts_every_record_once(spark):
    rows = [(k, None, "t", 0, i, T0, 0) for i, k in enumerate([b"0"] * 5 + [b"", b"a", b"b", b"\xff", None])]
    found = partition_forecast(spark.createDataFrame(rows + rows[:3], RAW_SCHEMA), (1, 24)).collect()
    assert len(found) == 25
    assert {n: (sum(r.records for r in found if r.partitions == n), sum(r["keys"] for r in found if r.partitions == n)) for n in (1, 24)} == {1: (9, 5), 24: (9, 5)}
    assert next(r.top_key_records for r in found if (r.partitions, r.partition) == (24, 20)) == 5
