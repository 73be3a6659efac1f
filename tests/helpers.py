"""Comparison helpers: rows as canonical tuples, compared as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

TABLES = ("topic_records", "keyed_records", "partial_peaks", "committed_offsets")


def canon(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(canon(v) for v in row) for row in df.select(*cols).collect())


def duck_rows(sql: str, tables_dir: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(f"SELECT {', '.join(_quote(c) for c in columns)} FROM ({sql})")
    return Counter(tuple(canon(v) for v in row) for row in rel.fetchall())


def _quote(c: str) -> str:
    return '"' + c + '"'


def assert_same(left: Counter, right: Counter):
    missing = left - right
    extra = right - left
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only left, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} only right, e.g. {list(extra)[:3]}"
    )
