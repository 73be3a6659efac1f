"""Consumer start offsets and resumed reads on hand-built commit logs."""

import datetime as dt

from windowpeak.operators import offsets

RAW = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
COMMITS = (
    "group_id string, topic string, partition int, committed_offset long, "
    "committed_at timestamp, commit_metadata string"
)
T = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def raw_df(spark):
    rows = []
    for p in (0, 1, 2):
        for o in range(100, 110):
            rows.append((b"k", (o).to_bytes(4, "big"), "t", p, o, T, 0))
    rows.append(rows[3])
    return spark.createDataFrame(rows, RAW)


def commits_df(spark):
    c = [
        ("g", "t", 0, 104, T, None),
        ("g", "t", 0, 106, T + dt.timedelta(seconds=5), ""),
        ("g", "t", 0, 105, T + dt.timedelta(seconds=5), None),
        ("g", "t", 1, 10_000, T, "far beyond the end"),
        ("other", "t", 2, 101, T, None),
        ("g", "gone", 0, 5, T, None),
        ("g", "t", 2, 110, T, None),
    ]
    return spark.createDataFrame(c, COMMITS)


def test_start_offsets(spark):
    got = {(r.topic, r.partition): (r.start_offset, r.from_commit)
           for r in offsets.start_offsets(raw_df(spark), commits_df(spark), "g").collect()}
    assert got == {("t", 0): (106, True), ("t", 1): (110, False), ("t", 2): (110, True)}


def test_resume_reads_each_record_once(spark):
    got = offsets.resume_records(raw_df(spark), commits_df(spark), "g", "t").collect()
    assert sorted((r.partition, r.offset) for r in got) == [(0, o) for o in range(106, 110)]
    assert all(r.value == r.offset and r.key == "k" for r in got)
