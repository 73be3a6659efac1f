"""Consumer-group positions: where a restarted group starts reading each topic
partition, and which records it reads from there.

The job's consumer resets to the latest offset when it has no usable commit,
so a partition without a valid commit starts at its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpeak.operators.records import decode_records
from windowpeak.plans.sizing import bounded_broadcast



def partition_bounds(raw: DataFrame) -> DataFrame:
    """Per topic partition: the earliest offset and the end (largest + 1)."""
    return raw.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end")
    )


def current_commits(commits: DataFrame, group: str) -> DataFrame:
    """The group's latest commit per topic partition; on equal commit times the
    larger offset wins."""
    latest = (
        commits.where(F.col("group_id") == F.lit(group))
        .groupBy("topic", "partition")
        .agg(F.max(F.struct("committed_at", "committed_offset")).alias("c"))
    )
    return latest.select("topic", "partition", F.col("c.committed_offset").alias("committed_offset"))


def start_offsets(raw: DataFrame, commits: DataFrame, group: str = "test") -> DataFrame:
    """Per topic partition present in the records: the group's latest commit if
    it lies within [earliest, end], else the partition's end."""
    bounds = partition_bounds(raw)
    current = bounded_broadcast(current_commits(commits, group))
    joined = bounds.join(current, on=["topic", "partition"], how="left")
    valid = (
        F.col("committed_offset").isNotNull()
        & (F.col("committed_offset") >= F.col("earliest"))
        & (F.col("committed_offset") <= F.col("end"))
    )
    return joined.select(
        "topic",
        "partition",
        F.when(valid, F.col("committed_offset")).otherwise(F.col("end")).alias("start_offset"),
        valid.alias("from_commit"),
    )


def resume_records(
    raw: DataFrame, commits: DataFrame, group: str = "test", topic: str = "peak-input"
) -> DataFrame:
    """Decoded records one topic's restarted consumer reads: each distinct
    record at or after its partition's start offset."""
    mine = raw.where(F.col("topic") == F.lit(topic))
    starts = bounded_broadcast(start_offsets(mine, commits, group))
    picked = (
        mine.join(starts.select("topic", "partition", "start_offset"), ["topic", "partition"])
        .where(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset")
        .dropDuplicates(["topic", "partition", "offset"])
    )
    return decode_records(picked)


def next_commits(read: DataFrame, starts: DataFrame, group: str) -> DataFrame:
    """Commit rows after reading ``read``: per partition the next offset to
    read (the start offset if nothing was read)."""
    last = read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
    return starts.join(last, ["topic", "partition"], "left").select(
        F.lit(group).alias("group_id"),
        "topic",
        "partition",
        F.greatest(F.coalesce("next", "start_offset"), F.col("start_offset")).alias(
            "committed_offset"
        ),
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("commit_metadata"),
    )


def consumer_lag(raw: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and topic partition it has committed to: the
    partition's end, where the group would restart (its latest commit if that
    lies within the partition's offsets, else the end) and the lag between
    them in offsets. Partitions absent from the records give no row."""
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("c")
    )
    bounds = partition_bounds(raw)
    joined = latest.join(bounds, ["topic", "partition"], "inner")
    offset = F.col("c.committed_offset")
    valid = (offset >= F.col("earliest")) & (offset <= F.col("end"))
    start = F.when(valid, offset).otherwise(F.col("end"))
    return joined.select(
        "group_id",
        "topic",
        "partition",
        F.col("end").alias("end_offset"),
        start.alias("start_offset"),
        valid.alias("from_commit"),
        (F.col("end") - start).alias("lag"),
    )
