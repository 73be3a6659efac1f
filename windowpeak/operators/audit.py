"""Checks of stored data: records missing from the archive, and stored peaks
that differ from what the records give."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets that one task compares at least; the largest partition spans many.
OFFSETS_PER_SLOT = 1 << 20


def archive_gaps(raw: DataFrame, offsets_per_slot: int = OFFSETS_PER_SLOT) -> DataFrame:
    """One row for each run of offsets that a topic partition lacks between its
    first and last record, with the times of the records around it.

    Neighbours are compared in slots of offsets, and slots by their edges, so
    no task holds a whole partition. Copies of a record leave no gap.
    """
    rows = raw.select("topic", "partition", "offset", "timestamp", (F.col("offset") - F.pmod("offset", F.lit(offsets_per_slot))).alias("slot"))
    here = F.struct("offset", "timestamp")
    edges = rows.groupBy("topic", "partition", "slot").agg(F.min(here).alias("first"), F.max(here).alias("last"))

    def gaps(parts: DataFrame, first: str, last: str, order: str, *group: str) -> DataFrame:
        before = F.lag(last).over(Window.partitionBy("topic", "partition", *group).orderBy(order))
        return parts.select("topic", "partition", before.alias("before"), F.col(first).alias("after")).where("after.offset > before.offset + 1")

    single = rows.withColumn("record", here)
    found = gaps(single, "record", "record", "offset", "slot").unionByName(gaps(edges, "first", "last", "slot"))
    return found.select(
        "topic",
        "partition",
        (F.col("before.offset") + 1).alias("first_missing"),
        (F.col("after.offset") - 1).alias("last_missing"),
        (F.col("after.offset") - F.col("before.offset") - 1).alias("missing"),
        F.col("before.timestamp").alias("time_before"),
        F.col("after.timestamp").alias("time_after"),
    )


def audit_peaks(stored: DataFrame, true: DataFrame) -> DataFrame:
    """The windows and keys on which two tables of peaks, each with one row for
    both, disagree: ``missing`` from ``stored``, ``extra`` in it, or
    ``different``. Both sides are told apart after one shuffle."""
    sides = {"stored": stored, "true": true}
    rows = [df.select("window_start", "window_end", "key", "max_value", "original_time", F.lit(side).alias("side")) for side, df in sides.items()]
    peak = []
    for side in sides:
        here = F.col("side") == side
        peak += [F.max(here).alias(side), F.max(F.when(here, F.col("max_value"))).alias(f"{side}_value"), F.max(F.when(here, F.col("original_time"))).alias(f"{side}_time")]
    status = F.when(~F.col("stored"), "missing").when(~F.col("true"), "extra").otherwise("different")
    same = F.col("stored_value").eqNullSafe(F.col("true_value")) & F.col("stored_time").eqNullSafe(F.col("true_time"))
    return (
        rows[0].unionByName(rows[1])
        .groupBy("window_start", "window_end", "key")
        .agg(*peak)
        .where(~(F.col("stored") & F.col("true") & same))
        .select("window_start", "window_end", "key", status.alias("status"), "stored_value", "stored_time", "true_value", "true_time")
    )
