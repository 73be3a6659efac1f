"""Keys that stopped sending.

Windows without records give no peak, so silence has to be found in the records.
Two times of a key that are further apart than the limit never lie in one slot
of that length, so each slot is reduced to its first and last time before any
neighbours are compared. Slots are then compared in spans of many, and the spans
by their edges: a key that sends most of the records is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowpeak.functions.times import duration_ms, epoch_ms, from_epoch_ms, window_start_ms
from windowpeak.workspace import checkpoint_root

SLOTS_PER_SPAN = 4096


def silent_keys(rows: DataFrame, longer_than: int | str = "1 day", slots_per_span: int = SLOTS_PER_SPAN) -> DataFrame:
    """One row per ``key`` and silence longer than the limit: between two
    neighbouring times of the key, or from its last time to the largest time of
    any key (then ``silent_until`` is null). Times are cut to milliseconds; rows
    without one are ignored, rows without a value count. Null is a key."""
    limit = duration_ms(longer_than)
    t_ms = epoch_ms(F.col("event_time"))
    checkpoint_root(rows.sparkSession)
    slots = (
        rows.select("key", t_ms.alias("t"))
        .where("t is not null")
        .groupBy("key", window_start_ms(F.col("t"), limit).alias("slot"))
        .agg(F.min("t").alias("first"), F.max("t").alias("last"))
        .withColumn("span", window_start_ms(F.col("slot"), limit * slots_per_span))
        .checkpoint(eager=True)
    )
    spans = slots.groupBy("key", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    ends = spans.groupBy("key").agg(F.max("last").alias("from"))
    newest = slots.agg(F.max("last")).first()[0]

    def gaps(parts: DataFrame, order: str, *group: str) -> DataFrame:
        before = F.lag("last").over(Window.partitionBy(*group).orderBy(order))
        return parts.select("key", before.alias("from"), F.col("first").alias("until"), F.col("first").alias("to"))

    last = ends.select("key", "from", F.lit(None).cast("long").alias("until"), F.lit(newest).cast("long").alias("to"))
    found = gaps(slots, "slot", "key", "span").unionByName(gaps(spans, "span", "key")).unionByName(last)
    length = F.col("to") - F.col("from")
    return found.where(length > limit).select(
        "key", from_epoch_ms(F.col("from")).alias("silent_from"), from_epoch_ms(F.col("until")).alias("silent_until"), length.alias("silent_ms")
    )
