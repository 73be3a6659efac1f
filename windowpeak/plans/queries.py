"""Entry points of the library's queries: each takes a Spark session and the
folder holding the tables (``topic_records``, ``keyed_records``,
``partial_peaks``, ``committed_offsets`` as Parquet) and returns a DataFrame.

Jobs that write (text files, trace and quarantine tables, stored peaks,
stream outputs) write under a fresh folder in the cluster's checkpoint folder
(see ``windowpeak.workspace``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from windowpeak.functions.times import epoch_ms
from windowpeak.operators import argmax, audit, keys, offsets, silence
from windowpeak.plans.scheduled import ScheduledRuns
from windowpeak.sources import topics
from windowpeak.workspace import new_folder

DEFAULT_TOPIC = "peak-input"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.read_archive(spark, f"{tables_dir.rstrip('/')}/topic_records.parquet")


# --- records -----------------------------------------------------------------


def topic_publish_query(spark, tables_dir, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish keyed_records to a topic archive in the wire format."""
    out = new_folder(spark, "published")
    topics.publish(table(spark, tables_dir, "keyed_records"), topic, path=out)
    return spark.read.parquet(out)


def migrate_legacy_topic_query(spark, tables_dir, source: str = "peak-input-v0", target: str = DEFAULT_TOPIC) -> DataFrame:
    """The older producer's records, republished in the present wire format;
    those that hold no 32-bit integer go to a quarantine table."""
    out = new_folder(spark, "migrated")
    topics.migrate_topic(topic_archive(spark, tables_dir), source, target, f"{out}/quarantine", path=f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def archive_gaps_query(spark, tables_dir) -> DataFrame:
    """The offsets that are missing from the raw topic archive."""
    return audit.archive_gaps(topic_archive(spark, tables_dir))


def key_spellings_query(spark, tables_dir) -> DataFrame:
    """Keys that differ only in case, outer white space or Unicode form."""
    return keys.key_spellings(table(spark, tables_dir, "keyed_records"))


# --- peaks -------------------------------------------------------------------


def keyed_argmax_query(spark, tables_dir, size: int | str = 20_000) -> DataFrame:
    """Per key and tumbling window: the peak value and when it occurred."""
    return argmax.keyed_argmax(table(spark, tables_dir, "keyed_records"), size)


def chained_argmax_query(
    spark, tables_dir, first: int | str = 20_000, second: int | str = 20_000
) -> DataFrame:
    """Peaks windowed and reduced twice; second size a multiple of the first."""
    return argmax.chained_argmax(table(spark, tables_dir, "keyed_records"), first, second)


def merge_partial_results_query(spark, tables_dir) -> DataFrame:
    """Shard and backfill partial peaks merged per window and key."""
    return argmax.merge_partial_results(table(spark, tables_dir, "partial_peaks"))


def peak_alerts_query(spark, tables_dir, threshold: int = 90_000, factor: int = 10) -> DataFrame:
    """Peaks over a threshold, or many times the key's previous peak."""
    return argmax.peak_alerts(keyed_argmax_query(spark, tables_dir), threshold, factor)


def drop_empty_results_query(spark, tables_dir) -> DataFrame:
    """20 s peaks without the results of windows holding only null values."""
    return argmax.drop_empty_results(keyed_argmax_query(spark, tables_dir))


def arrival_time_peaks_query(spark, tables_dir) -> DataFrame:
    """20 s peaks with rows stamped by their arrival (ingest) time."""
    return argmax.keyed_argmax(
        table(spark, tables_dir, "keyed_records"), 20_000, time_col="ingest_time"
    )


def silent_keys_query(spark, tables_dir, longer_than: int | str = "1 day") -> DataFrame:
    """Keys that sent nothing for more than a day, with the time and length of
    each silence."""
    return silence.silent_keys(table(spark, tables_dir, "keyed_records"), longer_than)


def peak_rollups_query(spark, tables_dir) -> DataFrame:
    """Peaks rolled up 20 s -> 1 min -> 1 h -> 1 day; each level is stored as
    its own table and all levels are returned together.

    Each level is checkpointed and the next one is reduced from it, so the
    records are read and aggregated once, not once per level.
    """
    out = new_folder(spark, "rollups")
    rows = table(spark, tables_dir, "keyed_records")
    result = None
    for name, peaks in argmax.peak_rollup_levels(rows, materialize=_materialize).items():
        path = f"{out}/{name}"
        argmax.result_columns(peaks).write.parquet(path)
        level = spark.read.parquet(path).select(F.lit(name).alias("level"), *argmax.RESULT_COLUMNS)
        result = level if result is None else result.unionByName(level)
    return result


def _materialize(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def audit_stored_peaks_query(spark, tables_dir) -> DataFrame:
    """Merged shard peaks that are missing, extra or different, measured by the
    peaks of the record archive."""
    return audit.audit_peaks(merge_partial_results_query(spark, tables_dir), keyed_argmax_query(spark, tables_dir))


# --- text --------------------------------------------------------------------


# --- panes and lateness -------------------------------------------------------


# --- offsets -----------------------------------------------------------------


def consumer_lag_query(spark, tables_dir) -> DataFrame:
    """Per consumer group and partition: how far its restart position is
    behind the partition's end."""
    return offsets.consumer_lag(
        topic_archive(spark, tables_dir), table(spark, tables_dir, "committed_offsets")
    )



def consumer_start_offsets_query(spark, tables_dir, group: str = topics.CONSUMER_GROUP) -> DataFrame:
    """Where the group starts reading each topic partition."""
    return offsets.start_offsets(
        topic_archive(spark, tables_dir), table(spark, tables_dir, "committed_offsets"), group
    )


def resume_from_commits_query(
    spark, tables_dir, group: str = topics.CONSUMER_GROUP, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Decoded records a restarted group reads from one topic; the group's new
    positions are appended to a copy of the commit log."""
    raw = topic_archive(spark, tables_dir)
    commits = table(spark, tables_dir, "committed_offsets")
    out = new_folder(spark, "resume")
    commits.write.parquet(f"{out}/commits")
    return resume_group(spark, raw, f"{out}/commits", f"{out}/records", group, topic)


def resume_group(spark, raw: DataFrame, commit_log: str, records_dir: str, group: str, topic: str) -> DataFrame:
    """Read what ``group`` has not read of ``topic`` yet, store it and append
    the group's new positions to ``commit_log``, from which the next call starts."""
    commits = spark.read.parquet(commit_log)
    starts = _materialize(offsets.start_offsets(raw.where(F.col("topic") == topic), commits, group))
    offsets.resume_records(raw, commits, group, topic).write.parquet(records_dir)
    read = spark.read.parquet(records_dir)
    offsets.next_commits(read, starts, group).write.mode("append").parquet(commit_log)
    return read.select("topic", "partition", "offset", "key", "value", "timestamp")


def scheduled_peak_run_query(spark, tables_dir, group: str = topics.CONSUMER_GROUP, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One scheduled run of the job as a consumer group: the peaks that the
    topic's unread records changed, as stored after the run."""
    runs = ScheduledRuns(spark, new_folder(spark, "scheduled"), group, topic)
    return runs.run(topic_archive(spark, tables_dir), table(spark, tables_dir, "committed_offsets"))


# --- the job -----------------------------------------------------------------



