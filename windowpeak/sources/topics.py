"""Reading and publishing the message topic.

Live topics go through Spark's Kafka connector; an archive of topic records
in the same raw layout (a Parquet table) can stand in for the topic, read as a
table or replayed as a stream. The connector is a deployment dependency
(``org.apache.spark:spark-sql-kafka-0-10_2.13``); nothing here imports it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowpeak.operators.records import RAW_COLUMNS, encode_records, migrated_records

RAW_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# Consumer settings of the job: its group and where a group without a usable
# commit starts.
CONSUMER_GROUP = "test"
OFFSET_RESET = "latest"


def kafka_source_options(
    brokers: str, topic: str, extra: dict[str, str] | None = None
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``: brokers as a comma-separated
    list, one topic, reading from the latest offsets when nothing is saved.
    ``extra`` passes further ``kafka.*`` consumer settings, such as
    ``kafka.group.id``."""
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": OFFSET_RESET,
    }
    opts.update(extra or {})
    return opts


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An archived topic (raw record layout) as a table."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_topic(spark: SparkSession, topic: str, brokers: str) -> DataFrame:
    """All records that a live topic holds now, as a table."""
    options = {**kafka_source_options(brokers, topic), "startingOffsets": "earliest"}
    return spark.read.format("kafka").options(**options).load().select(RAW_COLUMNS)


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    brokers: str | None = None,
    archive_path: str | None = None,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One topic as an unbounded stream of raw records.

    With ``brokers`` it reads the live topic; with ``archive_path`` (a Parquet
    file or folder of raw records) it replays the archive as a file stream and
    keeps only the named topic. Read positions are saved in the checkpoint of
    the query that consumes the stream.
    """
    if brokers:
        reader = spark.readStream.format("kafka").options(
            **kafka_source_options(brokers, topic, options)
        )
        return reader.load().select(RAW_COLUMNS)
    if not archive_path:
        raise ValueError("give brokers for a live topic or archive_path for a replay")
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_path.endswith(".parquet"):
        # A stream takes a single file only by a pattern; this one fits no other
        # name, and a table stored as a folder of files as well.
        archive_path = f"{archive_path[:-1]}[t]"
    return reader.parquet(archive_path).where(F.col("topic") == F.lit(topic)).select(RAW_COLUMNS)


def publish(keyed: DataFrame, topic: str, brokers: str | None = None, path: str | None = None):
    """Publish typed rows (``key``, ``value``) to a topic in the wire format.

    With ``brokers`` it writes to the live topic; with ``path`` it appends to
    a Parquet topic archive instead. Returns the encoded rows that were sent.
    """
    encoded = encode_records(keyed, topic)
    if brokers:
        encoded.write.format("kafka").option("kafka.bootstrap.servers", brokers).option(
            "topic", topic
        ).save()
    elif path:
        encoded.write.mode("append").parquet(path)
    else:
        raise ValueError("give brokers for a live topic or path for an archive")
    return encoded


def migrate_topic(raw: DataFrame, source: str, target: str, quarantine: str, brokers: str | None = None, path: str | None = None) -> None:
    """Republish the records of an older producer's topic in the present wire
    format, to the live topic ``target`` or an archive at ``path``. Records that
    cannot be converted go to the table ``quarantine``, with their raw payload."""
    if not (brokers or path):
        raise ValueError("give brokers for a live topic or path for an archive")
    good, rejected = migrated_records(raw, source, target)
    rejected.write.mode("overwrite").parquet(quarantine)
    if brokers:
        good.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", brokers).save()
    else:
        good.write.mode("append").parquet(path)


def publish_stream(keyed: DataFrame, topic: str, brokers: str, checkpoint_location: str):
    """Publish a stream of typed rows to a live topic in the wire format; the
    checkpoint records which micro-batches were sent. Returns the running
    query."""
    return (
        encode_records(keyed, topic)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint_location)
        .start()
    )
