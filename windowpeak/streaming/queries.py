"""Entry points of the streaming queries: each takes a Spark session and the
folder holding the tables, runs its stream to the end of the input and returns
what the stream wrote, read back."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowpeak.operators.argmax import keyed_argmax
from windowpeak.plans.queries import DEFAULT_TOPIC, table
from windowpeak.sources.topics import read_topic_stream
from windowpeak.workspace import new_folder


def topic_source_query(spark, tables_dir, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Read one topic as a stream of raw records into a table; the read
    positions are kept in the query's checkpoint."""
    out = new_folder(spark, "topic_source")
    stream = read_topic_stream(
        spark, topic, archive_path=f"{tables_dir.rstrip('/')}/topic_records.parquet"
    )
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/records")
