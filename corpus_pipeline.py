"""A corpus pipeline: raw documents in, encoded training documents out.

Each stage takes the session, the documents its predecessor kept and the folder
of tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowpeak.llm import line_dedup, mixing, near_dedup, pieces, quality
from windowpeak.llm.common import stored, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model, docs.columns, "__score").where(F.col("__score") >= quality.KEEP_FROM).drop("__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus. A document
    that has nothing else goes; one that was empty before stays."""
    found = line_dedup.drop_repeated_lines(docs, "__dropped_lines").where((F.col("__dropped_lines") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_dedup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    text = F.col("text")
    measured = docs.select(
        F.struct(*docs.columns).alias("row"), "doc_id", "source", "lang", mixing.form_topic(text).alias("topic"), mixing.token_count(text).alias("tokens")
    )
    return mixing.mix(measured).where("kept").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as vocabulary pieces."""
    return pieces.encode_texts(docs, pieces.load_vocabulary(), ["doc_id", "lang", "source"])


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each written before the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
