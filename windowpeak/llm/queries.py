"""Entry points of the corpus queries: each takes a Spark session and the folder
holding the tables (``documents``, ``labels``, ``pages``, ``embeddings`` as
Parquet), works on all rows of its table, and returns a DataFrame."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowpeak.llm import (
    decontaminate,
    host_rules,
    langid,
    licenses,
    line_dedup,
    manifest,
    mixing,
    near_dedup,
    pieces,
    pii,
    quality,
    ranked_search,
    topk,
)
from windowpeak.llm.common import stored, table


def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the spans with a
    known form, and all spans."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents"))
    kinds = F.transform("known", lambda span: span["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.spans_text(F.col("known")), 256).alias("base_sha256"), pii.spans_text(F.col("spans")).alias("spans"))


def license_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document says on licences."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"), ["doc_id"])


def top_k_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors most like each hundredth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return topk.top_k(vectors, F.col("vec_id") % 100 == 0)


def quality_classifier_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels"))
    scored = quality.score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def host_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules for every document, and the verdict on its source."""
    return host_rules.judge_by_host(table(spark, tables_dir, "documents"), "source", ["doc_id"])


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.duplicate_classes(table(spark, tables_dir, "documents")).select("doc_id", "class_id", "class_size")


def token_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, decoded again as a check."""
    return pieces.encode_texts(table(spark, tables_dir, "documents"), pieces.load_vocabulary(), ["doc_id"])


def repeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the lines that stand earlier in the corpus."""
    docs = table(spark, tables_dir, "documents")
    dropped = line_dedup.repeated_lines(docs).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "dropped")
    docs = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    same = (F.col("text_hash") == F.col("__hash")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    places = F.coalesce("dropped", F.array().cast("array<int>"))
    return docs.join(dropped, same, "left").select("doc_id", F.size(places).cast("long").alias("n_dropped"), places.alias("dropped_lines"))


def page_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, with a text model from the documents."""
    languages, model = langid.fit_languages(table(spark, tables_dir, "documents"))
    return langid.identify_languages(table(spark, tables_dir, "pages"), languages, model, ["page_id"])


def source_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampling rate of every document in the target mix, and the draw."""
    text = F.col("text")
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "lang", mixing.form_topic(text).alias("topic"), mixing.token_count(text).alias("tokens"))
    return mixing.mix(stored(docs, "mix-documents"))


def dataset_manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle proof of every document, checked on a copy in which a fifth of
    the documents have lost their capital letters."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaf = manifest.row_digest(*map(F.col, columns))
    found = F.when(tampered, manifest.row_digest(*map(F.col, columns[:-1]), lowered)).otherwise(leaf)
    leaves = table(spark, tables_dir, "documents").select("doc_id", "source", leaf.alias("leaf"), found.alias("found"))
    proofs = manifest.proofs(leaves, "source", "doc_id")
    folded = manifest.folded_root(F.col("row.found"), F.col("proof"))
    return proofs.select("row.doc_id", "row.leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def ranked_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most relevant to each benchmark text."""
    return ranked_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def benchmark_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages,
    and which benchmark texts these come from."""
    found = decontaminate.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
