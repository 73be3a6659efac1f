"""Exact search for the vectors with the largest inner products.

Vectors are cut to integers, so scores are exact and the same on any cluster.
Both sides are packed into blocks, and every block of queries meets every block
of vectors. There, the vectors are stored by component like postings: for each
component, the queries that hold it add their weight times its postings to a
dense array of scores. Each pair of blocks passes on only its best few.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
QUERIES_PER_BLOCK = 512
VECTORS_PER_BLOCK = 8192

_BLOCK = "n long, width long, ids binary, weights binary"


def integer_vectors(df: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``id`` and ``weights``: each component x as floor(1024 * x). Vectors that
    are null or hold a null or non-finite component are left out."""
    x = lambda v: v.cast("double")
    bad = lambda v: v.isNull() | F.isnan(x(v)) | (F.abs(x(v)) == float("inf"))
    return df.where(F.col(vector).isNotNull() & ~F.exists(vector, bad)).select(
        F.col(vector_id).alias("id"), F.transform(vector, lambda v: F.floor(x(v) * SCALE)).alias("weights")
    )


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors, shorter ones filled up with zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []

        def block() -> pa.RecordBatch:
            width = max(map(len, rows))
            weights = np.zeros((len(rows), width), np.int64)
            for at, row in enumerate(rows):
                weights[at, : len(row)] = row
            return pa.record_batch({
                "n": [len(rows)], "width": [width],
                "ids": pa.array([np.array(ids, np.int64).tobytes()], pa.binary()), "weights": pa.array([weights.tobytes()], pa.binary()),
            })

        for batch in batches:
            for vector_id, weights in zip(batch["id"].to_pylist(), batch["weights"].to_pylist(), strict=True):
                ids.append(vector_id)
                rows.append(weights)
                if len(rows) == size:
                    yield block()
                    ids, rows = [], []
        if rows:
            yield block()

    return vectors.mapInArrow(pack, _BLOCK)


def accumulate(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores of all queries (rows) and vectors, one component at a time."""
    width = min(queries.shape[1], vectors.shape[1])
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * width
    kind = np.int32 if largest < 1 << 31 else np.int64
    queries, postings = queries.astype(kind), np.ascontiguousarray(vectors.T.astype(kind))
    scores = np.zeros((len(queries), vectors.shape[0]), kind)
    for row, total in zip(queries, scores, strict=True):
        for component in np.flatnonzero(row[:width]):
            total += row[component] * postings[component]
    return scores


def _digest(weights: np.ndarray) -> int:
    """A number for a vector, the same in every process."""
    return int.from_bytes(blake2b(weights.tobytes(), digest_size=8).digest(), "big", signed=True)


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the k largest scores, ties to the earlier place."""
    if len(scores) > k:
        least = -np.partition(-scores, k - 1)[k - 1]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, its ``k`` best among all other
    rows: ``query_id, rank, vec_id, score``, ties to the smaller id.

    Rows that repeat a query's id and vector count as one query and stay
    candidates for each other. Rows without an id take no part. Scores are
    64-bit integers.
    """
    rows = vectors.where(F.col(vector_id).isNotNull())
    queries = integer_vectors(rows.where(is_query), vector_id, vector).distinct()
    n_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    asked = _packed(queries.repartition(n_blocks), QUERIES_PER_BLOCK)
    asked = asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns))
    given = _packed(integer_vectors(rows, vector_id, vector), VECTORS_PER_BLOCK)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                side = {c: batch[c][pair].as_py() for c in batch.schema.names}
                q = np.frombuffer(side["q_weights"], np.int64).reshape(side["q_n"], -1)
                v = np.frombuffer(side["weights"], np.int64).reshape(side["n"], -1)
                q_ids, ids = np.frombuffer(side["q_ids"], np.int64), np.frombuffer(side["ids"], np.int64)
                order = np.argsort(ids, kind="stable")
                ids, own = ids[order], (q * q).sum(1)
                # One more than asked for, as the query itself may be among them.
                found = [(at, best_places(row, k + 1), row) for at, row in enumerate(accumulate(q, v[order]))]
                places, n = np.concatenate([p for _, p, _ in found]), [len(p) for _, p, _ in found]
                yield pa.record_batch({
                    "query_id": pa.array(np.repeat(q_ids, n)),
                    "query": pa.array(np.repeat([_digest(w) for w in q], n)),
                    "own": pa.array(np.repeat(own, n)),
                    "vec_id": pa.array(ids[places]),
                    "score": pa.array(np.concatenate([row[p] for _, p, row in found]).astype(np.int64)),
                })

    found = given.crossJoin(asked).mapInArrow(search, "query_id long, query long, own long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    itself = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    # Of equal rows any one is the query itself: the first is taken out.
    first_self = F.min(F.when(itself, F.col("place"))).over(Window.partitionBy("query_id", "query"))
    return (
        found.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k + 1)
        .withColumn("self", first_self)
        .where(F.col("self").isNull() | (F.col("place") != F.col("self")))
        .withColumn("rank", (F.col("place") - F.when(F.col("place") > F.col("self"), 1).otherwise(0)).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
