"""Text quality by a support vector machine over naive Bayes features.

A text is the set of its hashed n-grams: byte trigrams, words, word pairs, and
runs of one repeated word. Each indicator is scaled by the log of how much more
often it occurs in good texts than in bad ones, each text is brought to unit
length, and a linear hinge-loss model is fitted by dual coordinate descent. A
logistic curve over the margins turns them into scores from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowpeak.llm.common import map_texts, utf8_texts

BUCKETS = 1 << 17
# At most so many labelled texts are used to fit a model.
MAX_SAMPLE = 8192
KEEP_FROM = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all ids, kept from fitting to measure accuracy."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


class NGrams:
    """The distinct n-gram buckets of a text."""

    def __init__(self) -> None:
        self._last = np.zeros(BUCKETS, np.int64)

    def __call__(self, text: bytes) -> np.ndarray:
        raw = np.frombuffer(text, np.uint8).astype(np.uint32)
        found = []
        if len(raw) > 2:
            found.append((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761))
        words = np.fromiter(map(crc32, text.split()), np.uint32)
        if len(words):
            found.append(words * np.uint32(2246822519))
            found.append((words[:-1] * np.uint32(3266489917) + words[1:]) * np.uint32(668265263))
            again = words[1:] == words[:-1]
            for length in (2, 3, 4):
                if again.any():
                    found.append(np.array([length * 374761393 % (1 << 32)], np.uint32))
                again = again[1:] & again[:-1]
        if not found:
            return np.zeros(0, np.int64)
        grams = (np.concatenate(found) >> np.uint32(15)).astype(np.int64)
        # Of the places that hold one bucket, the last one written stays.
        places = np.arange(len(grams))
        self._last[grams] = places
        return grams[self._last[grams] == places]


@dataclass
class Model:
    ratio: np.ndarray
    weight: np.ndarray
    slope: float
    offset: float

    def margin(self, grams: np.ndarray) -> float:
        scaled = self.ratio[grams]
        return float(scaled @ self.weight[grams]) / (float(np.sqrt(scaled @ scaled)) or 1.0)

    def score(self, grams: np.ndarray) -> float:
        at = np.clip(self.slope * self.margin(grams) + self.offset, -30, 30)
        return float(1 / (1 + np.exp(-at)))


def fit(texts: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 12) -> Model:
    """Fit on n-gram sets and their labels (True: good).

    With no text of one class there is nothing to tell apart: every score is
    then the smoothed share of good texts.
    """
    n_good, n_bad = int(good.sum()), int((~good).sum())
    prior = float(np.log((n_good + 1) / (n_bad + 1)))
    if not n_good or not n_bad:
        return Model(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), 0.0, prior)
    counts = np.zeros((2, BUCKETS))
    for grams, label in zip(texts, good, strict=True):
        counts[int(label), grams] += 1
    ratio = np.log((counts[1] + 1) / (n_good + 2)) - np.log((counts[0] + 1) / (n_bad + 2))
    rows = []
    for grams in texts:
        scaled = ratio[grams]
        rows.append(scaled / (np.sqrt(scaled @ scaled) or 1.0))
    sign = np.where(good, 1.0, -1.0)
    # Each class gets the same total cost, however rare it is.
    most = cost * np.where(good, len(good) / (2 * n_good), len(good) / (2 * n_bad))
    weight, dual, order = np.zeros(BUCKETS), np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            grams, row = texts[i], rows[i]
            if not len(grams):
                continue
            gradient = sign[i] * (row @ weight[grams]) - 1
            new = min(max(dual[i] - gradient, 0.0), most[i])  # the row has length 1
            if new != dual[i]:
                weight[grams] += (new - dual[i]) * sign[i] * row
                dual[i] = new
    margins = np.array([row @ weight[grams] for grams, row in zip(texts, rows, strict=True)])
    slope, offset = _logistic(margins, good)
    return Model(ratio.astype(np.float32), weight.astype(np.float32), slope, offset)


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best fits the labels, by
    Newton steps with a small penalty that keeps separable labels finite."""
    x, at = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - good) + 0.01 * at
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        at -= np.clip(step, -5, 5)
    return max(float(at[0]), 0.0), float(at[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> Model:
    """Fit on at most ``max_sample`` labelled documents outside the held-out
    fifth, picked by a hash of their ids. Null labels, ids and texts of
    unlabelled documents take no part; a repeated label counts again."""
    picked = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", (F.col("quality") == 1).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good")
        .limit(max_sample)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "good")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = NGrams()
        for batch in batches:
            sets = [grams(t).astype(np.int32).tobytes() for t in utf8_texts(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "good": batch["good"], "grams": pa.array(sets, pa.binary())})

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(r for b in batches for r in zip(*(b[c].to_pylist() for c in ("doc_id", "good", "grams")), strict=True))
        model = fit([np.frombuffer(r[2], np.int32) for r in rows], np.array([r[1] for r in rows], bool))
        yield pa.record_batch({
            "ratio": pa.array([model.ratio.tobytes()], pa.binary()), "weight": pa.array([model.weight.tobytes()], pa.binary()),
            "slope": [model.slope], "offset": [model.offset],
        })

    row = (
        sample.mapInArrow(extracted, "doc_id long, good boolean, grams binary")
        .repartition(1)
        .mapInArrow(fitted, "ratio binary, weight binary, slope double, offset double")
        .first()
    )
    if row is None:
        return fit([], np.zeros(0, bool))
    return Model(np.frombuffer(row.ratio, np.float32), np.frombuffer(row.weight, np.float32), row.slope, row.offset)


def score_quality(docs: DataFrame, model: Model, columns: list[str], out: str = "score") -> DataFrame:
    """``columns`` of every document and its score, from the whole text (null:
    as an empty one) and nothing else."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = NGrams()
        for batch in batches:
            scores = [model.score(grams(t)) for t in utf8_texts(batch["__text"])]
            yield pa.record_batch([*(batch[c] for c in columns), pa.array(scores, pa.float64())], [*columns, out])

    return map_texts(docs, columns, scored, f"{out} double")
