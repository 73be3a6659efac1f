"""Ranked lexical search: the documents that share the most telling words with
each query text, most relevant first.

Each task turns its documents into posting lists with the final impact of every
word in every document, and puts a range-maximum table over each list. A range
of documents can then score at most the sum of its lists' maxima. The search
always opens the range with the highest bound: it scores the document with the
largest single impact, and the ranges on either side of it get bounds of their
own. It ends when no range can beat the documents found, so most documents are
never scored.

All statistics cover all documents, and scores are integers, so results do not
depend on how the documents are split into tasks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowpeak.llm.common import map_texts, plain_words, stored, utf8_texts

# Share, in per cent, of a document's length that counts against it.
LENGTH_PERCENT = 90
# Bytes of query texts that one pass over the documents serves.
BYTES_PER_PASS = 1 << 22
# Postings that a task holds and searches at a time.
POSTINGS_PER_BLOCK = 1 << 20
# Ranges of one query that are opened together.
RANGES_AT_ONCE = 64


class Postings:
    """Posting lists of a block of documents, each with a range-maximum table.

    ``terms``, ``places`` and ``impacts`` are parallel arrays, one entry for
    each word of each document; a place is the document's number in the block.
    """

    def __init__(self, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray, n_places: int):
        order = np.lexsort((places, terms))
        terms, self.places, self.impacts = terms[order].astype(np.int64), places[order], impacts[order]
        self.n_places = n_places
        self.keys = terms * n_places + self.places
        longest = int(np.bincount(terms).max(initial=1))
        # Row j holds, for each posting, the largest of the 2 ** j from there on;
        # of equal ones the first. Ranges never leave the list of one word.
        self.largest = np.empty((longest.bit_length(), len(terms)), np.int32)
        self.largest[0] = np.arange(len(terms))
        for j in range(1, len(self.largest)):
            half, row = 1 << (j - 1), self.largest[j - 1]
            self.largest[j] = row
            if half < len(row):
                self.largest[j, :-half] = self._larger(row[:-half], row[half:])

    def _larger(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.where(self.impacts[other] > self.impacts[one], other, one)

    def maxima(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The posting with the largest impact of each range."""
        j = np.frexp(ends - starts)[1] - 1
        return self._larger(self.largest[j, starts], self.largest[j, ends - (1 << j)])

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the lists of ``terms`` start and end; empty ones are left out."""
        starts, ends = (np.searchsorted(self.keys, (terms + more) * self.n_places) for more in (0, 1))
        return starts[starts < ends], ends[starts < ends]


def _bounded(postings: Postings, owners: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
    """For each range of documents (``owners``, ascending): its number, highest
    possible score, the place to split it at, and its part of each list."""
    if not len(owners):
        return
    tops = postings.maxima(starts, ends)
    firsts = np.flatnonzero(np.diff(owners, prepend=-1))
    impacts = postings.impacts[tops]
    bounds = np.add.reduceat(impacts, firsts)
    lasts = np.append(firsts[1:], len(owners))
    is_top = np.flatnonzero(impacts == np.repeat(np.maximum.reduceat(impacts, firsts), lasts - firsts))
    splits = postings.places[tops[is_top[np.searchsorted(is_top, firsts)]]]
    for owner, bound, split, first, last in zip(owners[firsts].tolist(), bounds.tolist(), splits.tolist(), firsts.tolist(), lasts.tolist(), strict=True):
        yield owner, bound, split, starts[first:last], ends[first:last]


def best_documents(postings: Postings, terms: np.ndarray, k: int, least: int = 1) -> list[tuple[int, int]]:
    """``(score, place)`` of the ``k`` documents with the highest scores for
    ``terms``, best first, equal ones by place; none that scores below ``least``."""
    found: list[tuple[int, int]] = []  # a heap of (score, -place), the worst first
    ranges: list[tuple] = []  # a heap of (-bound, first place, split, starts, ends)
    starts, ends = postings.lists(terms)
    for _, bound, split, *parts in _bounded(postings, np.zeros(len(starts), np.int64), starts, ends):
        ranges.append((-bound, 0, split, *parts))

    def can_enter(score: int, place: int) -> bool:
        return score >= least and (len(found) < k or (score, -place) > found[0])

    while ranges and can_enter(-ranges[0][0], ranges[0][1]):
        opened = []
        while ranges and len(opened) < RANGES_AT_ONCE and can_enter(-ranges[0][0], ranges[0][1]):
            opened.append(heapq.heappop(ranges))
        _, begins, splits, starts, ends = zip(*opened, strict=True)
        sizes = np.fromiter(map(len, starts), np.int64, len(starts))
        starts, ends, owners = np.concatenate(starts), np.concatenate(ends), np.repeat(np.arange(len(sizes)), sizes)
        wanted = postings.keys[starts] - postings.places[starts] + np.repeat(splits, sizes)
        middles = np.searchsorted(postings.keys, wanted)
        holds = postings.keys[np.minimum(middles, len(postings.keys) - 1)] == wanted
        own = np.where(holds, postings.impacts[np.minimum(middles, len(postings.keys) - 1)], 0)
        for score, place in zip(np.add.reduceat(own, np.cumsum(sizes) - sizes).tolist(), splits, strict=True):
            if can_enter(score, place):
                (heapq.heappush if len(found) < k else heapq.heappushpop)(found, (score, -place))
        for left, low, high in ((True, starts, middles), (False, middles + holds, ends)):
            some = low < high
            for owner, bound, split, *parts in _bounded(postings, owners[some], low[some], high[some]):
                begin = begins[owner] if left else splits[owner] + 1
                if can_enter(bound, begin):
                    heapq.heappush(ranges, (-bound, begin, split, *parts))
    return [(score, -place) for score, place in sorted(found, reverse=True)]


def _document_terms(docs: DataFrame, doc_id: str, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of words, and those in ``numbers`` with how often
    they occur, for documents that have any word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in utf8_texts(batch["__text"]):
                words = plain_words(text)
                counts = Counter(map(numbers.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                terms.append(list(counts))
                times.append(list(counts.values()))
            columns = [batch[doc_id], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [doc_id, "__words", "__terms", "__times"])

    return map_texts(docs, [doc_id], count, "__words long, __terms array<int>, __times array<int>").where("__words > 0")


def _search(docs: DataFrame, texts: list[bytes], doc_id: str, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each of ``texts``: the text's
    place in the list, the document's id and its score."""
    numbers: dict[bytes, int] = {}
    asked = [np.array([numbers.setdefault(w, len(numbers)) for w in set(plain_words(text))], np.int64) for text in texts]
    held = stored(_document_terms(docs, doc_id, numbers), "document-terms")
    n_docs, n_words = held.agg(F.count("*"), F.sum("__words")).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, n in held.select(F.explode("__terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in asked]  # (-score, id is null, id)
        waiting: list[pa.RecordBatch] = []

        def finish_block() -> None:
            block = pa.Table.from_batches(waiting).combine_chunks().sort_by(doc_id)
            waiting.clear()
            terms = block["__terms"].combine_chunks()
            sizes = np.diff(terms.offsets.to_numpy())
            times = block["__times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * block["__words"].to_numpy() * n_docs // n_words
            terms = terms.flatten().to_numpy()
            if not len(terms):
                return
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes)))
            postings = Postings(terms, np.repeat(np.arange(len(sizes)), sizes), impacts, len(sizes))
            ids = block[doc_id]
            for at, wanted in enumerate(asked):
                least = max(1, -best[at][-1][0]) if len(best[at]) == k else 1
                for score, place in best_documents(postings, wanted, k, least):
                    document = ids[place].as_py()
                    best[at].append((-score, document is None, document))
                best[at] = heapq.nsmallest(k, best[at], key=lambda row: row[:2] if row[1] else row)

        n_waiting = 0
        for batch in batches:
            waiting.append(batch)
            n_waiting += len(batch["__terms"].flatten())
            if n_waiting >= POSTINGS_PER_BLOCK:
                finish_block()
                n_waiting = 0
        if waiting:
            finish_block()
        rows = [(at, document, -score) for at, found in enumerate(best) for score, _, document in found]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.record_batch([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], ["item", "doc_id", "score"])

    return held.mapInArrow(search, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, item_id: str = "item_id", doc_id: str = "doc_id") -> DataFrame:
    """For each row of ``items``, the ``k`` documents with the highest scores
    above 0 for its ``text``: ``item_id, rank, doc_id, score``.

    Equal scores go by document id (null last). Null and empty texts find
    nothing and are not found. Items that repeat an id and text are one; those
    that only share the id are ranked as one text with the words of all.
    Documents that repeat an id are ranked each on its own.
    """
    spark = docs.sparkSession
    texts = items.where(F.col("text").isNotNull()).groupBy(F.col(item_id).alias("item_id")).agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    texts = stored(texts, "search-items")
    passes = max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BYTES_PER_PASS))
    found = []
    for turn in range(passes):
        asked = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).select("item_id", F.col("text").cast("binary")).collect()
        ids = spark.createDataFrame([(at, row.item_id) for at, row in enumerate(asked)], f"item int, item_id {texts.schema['item_id'].dataType.simpleString()}")
        found.append(_search(docs, [bytes(row.text) for row in asked], doc_id, k).join(ids, "item").drop("item"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
