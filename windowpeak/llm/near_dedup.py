"""Classes of near-duplicate documents by order-aware min-hashing.

A document is its sequence of five-word shingles, where a repeated shingle
carries its number of occurrence. Each sketch takes the few shingles with the
smallest hashes and keeps them in text order, so documents share a sketch only
if they agree in wording and in order. Documents that share one are candidates;
a banded alignment of their shingles decides.

Of the documents that share a sketch, two central ones are compared with all
others, so most of a group of thousands ends up in one class after two
comparisons for each. What can still be missing are links between classes. Where
few documents share the sketch, those of different classes are compared in
pairs. Where many do, the documents outside the sketch's largest class are
looked up in an index of all that share it, block by block: no pairs are made,
and no link is left out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowpeak.llm.common import map_texts, maybe_in, stored, text_or_empty, utf8_texts
from windowpeak.llm.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
# Copies at the threshold share one sketch of 3 shingles with p = 0.8 ** 3, so
# they miss all of them once in about 30,000 times.
SKETCHES = 14
SKETCH_SHINGLES = 3
# Where no more texts share a sketch, those of different classes are compared in
# pairs, and where more do, by an index.
MAX_PAIRED = 32
# Shingles of an index, and of the texts looked up in it, by task: what a task
# holds and does stays the same however many texts share a sketch.
INDEX_SHINGLES = 1 << 19
PROBE_SHINGLES = 1 << 15
# A text compared with more others than this is sent to several tasks, and so are
# the texts of a sketch that more than this share.
MAX_PARTNERS = 500

# ASCII letters in lower case; what is neither letter nor digit ends a word.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_MULTIPLIERS = np.random.default_rng(11).integers(1 << 62, size=(SKETCHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """The hashes of a text's shingles in order, each different. A text with
    fewer words than a shingle is one shingle; one without words has none."""
    words = np.fromiter(map(crc32, text.decode().lower().encode().translate(_WORD_BYTES).split()), np.uint64)
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for at in range(width):
        hashes = (hashes ^ words[at : at + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes, kind="stable")
    again = np.flatnonzero(hashes[order][1:] == hashes[order][:-1]) + 1
    if len(again):
        number = np.arange(len(order))
        firsts = np.where(np.isin(number, again, assume_unique=True), 0, number)
        hashes[order] += (number - np.maximum.accumulate(firsts)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return hashes


def sketches(hashes: np.ndarray) -> list[int]:
    """One hash per sketch, of its smallest shingles in text order."""
    if not len(hashes):
        return []
    mixed = hashes[None, :] * _MULTIPLIERS
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    if len(hashes) > SKETCH_SHINGLES:
        least = np.sort(np.argpartition(mixed, SKETCH_SHINGLES, axis=1)[:, :SKETCH_SHINGLES], axis=1)
    else:
        least = np.tile(np.arange(len(hashes)), (SKETCHES, 1))
    found = np.arange(1, SKETCHES + 1, dtype=np.uint64)
    for column in hashes[least].T:
        found = (found ^ column) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(31)
    return found.view(np.int64).tolist()


def similarity(one: np.ndarray, places: dict[int, int]) -> float:
    """The share of shingles that an alignment of two texts pairs up: those in
    the same order in both, over all. ``places`` gives each shingle's place in
    the other text. Pairs so far apart that the texts can't be similar enough
    lie outside the band and don't count. Texts with too few shingles in
    common to be similar enough have a similarity of 0."""
    common = sum(map(places.__contains__, one.tolist()))
    if common < (len(one) + len(places) - common) * SIMILARITY:
        return 0.0
    band = (len(one) + len(places)) * (1 - SIMILARITY) / (1 + SIMILARITY)
    ends: list[int] = []  # the smallest last place of an alignment of each length
    for at, shingle in enumerate(one.tolist()):
        place = places.get(shingle)
        if place is None or abs(place - at) > band:
            continue
        if not ends or place > ends[-1]:
            ends.append(place)
        else:
            ends[bisect_left(ends, place)] = place
    return len(ends) / (len(one) + len(places) - len(ends))


def _similar_size(one: str, other: str) -> Column:
    """Whether two numbers of shingles are close enough for similar texts."""
    return F.least(one, other) >= F.greatest(one, other) * SIMILARITY


def _central_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of texts that share a sketch: each text (``a``) with two central
    ones (``b``) of its sketches.

    Copies of one text are more like it than like each other, and the text whose
    sketches most others share is the nearest to it. The second one is the most
    central of a quarter of the texts."""
    rank = [F.col("sharing"), F.col("node"), F.col("size")]
    quarter = (F.pmod(F.xxhash64("node"), F.lit(4)) == 0).alias("drawn")
    pivots = shared.groupBy("sketch").agg(F.array(F.max(F.struct(F.lit(True).alias("drawn"), *rank)), F.max(F.struct(quarter, *rank))).alias("pivots"), F.max("n").alias("n"))
    # A sketch of many texts is dealt to several tasks, each with both pivots.
    parts = F.ceil(F.col("n") / MAX_PARTNERS).cast("int")
    pivots = pivots.select("sketch", "pivots", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    pairs = shared.withColumn("part", F.pmod(F.hash("node"), parts)).join(pivots, ["sketch", "part"]).select(F.col("node").alias("a"), "size", F.explode("pivots").alias("pivot"))
    return pairs.where((F.col("a") != F.col("pivot.node")) & _similar_size("size", "pivot.size")).select("a", F.col("pivot.node").alias("b")).distinct()


def _between_classes(known: DataFrame) -> DataFrame:
    """All pairs of texts of different classes that share one of the sketches
    few texts have, so each text gets a bounded number of partners by sketch."""
    known = known.where(F.col("n") <= MAX_PAIRED)
    one, other = (known.select("sketch", *(F.col(name).alias(f"{name}_{side}") for name in ("node", "component", "size"))) for side in "ab")
    pairs = one.join(other, "sketch").where("node_a > node_b and component_a <> component_b").where(_similar_size("size_a", "size_b"))
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with both texts, those with the same ``b`` in a row. A ``b`` of
    many pairs is copied to several tasks, each with a part of them."""
    spark = pairs.sparkSession
    often = pairs.groupBy("b").agg(F.ceil(F.count("*") / MAX_PARTNERS).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    one = pairs.join(often, "b", "left").withColumn("part", F.pmod(F.hash("a"), parts)).drop("parts")
    one = one.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    other = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")).join(often, "b", "left")
    other = other.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    # A set number of tasks: few bytes of pairs can be much work.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return one.repartition(tasks, "b", "part").join(other, ["b", "part"]).sortWithinPartitions("b", "part")


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts are similar enough."""
    last, places = None, {}
    for batch in batches:
        kept = []
        for b, text_a, text_b in zip(batch["b"].to_pylist(), utf8_texts(batch["text_a"]), utf8_texts(batch["text_b"]), strict=True):
            if b != last:
                last, places = b, {h: at for at, h in enumerate(shingles(text_b).tolist())}
            kept.append(similarity(shingles(text_a), places) >= SIMILARITY)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(kept, pa.bool_()))


class _Index:
    """Texts by the shingles they hold."""

    def __init__(self, nodes: list[int], classes: list[int], texts: list[np.ndarray]):
        self.nodes, self.classes, self.texts = nodes, np.array(classes, np.int64), texts
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        hashes = np.concatenate(texts)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.holders = hashes[order], np.repeat(np.arange(len(texts), dtype=np.int32), self.sizes)[order]

    def linked(self, text: np.ndarray, own: int, joined: set[tuple[int, int]]) -> Iterator[int]:
        """A similar text of each class that ``joined`` does not yet connect
        with ``own``, the class of ``text``; adds the new connections."""
        starts, ends = (np.searchsorted(self.hashes, text, side).tolist() for side in ("left", "right"))
        held = [self.holders[start:end] for start, end in zip(starts, ends, strict=True) if start < end]
        if not held:
            return
        common = np.bincount(np.concatenate(held), minlength=len(self.sizes))
        enough = (common >= (len(text) + self.sizes - common) * SIMILARITY) & (self.classes != own)
        places = {h: at for at, h in enumerate(text.tolist())} if enough.any() else {}
        for at in np.flatnonzero(enough).tolist():
            connection = (own, int(self.classes[at]))
            if connection not in joined and similarity(self.texts[at], places) >= SIMILARITY:
                joined.add(connection)
                yield self.nodes[at]


def _looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between texts of different classes in one block, whose indexed
    texts come before those to look up."""
    block, index, joined, held = None, None, set(), []
    for batch in batches:
        links = []
        keys = zip(*(batch[name].to_pylist() for name in ("sketch", "probes", "indexed")), strict=True)
        for key, probe, node, own, text in zip(keys, *(batch[name].to_pylist() for name in ("probe", "node", "component")), utf8_texts(batch["text"]), strict=True):
            if key != block:
                block, index, joined, held = key, None, set(), []
            if not probe:
                held.append((node, own, shingles(text)))
                continue
            if held:
                index, held = _Index(*map(list, zip(*held, strict=True))), []
            if index is not None:
                links += [(node, other) for other in index.linked(shingles(text), own, joined)]
        yield pa.record_batch([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], ["a", "b"])


def _between_crowds(known: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts of different classes that share a sketch with many.

    One of the two is outside the largest class of that sketch, so only such
    texts are looked up. Both sides are cut into blocks by their shingles."""
    crowded = known.where(F.col("n") > MAX_PAIRED)
    classes = crowded.groupBy("sketch", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    sums = classes.groupBy("sketch").agg(F.max(F.struct("n", "component", "size")).alias("main"), F.sum("size").alias("size"))
    sums = sums.where(F.col("size") > F.col("main.size")).select(
        "sketch",
        F.col("main.component").alias("main"),
        F.ceil(F.col("size") / INDEX_SHINGLES).cast("int").alias("index_blocks"),
        F.ceil((F.col("size") - F.col("main.size")) / PROBE_SHINGLES).cast("int").alias("probe_blocks"),
    )
    crowded = crowded.join(sums, "sketch")
    block = lambda count: F.pmod(F.xxhash64("node", "sketch"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["sketch", "node", "component"]
    indexed = crowded.select(*columns, F.lit(False).alias("probe"), block("index_blocks").alias("indexed"), each("probe_blocks").alias("probes"))
    probes = crowded.where("component <> main").select(*columns, F.lit(True).alias("probe"), each("index_blocks").alias("indexed"), block("probe_blocks").alias("probes"))
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["sketch", "probes", "indexed"]
    rows = indexed.unionByName(probes).join(texts, "node").repartition(tasks, *key).sortWithinPartitions(*key, "probe")
    return rows.mapInArrow(_looked_up, "a long, b long")


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The links among ``pairs``."""
    return _with_texts(stored(pairs, "near-pairs"), texts).mapInArrow(_aligned, "a long, b long")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``class_id`` (the
    smallest id of its class; null if none has one), ``class_size`` and
    ``is_first``, whether the row has the smallest id and text hash.

    Equal texts are always one class, also empty ones; null counts as empty.
    """

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [shingles(t) for t in utf8_texts(batch["__text"])]
            found = [pa.array(map(len, hashes), pa.int32()), pa.array(map(sketches, hashes), pa.list_(pa.int64()))]
            yield pa.record_batch([batch["doc_id"], batch["node"], *found], ["doc_id", "node", "size", "sketches"])

    hashed = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("node"), text_or_empty().alias("text"))
    rows = stored(map_texts(hashed, ["doc_id", "node"], sketched, "size int, sketches array<long>"), "sketches")
    listed = rows.select("node", "size", F.explode("sketches").alias("sketch")).distinct()
    several = listed.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    sharing = F.sum("n").over(Window.partitionBy("node"))
    shared = stored(listed.join(several, "sketch").withColumn("sharing", sharing), "shared-sketches")

    named = shared.select("node").distinct()
    texts = maybe_in(hashed.select("node", "text"), "node", named).dropDuplicates(["node"])
    texts = stored(texts.join(named, "node", "left_semi"), "near-texts")
    links = _compared(_central_pairs(shared), texts)
    classes = connected_components(links)
    known = stored(shared.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")), "near-classes")
    more = _compared(_between_classes(known), texts).unionByName(_between_crowds(known, texts))
    classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    grouped = rows.select("doc_id", "node").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")
    sizes = grouped.groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("class_size"))
    return grouped.join(sizes, "component").select(
        "doc_id", F.col("node").alias("text_hash"), F.col("first.doc_id").alias("class_id"), "class_size", (order == F.col("first")).alias("is_first")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class: the one with the smallest id (null
    last), and of rows that share it the smallest text hash."""
    first = duplicate_classes(docs).where("is_first").groupBy("doc_id", "text_hash").agg(F.count("*").alias("__rows"))
    first = stored(first, "near-first").withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    same = (F.xxhash64(text_or_empty()) == F.col("__hash")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    found = docs.join(first, same)
    repeated = found.where("__rows > 1").dropDuplicates(["__id", "__hash"])
    return found.where("__rows = 1").unionByName(repeated).select(*docs.columns)
