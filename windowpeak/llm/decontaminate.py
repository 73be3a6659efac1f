"""Find passages of benchmark texts in training documents, and remove them.

A benchmark text is cut into windows of ten consecutive words. The set of their
hashes goes to every task, which slides over the words of its documents; where a
hash is in the set, the words themselves are compared. Documents are read once
and not moved, however many of them share a passage.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpeak.llm.common import plain_words, stored, utf8_texts

WINDOW = 10
# Bytes of benchmark texts whose windows one pass over the documents looks for:
# what is sent to the tasks has a fixed bound, and more text takes more passes.
BYTES_PER_PASS = 1 << 22

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 22  # bits of a hash that a first, quick look uses


def window_hashes(words: list[bytes], longest: int) -> Iterator[np.ndarray]:
    """The hashes of all windows of 1, 2, ... ``longest`` words."""
    single = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    hashes = np.zeros(len(words) + 1, np.uint64)
    for width in range(1, min(longest, len(words)) + 1):
        hashes = hashes[:-1] * _FACTOR + single[width - 1 :]
        yield hashes


class Windows:
    """The windows of benchmark texts, by width, hash and words."""

    def __init__(self, texts: list[tuple[str, bytes]]):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, set[int]] = defaultdict(set)
        for item, text in texts:
            words = plain_words(text)
            width = min(WINDOW, len(words))
            if not width:
                continue
            *_, last = window_hashes(words, width)
            hashes[width].update(last.tolist())
            for at in range(len(words) - width + 1):
                self.items[b" ".join(words[at : at + width])].add(item)
        self.longest = max(hashes, default=0)
        self.hashes = {width: np.array(sorted(found), np.uint64) for width, found in hashes.items()}
        self.slots = {}
        for width, found in self.hashes.items():
            self.slots[width] = np.zeros(1 << _SLOTS, np.bool_)
            self.slots[width][self._slot(found)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _FACTOR >> np.uint64(64 - _SLOTS)).astype(np.int64)

    def found_in(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The spans of ``words`` (start and end, overlapping ones joined) that
        any window covers, and the items these windows come from."""
        covered, items = [], set()
        for width, hashes in enumerate(window_hashes(words, self.longest), 1):
            if width not in self.hashes:
                continue
            places, known = np.flatnonzero(self.slots[width][self._slot(hashes)]), self.hashes[width]
            nearest = np.minimum(np.searchsorted(known, hashes[places]), len(known) - 1)
            for at in places[known[nearest] == hashes[places]].tolist():
                named = self.items.get(b" ".join(words[at : at + width]))
                if named:
                    covered.append((at, at + width))
                    items |= named
        return joined_spans(covered), items


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, with those that overlap or touch made one."""
    found: list[list[int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1][1] = max(found[-1][1], end)
        else:
            found.append([start, end])
    return [(start, end) for start, end in found]


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    kept, end_of_last = [], 0
    places = [word.span() for word in _WORD.finditer(text)] if spans else []
    for start, end in spans:
        kept.append(text[end_of_last : places[start][0]])
        end_of_last = places[end - 1][1]
    return b"".join([*kept, text[end_of_last:]])


def _scanned(rows: DataFrame, windows: Windows, text_after: str) -> DataFrame:
    """``rows`` with what ``windows`` finds added to ``found``. Texts come back
    as they are ("same"), without the passages ("clean"), or not ("none")."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = utf8_texts(batch["text"]), []
            for at, (text, before) in enumerate(zip(texts, batch["found"].to_pylist(), strict=True)):
                words = plain_words(text)
                spans, items = windows.found_in(words)
                if before:
                    spans = joined_spans(spans + [(s["start"], s["end"]) for s in before["spans"]])
                    items = items.union(before["items"])
                found.append({"n_words": len(words), "spans": [{"start": s, "end": e} for s, e in spans], "items": sorted(items)})
                if text_after == "clean" and spans:
                    texts[at] = without_spans(text, spans)
            columns = {"row": batch["row"], "found": pa.array(found, batch.schema.field("found").type)}
            if text_after == "clean":
                given = batch["text"].is_valid().to_pylist()
                columns["text"] = pa.array([t if ok else None for t, ok in zip(texts, given, strict=True)], pa.binary()).cast(pa.string())
            elif text_after == "same":
                columns["text"] = batch["text"]
            yield pa.record_batch(columns)

    names = ["row", "found"] if text_after == "none" else ["row", "found", "text"]
    return rows.mapInArrow(scan, rows.select(*names).schema)


def find_passages(docs: DataFrame, items: DataFrame, columns: list[str], item_id: str = "item_id", text_after: str = "none") -> DataFrame:
    """``row`` (the ``columns`` of each document) and ``found``: ``n_words``,
    ``spans`` (by word, from 0, end exclusive) that stand in a text of ``items``
    too, and the ids of these ``items`` as text, in order.

    A passage is ten words in a row, whatever stands between them; a shorter
    item must be there as a whole. Null texts have no words, and items without
    words or id are never found. ``text_after`` adds each document's ``text``,
    as it is ("same") or without the passages ("clean").
    """
    found_type = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"
    rows = docs.select(F.struct(*columns).alias("row"), F.lit(None).cast(found_type).alias("found"), "text")
    asked = items.select(F.col(item_id).cast("string").alias("item"), F.col("text").cast("binary").alias("text")).where("item is not null and text is not null")
    asked = stored(asked.distinct(), "benchmark-texts")
    passes = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_PASS))
    for turn in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == turn)
        windows = Windows([(row.item, bytes(row.text)) for row in part.toLocalIterator()])
        if turn < passes - 1:
            rows = stored(_scanned(rows, windows, "same"), "scanned-documents")
        else:
            rows = _scanned(rows, windows, text_after)
    return rows


def remove_passages(docs: DataFrame, items: DataFrame, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the passages of ``items`` in ``text``, or without the
    documents that hold any. Other columns stay as they are."""
    if whole_documents:
        return find_passages(docs, items, docs.columns).where(F.size("found.spans") == 0).select("row.*")
    cleaned = find_passages(docs, items, [c for c in docs.columns if c != "text"] or ["text"], text_after="clean")
    return cleaned.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
