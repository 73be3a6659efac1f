"""Encode texts to vocabulary pieces and back.

An Aho-Corasick automaton over all pieces reports, at each position of a text,
every piece that ends there; one pass over those matches keeps the best score
per position (Viterbi), and walking back gives the best segmentation. What no
piece covers becomes byte pieces, so decoding returns the exact text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import merge
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpeak.llm.common import map_texts

SPACE = "▁"  # stands for a space inside pieces
# So many segmented words are remembered per task before starting anew.
REMEMBERED = 1_000_000
NONE = float("-inf")
BY_BYTES = -1e6  # a last resort, below any way that pieces offer


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with scores by id; ``byte_ids[b]`` is the piece of the byte b."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    special: frozenset[int]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces. The default is
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
    by_name = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
    scores = [model.get_score(i) for i in ids]
    plain = [s for i, s in enumerate(scores) if i not in special]
    if min(plain) < -1000:
        # Ranks, not log probabilities: by Zipf's law, p is about 1 / (c * rank).
        top, total = max(plain), math.log(len(plain)) + 0.58
        scores = [-math.log(max(top - s, 0) + 1) - math.log(total) for s in scores]
    return Vocabulary(
        tuple(model.id_to_piece(i) for i in ids), tuple(scores),
        tuple(by_name[f"<0x{b:02X}>"] for b in range(256)), special,
    )


class _Known(dict):
    """The piece ids of words as packed integers, computed when first asked for."""

    def __init__(self, segment: Callable[[str], list[int]]) -> None:
        self._segment = segment

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self._segment(word)).tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._byte_ids = vocabulary.byte_ids
        self._matches = ahocorasick.Automaton()
        plain = [(i, p) for i, p in enumerate(vocabulary.pieces) if i not in vocabulary.special and p]
        for i, piece in plain:
            self._matches.add_word(piece, (len(piece), vocabulary.scores[i], i))
        self._matches.make_automaton()
        self._bytes = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for b, i in enumerate(vocabulary.byte_ids):
            self._bytes[i] = bytes([b])
        # Where no piece crosses from a word into the next space, or holds a
        # line break, words can be segmented one by one and remembered.
        split = not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for _, p in plain)
        self._words = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+" if split else "(?s).+")
        self._known = _Known(self.segment)
        self._mark = np.array([vocabulary.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()

    def segment(self, word: str) -> list[int]:
        """The best-scoring pieces of ``word``; spaces must be marked already."""
        found = self._best(word, self._matches.iter(word))
        if found is None:  # no piece covers some character
            by_bytes = ((at, (1, BY_BYTES, -1)) for at in range(len(word)))
            found = self._best(word, merge(self._matches.iter(word), by_bytes, key=itemgetter(0)))
        ids = []
        for at, piece in found:
            ids.extend([piece] if piece >= 0 else [self._byte_ids[b] for b in word[at].encode()])
        return ids

    @staticmethod
    def _best(word: str, matches: Iterable[tuple[int, tuple[int, float, int]]]) -> list[tuple[int, int]] | None:
        """The start and piece of each step of the best way through ``word``,
        from all matches (last place, (length, score, piece)) in text order."""
        best = [0.0] + [NONE] * len(word)
        last = best[:]
        for end, match in matches:
            total = best[end + 1 - match[0]] + match[1]
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, match
        at, steps = len(word), []
        if best[at] == NONE:
            return None
        while at:
            length, _, piece = last[at]
            at -= length
            steps.append((at, piece))
        return steps[::-1]

    def encode(self, text: str) -> np.ndarray:
        """A space is put in front, as the vocabulary expects, unless the text
        is empty. A mark that stands in the text itself goes by bytes."""
        if not text:
            return np.zeros(0, np.int32)
        parts = (
            b"".join(map(self._known.__getitem__, self._words.findall(part.replace(" ", SPACE))))
            for part in (" " + text).split(SPACE)
        )
        return np.frombuffer(self._mark.join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=1)
def codec_of(vocabulary: Vocabulary) -> Codec:
    """One codec per worker process, which keeps the words it has segmented."""
    return Codec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, columns: list[str]) -> DataFrame:
    """``columns`` of every document, the ids of its pieces (``token_ids``;
    none for an empty or null text), their number (``n_tokens``) and whether
    decoding them gave the text again (``restored``)."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary)
        for batch in batches:
            # Long texts give many ids: pass on a few hundred rows at a time.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part["__text"].to_pylist()]
                ids = [codec.encode(t) for t in texts]
                restored = [codec.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.record_batch(
                    [*(part[c] for c in columns), tokens, pa.array(np.diff(ends).astype(np.int64)), pa.array(restored)],
                    [*columns, "token_ids", "n_tokens", "restored"],
                )

    return map_texts(docs, columns, encoded, "token_ids array<int>, n_tokens long, restored boolean")


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, columns: list[str]) -> DataFrame:
    """``columns`` and the text of every row of ``token_ids`` (null: empty)."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], np.int32)) for ids in batch["token_ids"].to_pylist()]
            yield pa.record_batch([*(batch[c] for c in columns), pa.array(texts, pa.string())], [*columns, "text"])

    schema = encoded.select(*columns, F.lit("").alias("text")).schema
    return encoded.select(*dict.fromkeys([*columns, "token_ids"])).mapInArrow(decoded, schema)
