"""Quality rules per text, and verdicts on the hosts the texts come from.

A text fails on its own if it is too short or repeats itself. Rule failures are
then added up by host. Hosts with few texts say little by themselves, so each
host's failure rate is drawn towards the rate of all hosts by a beta prior
fitted to them; texts of hosts that still fail too often are dropped as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpeak.llm.common import map_texts, stored, utf8_texts

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
# These failures count against a text's host only: symbols by word, and the share
# of lines that stand earlier in the text.
MAX_SYMBOLS_PERCENT = 30
MAX_DUP_LINES_PERCENT = 30
# A host is dropped if this share of its texts is expected to fail.
MAX_HOST_RATE = 0.5


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in runs of ``window`` words found twice or more."""
    if len(words) < window + 1:
        return 0
    ids: dict[bytes, int] = {}
    names = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    # Name runs of 2, 4, 8, ... words by pairs of names of half the length.
    length = 1
    while length < window:
        step = min(length, window - length)
        pairs = names[:-step] * (len(words) + 1) + names[step:]
        _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if counts.max() == 1:
            return 0
        length += step
    starts = np.flatnonzero(counts[names] > 1)
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + window, -1)
    return int((np.cumsum(marks) > 0).sum())


def text_measures(text: bytes) -> tuple[int, ...]:
    words = text.split()
    letters = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()] if b"\n" in text else []
    return (
        len(words),
        len(letters.decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def measure_texts(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and the measures of every whole text (null: no words)."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_measures(t) for t in utf8_texts(batch["__text"])], np.int64).reshape(-1, len(names))
            yield pa.record_batch([*(batch[c] for c in columns), *map(pa.array, found.T.copy())], [*columns, *names])

    return map_texts(docs, columns, measured, ", ".join(f"{n} long" for n in names))


def host_verdicts(failures: DataFrame, host: str, failed: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Each host's number of texts, its failure rate drawn towards that of all
    hosts, and whether it is dropped. The prior's mean and weight come from the
    hosts' own rates by the method of moments; a null host is one host."""
    hosts = failures.groupBy(host).agg(F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("k"))
    rate = F.col("k") / F.col("n")
    mean = F.sum("k") / F.sum("n")
    # Between-host variance: that of the rates less what chance alone gives.
    spread = F.sum(F.col("n") * rate * rate) / F.sum("n") - mean * mean
    chance = mean * (1 - mean) * F.count("*") / F.sum("n")
    prior = hosts.agg(mean.alias("mean"), F.greatest(spread - chance, F.lit(1e-6)).alias("between")).select(
        F.coalesce("mean", F.lit(0.0)).alias("mean"),
        F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("between") - 1, F.lit(2.0)).alias("weight"),
    )
    drawn = (F.col("k") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select(  # the prior is one row
        host, F.col("n").alias("host_texts"), drawn.alias("host_rate"), (drawn > max_rate).alias("host_dropped")
    )


def judge_by_host(docs: DataFrame, host: str, columns: list[str]) -> DataFrame:
    """``columns``, measures, ``base_failed`` (too short or repetitive),
    ``host_rate`` and ``kept`` (neither the text nor its host fails). Many
    symbols or repeated lines count against the host, but drop no text alone."""
    names = list(dict.fromkeys([*columns, host]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    symbols = 100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("n_words")
    lines = 100 * F.col("n_dup_lines") > MAX_DUP_LINES_PERCENT * F.col("n_lines")
    measured = measure_texts(docs, names).withColumn("base_failed", failed)
    judged = stored(measured.withColumn("__failed", F.col("base_failed") | symbols | lines), "measures")
    verdicts = host_verdicts(judged, host, "__failed").withColumnRenamed(host, "__host")
    return (
        judged.join(verdicts, F.col(host).eqNullSafe(F.col("__host")), "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_dropped"))
        .select(*columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate", "kept")
    )
