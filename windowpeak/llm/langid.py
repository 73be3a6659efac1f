"""The language of web pages, from their text and from what surrounds it.

Each page gives three kinds of evidence: the likelihood of its text under a
byte-trigram model of each language, the language its markup declares, and the
language its address names (a path part or subdomain such as ``/fr/``, or a
national ending). Hosts tend to keep to few languages, so the text evidence is
added up by host and becomes a prior: a host's shares are smoothed by those of
its domain, and these by those of the whole web. Bayes' rule fuses all of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowpeak.llm.common import map_texts, stored, utf8_texts

BUCKETS = 1 << 16
# At most so many labelled texts of each language are used to fit the model.
MAX_SAMPLE = 2000
# How often markup and address name the right language, as weights of evidence.
DECLARED_RIGHT = 0.8
ADDRESS_RIGHT = 0.8
# Trigrams of one text are not independent: each counts as a part of one.
TRIGRAM_WEIGHT = 0.2
# A host's own pages outweigh its domain's shares from so many pages on.
PRIOR_PAGES = 20.0

# National endings that are no language code, by the language of most pages there.
NATIONAL_ENDINGS = {"uk": "en", "us": "en", "au": "en", "nz": "en", "ie": "en", "at": "de", "mx": "es", "cl": "es", "co": "es", "br": "pt", "dk": "da", "se": "sv", "cz": "cs", "gr": "el", "jp": "ja", "kr": "ko", "cn": "zh"}

_OPENED = re.compile(rb"(?i)<(?:(!--)|(script|style)\b)?")
_CLOSED = {
    b"!--": re.compile(rb"-->"), b"script": re.compile(rb"(?i)</script\s*+>"), b"style": re.compile(rb"(?i)</style\s*+>"), b"": re.compile(rb">"),
}
_ENTITY = re.compile(rb"&#?\w++;")


def page_text(html: bytes) -> bytes:
    """The text between the tags, without scripts, styles and comments. One that
    is never closed is a plain tag. Time grows with the length only: what was
    not found once is not looked for again further on."""
    kept, at, missing = [], 0, set()
    while opened := _OPENED.search(html, at):
        closed = None
        for kind in ((opened[1] or opened[2] or b"").lower(), b""):
            if closed is None and kind not in missing:
                closed = _CLOSED[kind].search(html, opened.end() if kind else opened.start())
                if closed is None:
                    missing.add(kind)
        if closed is None:
            break
        kept.append(html[at : opened.start()])
        at = closed.end()
    return _ENTITY.sub(b" ", b" ".join([*kept, html[at:]]))


def trigrams(text: bytes) -> np.ndarray:
    raw = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8).astype(np.uint32)
    return ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def fit_languages(texts: DataFrame, max_sample: int = MAX_SAMPLE) -> tuple[list[str], np.ndarray]:
    """The languages (sorted) and their trigram log probabilities, from texts
    with known ``lang``: at most ``max_sample`` of each, picked by a hash."""
    known = texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").count()
    # A cut by share, so that no task sorts all texts.
    cut = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("count") <= 1_000_000.0 * max_sample
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), utf8_texts(batch["text"]), strict=True):
                totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                totals[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, total in totals.items():
            there = np.flatnonzero(total)
            yield pa.record_batch({"lang": [lang] * len(there), "bucket": pa.array(there), "n": pa.array(total[there])})

    counts = (
        cut.select("lang", "text").mapInArrow(counted, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    model = np.full((len(languages), BUCKETS), 0.5)
    for at, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        model[at, own["bucket"]] += own["n"]
    return languages, np.log(model / model.sum(1, keepdims=True))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def domain_of(host: Column) -> Column:
    """The last two parts of a host name."""
    return F.substring_index(host, ".", -2)


def address_language(url: Column, languages: list[str]) -> Column:
    """A language that the path's first part, the host's first part or its
    ending names; null if none."""
    codes = "|".join(map(re.escape, languages)) or "-"
    found = [
        F.regexp_extract(url, rf"(?i)^[^:]*://[^/?#]*/({codes})(?:[-_/?#]|$)", 1),
        F.regexp_extract(url, rf"(?i)^[^:]*://({codes})\.", 1),
        F.regexp_extract(url, rf"(?i)^[^:]*://[^/?#]*\.({codes})(?:[:/?#]|$)", 1),
    ]
    ending = F.lower(F.regexp_extract(url, r"^[^:]*://[^/?#:]*\.([A-Za-z]{2})(?:[:/?#]|$)", 1))
    national = [F.when(ending == e, lang) for e, lang in NATIONAL_ENDINGS.items() if lang in languages]
    return F.coalesce(*(F.when(f != "", F.lower(f)) for f in found), *national)


def declared_language(html: Column) -> Column:
    """The ``lang`` attribute of the html element, without its region."""
    found = F.regexp_extract(html, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)
    return F.when(found != "", F.lower(found))


def _shares(pages: DataFrame, keys: list[str], above: DataFrame | None, languages: list[str]) -> DataFrame:
    """``prior`` by ``keys``: mean text evidence, smoothed by that of the
    level above (all languages alike above the top)."""
    sums = pages.groupBy(*keys).agg(F.array(*(F.sum(F.col("posterior")[i]) for i in range(len(languages)))).alias("sums"), F.count("*").alias("n"))
    if above is None:
        return sums.select(*keys, F.transform("sums", lambda s: (s + PRIOR_PAGES / len(languages)) / (F.col("n") + PRIOR_PAGES)).alias("prior"))
    common = [c for c in above.columns if c != "prior"]
    upper = above.withColumnRenamed("prior", "upper")
    joined = sums.join(upper, common) if common else sums.crossJoin(F.broadcast(upper))  # the top is one row
    mixed = F.zip_with("sums", "upper", lambda s, u: (s + PRIOR_PAGES * u) / (F.col("n") + PRIOR_PAGES))
    return joined.select(*keys, mixed.alias("prior"))


def identify_languages(pages: DataFrame, languages: list[str], model: np.ndarray, columns: list[str]) -> DataFrame:
    """``columns`` of every page with ``url`` and ``html``, its ``lang`` and
    the ``confidence`` in it, and the evidence: ``text_lang`` (null without
    text), ``declared_lang``, ``address_lang``.

    A page without any evidence gets its host's most frequent language. Ties go
    to the first language in alphabetical order. Null counts as empty. Without
    any ``languages`` no page has one.
    """
    if not languages:
        none = F.lit(None).cast("string")
        return pages.select(
            *columns, none.alias("lang"), none.cast("double").alias("confidence"), none.alias("text_lang"),
            declared_language(F.col("html")).alias("declared_lang"), none.alias("address_lang"),
        )

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html in utf8_texts(batch["__text"]):
                grams = trigrams(page_text(html))
                scores = TRIGRAM_WEIGHT * model[:, grams].sum(1) if len(grams) > 1 else np.zeros(len(languages))
                odds = np.exp(scores - scores.max())
                rows.append((odds / odds.sum(), scores - scores.max()))
            lists = [pa.array([list(r[i]) for r in rows], pa.list_(pa.float64())) for i in (0, 1)]
            yield pa.record_batch([*(batch[c] for c in names), *lists], [*names, "posterior", "evidence"])

    host = host_of(F.col("url"))
    facts = {
        "__declared": declared_language(F.col("html")), "__address": address_language(F.col("url"), languages),
        "__host": host, "__domain": domain_of(host),
    }
    names = [*columns, *facts]
    surrounded = pages.select(*columns, F.col("html").alias("text"), *(c.alias(n) for n, c in facts.items()))
    seen = stored(map_texts(surrounded, names, weighed, "posterior array<double>, evidence array<double>"), "page-evidence")

    web = _shares(seen, [], None, languages)
    domains = _shares(seen, ["__domain"], web, languages)
    hosts = _shares(seen, ["__domain", "__host"], domains, languages)

    known = F.array(*map(F.lit, languages))

    def named(column: str, right: float) -> Column:
        """Log evidence of each language, given the one that is named."""
        wrong = (1 - right) / max(1, len(languages) - 1)
        return F.transform(known, lambda lang: F.when(F.col(column).isin(languages), F.log(F.when(lang == F.col(column), right).otherwise(wrong))).otherwise(0.0))

    total = F.zip_with("evidence", F.transform("prior", lambda share: F.log(share)), lambda a, b: a + b)
    for column, right in (("__declared", DECLARED_RIGHT), ("__address", ADDRESS_RIGHT)):
        total = F.zip_with(total, named(column, right), lambda a, b: a + b)
    best = F.array_max("total")
    return (
        seen.join(hosts, ["__domain", "__host"])
        .withColumn("total", total)
        .select(
            *columns,
            F.element_at(known, F.array_position("total", best).cast("int")).alias("lang"),
            (1 / F.aggregate("total", F.lit(0.0), lambda s, t: s + F.exp(t - best))).alias("confidence"),
            F.when(F.array_min("evidence") < 0, F.element_at(known, F.array_position("evidence", F.array_max("evidence")).cast("int"))).alias("text_lang"),
            F.col("__declared").alias("declared_lang"),
            F.col("__address").alias("address_lang"),
        )
    )
