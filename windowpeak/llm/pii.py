"""Find personal data in texts: by form, and by the wording around it.

Addresses and numbers of a known form are found by patterns. They then serve as
seeds: the words around them become contexts, and other identifiers that stand
in the same contexts are likely to be personal data too. Contexts and values
form a graph, over which scores pass to and fro: a context is as good as the
share of its values that are known, and a value as likely as the places it
stands in are good on average. Values found this way count in the next pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowpeak.llm.common import stored, text_or_empty

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats (++) give the same matches without trying shorter ones
# again, so that long runs of letters or digits take time in proportion. An
# address can only start where a run of its characters does, or right after
# the last match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Words with a digit or an at sign, together with such words next to them.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+"
# Other identifiers have at least so many digits, or an at sign.
MIN_DIGITS = 6
# A context needs so many known values and such a share of them, and a value
# such a score, to count.
MIN_SUPPORT = 3
MIN_SHARE = 0.5
MIN_SCORE = 0.6
# Matches of a text that are located together.
BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is one by its numbers, too."""
    size = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when((size >= 13) & (size <= 19), F.call_function("luhn_check", _digits(match))).otherwise(False)
    if kind == "phone":
        return (size >= 9) & (size <= 15)
    return F.lit(True)


def _may_hold(kind: str, text: Column) -> Column:
    """A quick test that spares most texts the search."""
    return {"email": text.contains("@"), "phone": text.contains("+"), "card": text.rlike("[0-9]"), "ip": text.rlike(r"[0-9]\.[0-9]")}[kind]


def _located(text: Column, pattern: str, item: Callable[[Column, Column, Column, Column], Column], keep: Callable[[Column], Column], kind: str) -> Column:
    """The matches of ``pattern`` that ``keep`` accepts, as an array of
    ``item(start, match, text before, text after)`` of SQL type ``kind``.
    Starts count characters from 0. Matches are added up in blocks, as each
    addition copies what its block has so far."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(
        matches.alias("match"), F.slice(between, F.lit(1), F.size(matches)).alias("before"), F.slice(between, F.lit(2), F.size(matches)).alias("after")
    )
    none = F.array().cast(f"array<{kind}>").alias("found")

    def add(so_far: Column, part: Column) -> Column:
        match, before, after = (part.getField(n) for n in ("match", "before", "after"))
        begin = so_far["at"] + F.length(before)
        more = F.concat(so_far["found"], F.array(item(begin, match, before, after).cast(kind)))
        return F.struct((begin + F.length(match)).alias("at"), F.when(keep(match), more).otherwise(so_far["found"]).alias("found"))

    def add_block(so_far: Column, number: Column) -> Column:
        located = F.aggregate(F.slice(parts, number * BLOCK + 1, F.lit(BLOCK)), F.struct(so_far["at"].alias("at"), none), add)
        joined = F.transform(F.array(located), lambda block: F.struct(block["at"].alias("at"), F.concat(so_far["found"], block["found"]).alias("found")))
        return joined[0]

    blocks = F.sequence(F.lit(0), F.floor(F.greatest(F.size(parts) - 1, F.lit(0)) / BLOCK).cast("int"))
    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none), add_block, lambda so_far: so_far["found"])


_SPAN = "struct<kind:int,start:int,end:int>"
_OTHER = "struct<start:int,end:int,value:string,contexts:array<string>>"


def known_forms(text: Column) -> Column:
    """The spans of all known forms, by kind and start."""
    spans = []
    for number, kind in enumerate(KINDS):
        found = _located(
            text, PATTERNS[kind], lambda begin, match, *_, k=number: F.struct(F.lit(k).alias("kind"), begin.alias("start"), (begin + F.length(match)).alias("end")),
            lambda match, k=kind: is_valid(k, match), _SPAN,
        )
        spans.append(F.when(_may_hold(kind, text), found).otherwise(F.array().cast(f"array<{_SPAN}>")))
    return F.concat(*spans)


def identifiers(text: Column) -> Column:
    """Everything that looks like an identifier, with the contexts it stands
    in: the two words before it, and the words on either side."""

    def item(begin: Column, match: Column, before: Column, after: Column) -> Column:
        value = F.regexp_replace(match, r"[^\p{L}\p{N})]++$", "")
        left = F.lower(F.regexp_extract(F.substring(before, -80, 80), r"(\S*)\s+(\S+)\s*$", 2))
        further = F.lower(F.regexp_extract(F.substring(before, -80, 80), r"(\S*)\s+(\S+)\s*$", 1))
        right = F.lower(F.regexp_extract(after, r"^\s*(\S+)", 1))
        return F.struct(
            begin.alias("start"), (begin + F.length(value)).alias("end"), value.alias("value"),
            F.array(F.concat_ws(" ", further, left, F.lit("_")), F.concat_ws(" ", left, F.lit("_"), right)).alias("contexts"),
        )

    enough = lambda match: match.contains("@") | (F.length(_digits(match)) >= MIN_DIGITS)
    return F.when(text.rlike("[0-9@]"), _located(text, IDENTIFIER, item, enough, _OTHER)).otherwise(F.array().cast(f"array<{_OTHER}>"))


def form_of(value: Column) -> Column:
    """The number of the first known form that ``value`` holds; null if none."""
    return F.coalesce(*(F.when(is_valid(kind, match) & (match != ""), n) for n, kind in enumerate(KINDS) for match in [F.regexp_extract(value, PATTERNS[kind], 0)]))


def learned_values(places: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of identifiers without a known form that their
    contexts give away. ``places`` has ``value``, ``context``, ``form`` and
    ``place``, which is the same for the contexts of one place.

    A place is as good as its best context, and a value's score is the mean of
    all its places: being frequent makes no value more likely. Passes go on
    until one finds no further value.
    """
    links = places.select("value", "context", "form").distinct()
    sizes = links.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") > MIN_SUPPORT)
    links = stored(links.join(sizes, "context"), "contexts")
    seeds = links.where("form is not null").groupBy("context", "n", F.col("form").alias("kind")).agg(F.count("*").cast("double").alias("known"))
    unknown = links.where("form is null")
    standing = stored(places.select("value", "place", "context").distinct().join(unknown.select("value").distinct(), "value", "left_semi"), "places")
    totals = stored(standing.groupBy("value").agg(F.count_distinct("place").alias("places")), "place-counts")
    learned, n_learned = None, -1
    while True:
        known = seeds
        if learned is not None:
            more = unknown.join(learned, "value").groupBy("context", "n", "kind").agg(F.sum("score").alias("known"))
            known = seeds.unionByName(more).groupBy("context", "n", "kind").agg(F.sum("known").alias("known"))
        share = F.col("known") / (F.col("n") + 1)
        trusted = known.where((F.col("known") >= MIN_SUPPORT) & (share >= MIN_SHARE)).select("context", "kind", share.alias("share"))
        reached = standing.join(trusted, "context").groupBy("value", "place", "kind").agg(F.max("share").alias("share"))
        by_kind = reached.groupBy("value", "kind").agg(F.sum("share").alias("sum")).join(totals, "value").withColumn("score", F.col("sum") / F.col("places"))
        best = by_kind.groupBy("value").agg(F.max(F.struct("score", (-F.col("kind")).alias("kind"))).alias("best"))
        best = best.select("value", (-F.col("best.kind")).cast("int").alias("kind"), "best.score")
        learned = stored(best.where(F.col("score") >= MIN_SCORE), "learned")
        before, n_learned = n_learned, learned.count()
        if n_learned <= max(before, 0):
            return learned.select("value", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``known`` (the spans of known
    forms) and ``spans`` (these and the learned ones), arrays of ``kind`` (its
    place in ``KINDS``), ``start`` and ``end`` in characters from 0, the end not
    included, sorted. A null text is an empty one and has none."""
    text = text_or_empty()
    found = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), known_forms(text).alias("known"), identifiers(text).alias("others"))
    found = stored(found, "personal-data")
    # Rows that repeat an id and text share their spans.
    others = found.where(F.size("others") > 0).select("doc_id", "text_hash", "known", F.explode("others").alias("other"))
    places = others.select(
        F.col("other.value").alias("value"), F.xxhash64("other.contexts").alias("place"),
        F.explode("other.contexts").alias("context"), form_of(F.col("other.value")).alias("form"),
    )
    apart = ~F.exists("known", lambda span: (span["start"] < F.col("other.end")) & (F.col("other.start") < span["end"]))
    learned = (
        others.withColumn("value", F.col("other.value")).join(learned_values(places), "value").where(apart)
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
        .agg(F.collect_set(F.struct("kind", F.col("other.start").alias("start"), F.col("other.end").alias("end")).cast(_SPAN)).alias("more"))
    )
    same = (F.col("text_hash") == F.col("__hash")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    spans = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.sort_array(F.concat("known", "more")))
    return found.join(learned, same, "left").select("doc_id", "known", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
