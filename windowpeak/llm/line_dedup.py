"""Drop lines that stand elsewhere in the corpus, exactly or with one edit.

Near lines are found by a partition join. A line is cut into two segments: one
edit leaves one of them intact, at the same distance from its end of the line.
So each line is listed under either segment, for its own length and as the
shorter partner of lines one character longer, and lines that share an entry
are compared by an edit distance that stays within the allowed band.

Where too many lines share an entry, comparing them in pairs would grow with
the square of their number. They are listed again under every text that one
deletion leaves: lines that then share an entry are all one edit apart, and
form one group without a link per pair.

A line goes only if one that is near it and itself stays is found earlier, so
lines that change step by step do not all go with the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowpeak.llm.common import maybe_in, stored, text_or_empty

# Shorter lines are only compared exactly: one edit can make another word.
MIN_NEAR_CHARS = 24
# Entries with more lines than this take the way without pairs.
MAX_PAIRED = 50


def _entries() -> list[Column]:
    """The entries of a ``line`` of ``size`` characters: the part that an edit
    in its first or second half leaves intact, first for its own length and
    then for a partner one character longer."""
    line, found = F.col("line"), []
    for longer in (0, 1):
        size = F.col("size") + longer
        half = F.floor(size / 2).cast("int")
        rest = (size - half).cast("int")
        found += [
            F.xxhash64(size, F.lit(0), F.substr(line, F.col("size") - rest + 1, rest)),
            F.xxhash64(size, F.lit(1), F.substr(line, F.lit(1), half)),
        ]
    return found


def corpus_lines(docs: DataFrame) -> DataFrame:
    """One row per line that has more than spaces: the document's id and text
    hash, and the line with its ``place`` in the text and hash. A null text has
    no lines. Rows that repeat an id and text are one document."""
    text = text_or_empty()
    return (
        docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
        .where(F.trim("line") != "")
        .withColumn("line_hash", F.xxhash64("line"))
        .withColumn("size", F.length("line"))
    )


def _paired(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of near lines among those that share an entry, each compared."""
    own = shared.where("own").select("entry", F.col("line_hash").alias("a"))
    other = shared.select("entry", F.col("line_hash").alias("b"))
    pairs = own.join(other, "entry").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return (
        pairs.join(texts.select(F.col("line_hash").alias("a"), F.col("line").alias("line_a")), "a")
        .join(texts.select(F.col("line_hash").alias("b"), F.col("line").alias("line_b")), "b")
        .where(F.levenshtein("line_a", "line_b", 1) >= 0)
        .select("a", "b")
    )


def _grouped(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines one edit apart, found without comparing pairs: groups (``entry``,
    ``line_hash``) of lines that are all near each other, and single pairs.

    A line's code combines one hash for each character and its place, so the
    code of what is left without one character follows from running codes, and
    the work grows with the length of a line, not with its square.
    """
    line = Window.partitionBy("line_hash")
    before = line.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = texts.select("line_hash", F.length("line").alias("size"), F.posexplode(F.split("line", "")).alias("at", "char"))
    # A character's hash where it stands, and one place further to the left.
    placed = placed.select("line_hash", "size", "at", F.xxhash64("at", "char").alias("here"), F.xxhash64(F.col("at") - 1, "char").alias("moved"))
    coded = placed.select(
        "line_hash",
        "size",
        "at",
        "here",
        F.bit_xor("here").over(line).alias("whole"),
        F.bit_xor("moved").over(line).bitwiseXOR(F.col("moved")).alias("others_moved"),
        F.coalesce(F.bit_xor(F.col("here").bitwiseXOR(F.col("moved"))).over(before), F.lit(0)).alias("not_moved"),
    )
    coded = stored(coded, "line-codes")
    # Lines of one length that differ in one place share the rest around it.
    replaced = coded.select("line_hash", F.xxhash64("size", "at", F.col("whole").bitwiseXOR(F.col("here"))).alias("entry"))
    shared = replaced.groupBy("entry").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b")).where("a <> b")
    # A line with one character more gives the shorter line when that goes.
    removed = coded.select(F.col("line_hash").alias("b"), F.xxhash64(F.col("size") - 1, F.col("others_moved").bitwiseXOR(F.col("not_moved"))).alias("code"))
    shorter = coded.where("at = 0").select(F.col("line_hash").alias("a"), F.xxhash64("size", "whole").alias("code"))
    return replaced.join(shared.select("entry"), "entry").select("entry", "line_hash"), removed.join(shorter, "code").select("a", "b").distinct()


def later_lines(groups: DataFrame) -> DataFrame:
    """``line_hash`` of the lines to drop from ``groups`` (``entry``,
    ``line_hash``, ``first``: its first place), in which all lines of an entry
    are near each other: those with an earlier near line that stays.

    A line that comes first in all of its groups stays, and the others in them
    go. Without these, other lines come first, until all are settled.
    """
    gone = groups.select("line_hash").limit(0)
    while True:
        groups = stored(groups, "line-groups")
        if groups.isEmpty():
            return gone
        leads = groups.groupBy("entry").agg(F.min("first").alias("lead"))
        marked = stored(groups.join(leads, "entry").select("entry", "line_hash", (F.col("first") == F.col("lead")).alias("leads")), "line-leads")
        staying = marked.groupBy("line_hash").agg(F.min("leads").alias("stays")).where("stays").select("line_hash")
        settled = stored(marked.where("leads").join(staying, "line_hash", "left_semi").select("entry"), "settled-entries")
        dropped = stored(marked.where("not leads").join(settled, "entry", "left_semi").select("line_hash").distinct(), "near-lines")
        gone = gone.unionByName(dropped)
        groups = groups.join(settled, "entry", "left_anti").join(dropped, "line_hash", "left_anti")


def near_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``line_hash`` of the lines that go because one a single edit apart stands
    earlier and stays."""
    distinct = lines.where(F.col("size") >= MIN_NEAR_CHARS).groupBy("line_hash").agg(*(F.first(f"entry_{k}").alias(f"entry_{k}") for k in range(4)))
    listed = F.array(*(F.struct((F.lit(k < 2)).alias("own"), F.col(f"entry_{k}").alias("entry")) for k in range(4)))
    entries = distinct.select("line_hash", F.inline(listed))
    counts = stored(entries.groupBy("entry").agg(F.count("*").alias("n"), F.max("own").alias("any_own")).where("n > 1 and any_own").drop("any_own"), "shared-entries")
    shared = stored(maybe_in(entries, "entry", counts).join(counts, "entry"), "shared-lines")

    named = shared.select("line_hash").distinct()
    texts = maybe_in(corpus_lines(docs).select("line_hash", "line"), "line_hash", named)
    texts = stored(texts.dropDuplicates(["line_hash"]).join(named, "line_hash", "left_semi"), "line-texts")
    crowded = texts.join(shared.where(F.col("n") > MAX_PAIRED).select("line_hash").distinct(), "line_hash", "left_semi")
    groups, pairs = _grouped(crowded)
    pairs = _paired(shared.where(F.col("n") <= MAX_PAIRED), texts).unionByName(pairs)
    groups = stored(groups.unionByName(pairs.select(F.xxhash64("a", "b").alias("entry"), F.explode(F.array("a", "b")).alias("line_hash"))), "near-groups")
    near = groups.select("line_hash").distinct()
    firsts = maybe_in(lines, "line_hash", near).groupBy("line_hash").agg(F.min(F.struct("doc_id", "text_hash", "place")).alias("first"))
    return later_lines(groups.join(firsts, "line_hash"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document with lines to drop, by ``doc_id`` and ``text_hash``:
    ``dropped``, their places in its text, counted from 0.

    A line goes if it stands earlier, or if one a single edit apart does that
    itself stays: in a document with a smaller id (null first), or further up in
    the same one.
    """
    lines = corpus_lines(docs).select("doc_id", "text_hash", "place", "line_hash", "size", *(c.alias(f"entry_{k}") for k, c in enumerate(_entries())))
    lines = stored(lines, "lines")
    places = lines.select("doc_id", "text_hash", "place", "line_hash")
    place = F.struct("doc_id", "text_hash", "place")
    repeated = places.groupBy("line_hash").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n")).where("first <> last").drop("last")
    near = near_lines(docs, lines).withColumn("near", F.lit(True))
    going = stored(repeated.join(near, "line_hash", "full"), "going-lines")
    found = _with_common_apart(places, going).where(F.col("near") | (place != F.col("first")))
    return found.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("place")).alias("dropped"))


def _with_common_apart(places: DataFrame, going: DataFrame) -> DataFrame:
    """``places`` joined to ``going`` by line. A line with more places than a
    task's fair share of them would crowd one task. There are fewer such lines
    than tasks, so they are broadcast, and their places stay where they are."""
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = (going.agg(F.sum("n")).first()[0] or 0) / tasks
    often = F.coalesce("n", F.lit(1)) > share
    common = F.broadcast(going.where(often & (F.col("n") > 1)))
    others = maybe_in(places, "line_hash", going).join(common, "line_hash", "left_anti")
    return places.join(common, "line_hash").unionByName(others.join(going, "line_hash"))


def drop_repeated_lines(docs: DataFrame, count_as: str = "n_dropped") -> DataFrame:
    """``docs`` without repeated lines in ``text``, and their number as
    ``count_as``. Null texts stay null; a text may end up empty."""
    dropped = repeated_lines(docs).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("dropped").alias("__dropped"))
    here = F.xxhash64(text_or_empty()) == F.col("__hash")
    places = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__dropped")
    # The outer array of one holds the lines, so that they are split only once.
    kept = F.transform(F.array(F.split("text", "\n")), lambda lines: F.array_join(F.transform(places(lines), lambda at: F.get(lines, at)), "\n"))[0]
    columns = [F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return docs.join(dropped, here & F.col("doc_id").eqNullSafe(F.col("__id")), "left").select(
        *columns, F.coalesce(F.size("__dropped"), F.lit(0)).alias(count_as)
    )
