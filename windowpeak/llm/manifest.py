"""A Merkle manifest of a dataset: one root digest, and for every row a proof
that it belongs to it.

Rows are numbered by source and id, and every 16 neighbours become one node, up
to one root for each source and one for the whole dataset. Each node knows the
digests beside it below its parent. To get from there to the proofs, every node
looks at the ancestor that it knows a way to, and adds that one's way to its
own: the distance doubles with each turn, so a tree of any height takes few
joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowpeak.llm.common import stored

FANOUT = 16
# An ancestor that more nodes look at is copied, and they are dealt to the copies.
MAX_LOOKING = 4096

_WHOLE = -1  # the tree above the sources' roots


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row, from the byte length and text of each value; null
    is a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all sibling digests of a ``proof``, from the row upwards
    and from left to right."""
    return F.sha2(_joined(F.transform(proof, lambda step: F.concat(step["before"], step["after"]))), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root digest that follows from a row's digest and its ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) among those with the same first
    column of ``order``. No group is held in one task: each range of rows counts
    its own, and the sums of the ranges before are added."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.spark_partition_id()), "manifest-order")
    group = order[0]
    ranges = ranged.groupBy(F.col(group).alias("group"), F.col("range").alias("of")).agg(F.min("at").alias("start"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("group").orderBy("of").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("group", "of", (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"))
    same = F.col(group).eqNullSafe(F.col("group")) & (F.col("range") == F.col("of"))
    return ranged.join(starts, same).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "group", "of", "shift")


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """Every 16 neighbouring nodes of a ``tree`` of ``n`` as one row."""
    run = F.floor(F.col("place") / FANOUT).cast("long").alias("run")
    runs = nodes.groupBy("tree", "n", run).agg(F.collect_list(F.struct("place", "digest", *carried)).alias("members"))
    in_order = F.array_sort("members", lambda a, b: F.when(a["place"] < b["place"], -1).otherwise(1))
    return runs.withColumn("members", in_order)


def _opened(runs: DataFrame, *columns: str) -> DataFrame:
    """The ``member`` rows of ``runs``, each with the digests on either side."""
    digests = F.col("members")["digest"]
    step = F.struct(_joined(F.slice(digests, F.lit(1), F.col("number"))).alias("before"), _joined(F.slice(digests, F.col("number") + 2, F.lit(FANOUT))).alias("after"))
    return runs.select(*columns, "members", F.posexplode("members").alias("number", "member")).select(*columns, "member", step.alias("step"))


def _above(runs: DataFrame, level: int) -> DataFrame:
    """The nodes that ``runs`` become. The only row of a source is its root."""
    alone = (F.col("n") == 1) & F.lit(level == 1)
    digest = F.when(alone, F.col("members")[0]["digest"]).otherwise(F.sha2(_joined(F.col("members")["digest"]), 256))
    return runs.select("tree", F.ceil(F.col("n") / FANOUT).cast("long").alias("n"), F.col("run").alias("place"), digest.alias("digest"), _node(level).alias("node"))


def _node(level: int) -> Column:
    return F.struct(F.col("tree"), F.lit(level).alias("level"), F.col("run"))


def _grown(nodes: DataFrame, largest: int, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Build trees over ``nodes``, the largest of ``largest``: the links from
    nodes to their parents, the roots, and the last level."""
    links, tops = [], [nodes.where("n = 1")]
    while largest > 1:
        largest, level = -(-largest // FANOUT), level + 1
        runs = stored(_runs(nodes.where("n > 1"), "node"), "manifest-nodes")
        links.append(_opened(runs.withColumn("up", _node(level)), "up").select("member.node", "up", F.array("step").alias("steps")))
        nodes = _above(runs, level)
        tops.append(nodes.where("n = 1"))
    return links, reduce(DataFrame.unionByName, tops), level


def _looked_up(ways: DataFrame) -> DataFrame:
    """``ways`` with that of the ancestor each one leads to added to it."""
    looking = ways.where("up is not null")
    crowds = looking.groupBy("up").agg(F.ceil(F.count("*") / MAX_LOOKING).cast("int").alias("copies"))
    ancestors = ways.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more")).join(crowds, "up")
    ancestors = ancestors.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    dealt = looking.join(crowds.where("copies > 1"), "up", "left").withColumn("copy", F.pmod(F.xxhash64("node"), F.coalesce("copies", F.lit(1))).cast("int"))
    moved = dealt.join(ancestors, ["up", "copy"]).select("node", F.col("next").alias("up"), F.concat("steps", "more").alias("steps"))
    return ways.where("up is null").unionByName(moved)


def proofs(rows: DataFrame, source: str, row_id: str, leaf: str = "leaf") -> DataFrame:
    """For each of ``rows``, which hold their own digest as ``leaf``: the ``row``,
    the digests ``subroot`` of its source and ``root`` of all rows, and its
    ``proof``, the digests ``before`` and ``after`` it at each step to the root.

    Rows of a source follow each other by id and then digest, sources by their
    UTF-8 bytes; null comes first. Equal rows are separate ones. An empty table
    has no rows and no root.
    """
    rows = stored(rows.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(row_id).alias("id"), F.col(leaf).alias("digest")), "manifest-rows")
    counts = rows.groupBy("source").agg(F.count("*").alias("n")).withColumn("whole", F.lit(_WHOLE))
    sources = stored(numbered(counts, ["whole", "source"]).select(F.col("source").alias("of"), "n", F.col("place").alias("tree")), "manifest-sources")
    n_sources, largest = sources.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    leaves = numbered(rows, ["source", "id", "digest"]).join(sources, F.col("source").eqNullSafe(F.col("of")))
    runs = stored(_runs(leaves, "row"), "manifest-leaves")

    links, subroots, level = _grown(_above(runs, 1), -(-largest // FANOUT), 1)
    subroots = stored(subroots.select("tree", "digest", "node"), "manifest-subroots")
    over_sources = subroots.select(F.lit(_WHOLE).cast("long").alias("tree"), F.lit(n_sources).alias("n"), F.col("tree").alias("place"), "digest", "node")
    more_links, top, level = _grown(over_sources, n_sources, level)
    top = top.select("digest", "node").first()

    ways = runs.select(_node(1).alias("node"), _node(1).alias("up"), F.array().cast("array<struct<before: string, after: string>>").alias("steps")).limit(0)
    ways = reduce(DataFrame.unionByName, [*links, *more_links], ways)
    if top:
        is_top = F.struct(*(F.lit(value).alias(name) for name, value in top.node.asDict().items()))
        ways = ways.withColumn("up", F.when(F.to_json("up") != F.to_json(is_top), F.col("up")))
    ways, reached = stored(ways, "manifest-ways"), 1
    while reached < level:
        ways, reached = stored(_looked_up(ways), "manifest-ways"), 2 * reached
    found = runs.withColumn("node", _node(1)).join(ways.select("node", "steps"), "node", "left").join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    steps = F.coalesce("steps", F.array())
    return _opened(found, "n", "steps", "subroot").select(
        "member.row",
        "subroot",
        F.lit(top and top.digest).cast("string").alias("root"),
        F.when(F.col("n") == 1, steps).otherwise(F.concat(F.array("step"), steps)).alias("proof"),
    )
