"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpeak.llm.common import stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node (all, or only smaller ones) to the
    smallest of them or the node itself."""
    if both_ways:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = near.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of
    ``links`` (``a``, ``b``: integers).

    Larger neighbours and then smaller ones are linked to the smallest node
    around, until nothing changes: each component is then a star. A hub's links
    are only aggregated and joined, never held together in one task.
    """
    links = stored(links.where("a <> b"), "links")
    before = None
    while True:
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
