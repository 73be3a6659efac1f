"""Mix documents so that sources, languages and topics get given token shares.

Tokens are added up by cell (source, language, topic). Iterative proportional
fitting then rakes the cells: it scales them to the target shares of a token
budget, one margin after the other, until all hold. Cells with too few tokens
are kept whole, so that small ones never thin out the rest. A cell's raked
tokens over its actual ones are its sampling probability.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowpeak.llm.common import stored
from windowpeak.plans.sizing import bounded_broadcast

MARGINS = ("source", "lang", "topic")
# Target shares are tempered actual ones: 1 keeps them, 0 makes all alike.
TEMPERATURE = 0.85
# Values with up to this part of the targets may fall short of them.
MAX_SHORT = 0.05
# Raking ends when a round moves no cell by more than this part.
PRECISION = 0.001
MAX_ROUNDS = 30
# A goal missed by more than this part is reported.
MAX_MISSED = 0.02
MAX_CELLS_BROADCAST = 100_000


def token_count(text: Column) -> Column:
    """Words between white space; none in an empty or null text."""
    trimmed = F.trim(F.coalesce(text, F.lit("")))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"\s+"))).cast("long")


def form_topic(text: Column) -> Column:
    """A coarse topic for texts that carry none, by their form: ``table``,
    ``personal`` (addresses and numbers), ``article`` or ``note``."""
    text = F.coalesce(text, F.lit(""))
    return (
        F.when(text.contains(" | "), "table")
        .when(text.contains("@") | text.contains(" +"), "personal")
        .when(F.length(text) >= 2000, "article")
        .otherwise("note")
    )


def tempered_targets(cells: DataFrame, margin: str, temperature: float = TEMPERATURE) -> DataFrame:
    """Target shares of one margin: its actual shares to the power of
    ``temperature``, scaled to one."""
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    powers = sums.select(margin, F.pow(F.col("tokens").cast("double"), F.lit(temperature)).alias("power"))
    total = powers.agg(F.sum("power").alias("total"))
    return powers.crossJoin(F.broadcast(total)).select(margin, (F.col("power") / F.col("total")).alias("target"))


def margin_goals(cells: DataFrame, targets: dict[str, DataFrame], budget: float | None = None) -> dict[str, DataFrame]:
    """For each margin its values (``__value``) and the tokens to keep of each
    (``__goal``), which add up to ``budget``. A value with too few tokens for
    its target is kept whole, and the others share the rest.

    Without a budget it is the largest one at which all values reach their
    targets, but for some that have up to ``MAX_SHORT`` of them.
    """
    values, limits = {}, []
    for margin, target in targets.items():
        have = cells.groupBy(F.col(margin).alias("__value")).agg(F.sum("tokens").cast("double").alias("have")).where("have > 0")
        named = target.select(F.col(margin).alias("__named"), F.col("target").cast("double").alias("target")).where("target > 0")
        values[margin] = stored(have.join(named, F.col("__value").eqNullSafe(F.col("__named"))).drop("__named"), "margin")
        enough = F.percentile(F.col("have") / F.col("target"), F.lit(MAX_SHORT), F.ceil(F.col("target") * 1e9).cast("long"))
        found = values[margin].agg(F.sum("have").alias("have"), F.sum("target").alias("target"), enough.alias("enough")).first()
        limits.append((found["have"] or 0.0, (found["enough"] or 0.0) * (found["target"] or 0.0), found["target"] or 1.0))
    budget = min(min(have, enough if budget is None else budget) for have, enough, _ in limits)
    goals = {}
    for (margin, named), (_, _, total) in zip(values.items(), limits, strict=True):
        scale = budget / total
        while True:
            whole = F.col("target") * scale >= F.col("have")
            whole, others = named.agg(F.sum(F.when(whole, F.col("have"))), F.sum(F.when(~whole, F.col("target")))).first()
            wider = (budget - (whole or 0.0)) / others if others else scale
            if wider <= scale * (1 + 1e-9):
                break
            scale = wider
        goals[margin] = named.select("__value", F.least("have", F.col("target") * scale).alias("__goal"))
    return goals


def rake(cells: DataFrame, goals: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``share``, the tokens to keep of each, never more than it
    has. Cells that would need more are kept whole, and the others of their
    margins are scaled to what is left of the goals. A value without a goal
    keeps nothing. If a goal is missed by more than ``MAX_MISSED``, as when goals
    contradict each other, there is a warning."""
    # A weight above a cell's tokens stands for the whole cell.
    raked = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin, goal in goals.items():
        raked = raked.join(goal.withColumnRenamed("__goal", f"__{margin}"), F.col(margin).eqNullSafe(F.col("__value")), "left").drop("__value")
    share, whole = F.least("weight", F.col("tokens").cast("double")), F.col("weight") >= F.col("tokens")
    for _ in range(MAX_ROUNDS):
        raked = raked.withColumn("before", share).withColumn("missed", F.lit(0.0))
        for margin in goals:
            sums = raked.groupBy(F.col(margin).alias("__value")).agg(
                F.sum(share).alias("__sum"), F.sum(F.when(whole, 0.0).otherwise(F.col("weight"))).alias("__open")
            )
            goal = F.coalesce(f"__{margin}", F.lit(0.0))
            more = goal - F.col("__sum")
            factor = F.when((more > 0) & (F.col("__open") > 0), 1 + more / F.col("__open")).when(more < 0, goal / F.col("__sum")).otherwise(1.0)
            raked = (
                raked.join(sums, F.col(margin).eqNullSafe(F.col("__value")))
                .withColumn("missed", F.greatest("missed", F.abs(more) / F.greatest(goal, F.lit(1e-12))))
                .withColumn("weight", F.col("weight") * factor)
                .drop("__value", "__sum", "__open")
            )
        raked = stored(raked, "raked")
        moved, missed = raked.agg(F.max(F.abs(share - F.col("before")) / F.greatest(share, F.lit(1e-12))), F.max("missed")).first()
        if moved is None or moved <= PRECISION:
            break
    if missed is not None and missed > MAX_MISSED:
        warnings.warn(f"source mix: a value is {missed:.1%} off its goal, as the goals can't all hold at once or need more rounds", stacklevel=2)
    return raked.select(*cells.columns, share.alias("share"))


def sampling_rates(cells: DataFrame, targets: dict[str, DataFrame] | None = None, budget: float | None = None) -> DataFrame:
    """The margins and ``rate``, the probability with which each document of a
    cell is kept."""
    targets = targets or {m: stored(tempered_targets(cells, m), "targets") for m in MARGINS}
    raked = rake(cells, margin_goals(cells, targets, budget))
    # Cells without tokens weigh nothing and stay as they are.
    rate = F.when(F.col("tokens") > 0, F.col("share") / F.col("tokens")).otherwise(1.0)
    return raked.select(*MARGINS, "tokens", "share", rate.alias("rate"))


def draw(doc_id: str = "doc_id") -> Column:
    """A fixed number from 0 to 1 for each id, so that a rerun or a lost task
    draws the same documents."""
    return F.pmod(F.xxhash64(F.lit("mixing"), F.col(doc_id)), F.lit(1 << 30)) / float(1 << 30)


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, budget: float | None = None) -> DataFrame:
    """Every document of ``docs`` (``doc_id``, ``source``, ``lang``, ``topic``,
    ``tokens`` and any other columns) with its cell's ``rate`` and ``kept``.

    ``targets`` gives a DataFrame (value, ``target`` share) for each margin,
    ``budget`` the tokens to keep; see ``margin_goals`` for what holds without.
    Null values of a margin count as one value. Rows that repeat an id are kept
    or dropped together. An empty table gives an empty one.
    """
    cells = stored(docs.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    rates = sampling_rates(cells, targets, budget).select(*(F.col(m).alias(f"__{m}") for m in MARGINS), "rate")
    same_cell = [F.col(m).eqNullSafe(F.col(f"__{m}")) for m in MARGINS]
    return (
        docs.join(bounded_broadcast(rates, MAX_CELLS_BROADCAST), same_cell)
        .withColumn("kept", draw() < F.col("rate"))
        .select(*docs.columns, "rate", "kept")
    )
