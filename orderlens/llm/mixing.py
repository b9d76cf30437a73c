"""Mixes sources to target weights through a tree of budgets.

The tree has one level for each grouping column, such as domain, language and source. A token budget goes
down from the root: each node shares its budget among its children by weight. A child that can't use its
share, because its whole subtree has too few tokens, takes what it can, and its siblings share the rest;
only if all siblings are full is anything left for other branches.

A leaf offers its documents up to ``epochs`` times, each epoch in another seeded order, and takes the first
documents that fit its budget. The order is never sorted as a whole: the hash that gives it is cut into
ranges, whole ranges are taken by their token sums, and only the range in which the budget ends is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.columns import column, whole_row
from orderlens.operators.joins import broadcast_if_small

#: Documents that one range of the order holds, about.
_RANGE_DOCS = 2_000


def word_count(text: Column) -> Column:
    """Words between white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def _shared(nodes: DataFrame, parent: list[str], child: str) -> DataFrame:
    """Adds ``budget`` to nodes with weight, capacity and their parent's budget ``given``.

    Children are filled in the order in which they run full as the common level per weight rises.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), child)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("given") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    level = F.greatest(left, F.lit(0)) / F.sum("weight").over(after)
    nodes = nodes.withColumn("_level", level).withColumn("_full", F.col("capacity") <= F.col("weight") * F.col("_level"))
    common = F.max(F.when(~F.col("_full"), F.col("_level"))).over(Window.partitionBy(*parent))
    return nodes.withColumn("budget", F.when(F.col("_full"), F.col("capacity")).otherwise(F.col("weight") * common)).drop("_level", "_full")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: dict[str, dict[str, float]], total: float | None, epochs: int) -> DataFrame:
    """The token budget of each leaf; ``leaves`` has the level columns and ``tokens``.

    weights: for each level, the weight of a node by its value; weights are above 0, and a value
    that isn't listed has weight 1.
    total: tokens to hand out, by default as many as there are; never more than all epochs hold.
    """
    leaves = leaves.withColumn("capacity", F.col("tokens") * float(epochs))
    given = leaves.agg(F.coalesce(F.lit(total).cast("double"), F.sum("tokens").cast("double")).alias("budget"))
    for depth, level in enumerate(levels, 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        listed = weights.get(level, {})
        weight = F.lit(1.0)
        for value, w in listed.items():
            weight = F.when(F.col(level).eqNullSafe(F.lit(value)), float(w)).otherwise(weight)
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        above = given.select(*[F.col(c).alias(f"_{c}") for c in parent], F.col("budget").alias("given"))
        same = F.lit(True)
        for c in parent:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        nodes = nodes.join(F.broadcast(above) if not parent else above, same)
        given = _shared(nodes, parent, level).select(*path, "budget")
    return given


def mix_sources(
    documents: DataFrame,
    levels: Sequence[str],
    weights: dict[str, dict[str, float]],
    total: float | None = None,
    epochs: int = 2,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Selects documents so that the sources' tokens follow the target weights.

    documents: needs ``key``, ``text`` and the columns in ``levels``, from the root of the tree to its leaves.
    Returns the selected rows with all their columns and ``epoch`` (from 1); a row that is selected in several
    epochs is returned as often. Input columns named epoch are left out.

    A leaf takes the longest run of documents, in the order of its epochs, whose tokens stay within its
    budget. Documents without words cost nothing; null texts have none. A null in a level column is a
    value of its own. Repeated rows are ordered side by side and count each. An empty table gives an empty one.
    """
    text = F.col("text").cast("string")
    names = [f"level{i}" for i in range(len(levels))]
    weights = {name: weights[level] for name, level in zip(names, levels, strict=True) if level in weights}
    documents = documents.select(
        whole_row(documents, "epoch"),
        *[column(level).alias(name) for name, level in zip(names, levels, strict=True)],
        F.xxhash64(F.col(key), F.xxhash64(text)).alias("_place"),
        word_count(text).cast("long").alias("_tokens"),
    )
    levels = names
    light = documents.drop("row")
    # Repeated rows share a place in the order; they are taken together or not at all.
    light = light.groupBy(*levels, "_place").agg(F.sum("_tokens").alias("_tokens")).checkpoint()
    leaves = light.groupBy(*levels).agg(F.sum("_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs"))
    plan = _epoch_plan(leaves, leaf_budgets(leaves, levels, weights, total, epochs), levels, epochs).checkpoint()
    plan = broadcast_if_small(plan, 100_000)
    cuts = broadcast_if_small(_first_left_out(_with_leaf(light, plan, levels), levels, seed).checkpoint(), 100_000)
    chosen = _with_leaf(_with_leaf(documents, plan, levels), cuts, levels, "left")
    partial = F.struct(_order(seed).alias("order"), "_place") < F.col("stop")
    times = F.col("whole") + F.coalesce(partial, F.lit(False)).cast("int")
    chosen = chosen.withColumn("_times", times).where("_times > 0")
    return chosen.select("row.*", F.explode(F.sequence(F.lit(1), "_times")).alias("epoch"))


def _order(seed: int) -> Column:
    """A document's place in the order of its leaf's last, partial epoch."""
    return F.xxhash64("_place", F.col("whole") + 1, F.lit(seed))


def _with_leaf(rows: DataFrame, leaves: DataFrame, levels: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins the row of its leaf to each row; nulls are equal."""
    same = F.lit(True)
    for i, level in enumerate(levels):
        same = same & rows[level].eqNullSafe(leaves[f"_leaf{i}"])
    return rows.join(leaves, same, how).drop(*[f"_leaf{i}" for i in range(len(levels))])


def _epoch_plan(leaves: DataFrame, budgets: DataFrame, levels: Sequence[str], epochs: int) -> DataFrame:
    """For each leaf the number of whole epochs, the tokens left for one more and the ranges of its order."""
    names = [F.col(c).alias(f"_leaf{i}") for i, c in enumerate(levels)]
    budgets = budgets.select(*names, "budget")
    whole = F.least(F.floor((F.col("budget") + 1e-6) / F.col("tokens")), F.lit(epochs)).cast("int")
    leaves = _with_leaf(leaves, budgets, levels).withColumn("whole", F.when(F.col("tokens") > 0, whole).otherwise(1))
    rest = F.when(F.col("whole") < epochs, F.col("budget") - F.col("whole") * F.col("tokens")).otherwise(0.0)
    return leaves.select(*names, "whole", rest.alias("rest"), F.ceil(F.col("docs") / _RANGE_DOCS).alias("ranges"))


def _first_left_out(light: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """For each leaf with a partial epoch, the first document that no longer fits: a struct of order and place."""
    part = F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * F.col("ranges"))
    rows = light.where("rest >= 1").withColumn("order", _order(seed)).withColumn("range", part)
    sums = rows.groupBy(*levels, "rest", "range").agg(F.sum("_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("range")) - F.col("tokens")
    names = [F.col(c).alias(f"_leaf{i}") for i, c in enumerate(levels)]
    ends = sums.withColumn("before", before).where("before <= rest").groupBy(*names).agg(F.max("range").alias("end"), F.max("before").alias("before"))
    last = _with_leaf(rows, broadcast_if_small(ends, 100_000), levels).where("range = end")
    upto = F.col("before") + F.sum("_tokens").over(Window.partitionBy(*levels).orderBy("order", "_place"))
    return last.withColumn("upto", upto).where("upto > rest").groupBy(*names).agg(F.min(F.struct("order", "_place")).alias("stop"))
