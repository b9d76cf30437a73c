"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(edges: DataFrame) -> DataFrame:
    """Adds ``least`` to each edge: the smallest node among ``a`` and all its neighbours ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("least", "a"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, for every node of ``edges`` (columns a and b, longs).

    Alternates two steps until nothing changes: every node links its larger neighbours to the smallest
    node it sees, then its smaller ones. Both only aggregate and join, so a node with very many
    neighbours never gathers them in one place, and the number of edges doesn't grow. Each round is
    written to the checkpoint folder. Loops, repeated edges and edges in both directions are fine; an edge with a null is
    ignored. Returns node and component.
    """
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        new = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _nearest(large)
        down = (
            small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.*")
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    nodes = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
