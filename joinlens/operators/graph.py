"""Connected components of an edge list, by randomised contraction.

Each round ranks the nodes by a hash that differs from round to round, and
merges every node into the first-ranked node among itself and its neighbours.
A constant share of the nodes disappears per round whatever the shape of the
graph, so a chain of any length needs rounds in proportion to the logarithm of
its length.  The loop ends when no edge is left.  Each round works on the edges
that are left and is stored, so a lost executor repeats one round only.  Where
each node went is then followed from the last round back to the first, so every
step handles only the nodes that its round still had.

The label of a component is its smallest node id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinlens.checkpoints import stored


def _ranked(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("rank"), F.col(node).alias("id"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that appears on an edge.

    Edges with a null end are ignored; repeated edges and self-loops are allowed.
    """
    known = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    links = stored(known.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct())
    rounds = []
    while not links.isEmpty():
        turn = len(rounds)
        both = links.select("a", "b").union(links.select("b", "a"))
        into = stored(both.groupBy("a").agg(F.least(F.min(_ranked("b", turn)), F.min(_ranked("a", turn)))["id"].alias("into")))
        ends = links.join(into, "a").select(F.col("into").alias("x"), F.col("b").alias("a")).join(into, "a")
        links = stored(
            ends.where(F.col("x") != F.col("into"))
            .select(F.least("x", "into").alias("a"), F.greatest("x", "into").alias("b"))
            .distinct()
        )
        rounds.append(into)
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    merged = rounds.pop().select(F.col("a").alias("node"), F.col("into").alias("root"))
    while rounds:
        later = merged.select(F.col("node").alias("into"), "root")
        merged = stored(rounds.pop().join(later, "into", "left").select(F.col("a").alias("node"), F.coalesce("root", "into").alias("root")))
    smallest = merged.groupBy("root").agg(F.min("node").alias("component"))
    return merged.join(smallest, "root").select("node", "component")
