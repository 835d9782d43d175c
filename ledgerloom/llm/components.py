"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.workspace import stored


def connected(edges: DataFrame) -> DataFrame:
    """Components of the graph with the given edges (a, b): node, component.

    Every node joins the neighbour, or itself, that comes first in an order drawn anew each
    round; edges then connect what is left.  The random order shrinks chains as fast as
    stars, so the rounds grow with the logarithm of the longest chain.  ``component`` is one
    of the component's nodes.  No step gathers the neighbours of a node in one place.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    members, turn = None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

        nearest = F.min(F.struct(F.xxhash64(F.lit(turn), "b").alias("rank"), "b"))
        first = F.when(F.col("nearest.rank") < F.xxhash64(F.lit(turn), "a"), F.col("nearest.b")).otherwise(F.col("a"))
        parents = stored(
            both.groupBy("a").agg(nearest.alias("nearest")).select(F.col("a").alias("node"), first.alias("parent")), "parents"
        )
        if members is None:
            members = parents.select("node", F.col("parent").alias("component"))
        else:
            moved = parents.select(F.col("node").alias("component"), "parent")
            members = members.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        members = stored(members, "members")
        left = parents.select(F.col("node").alias("a"), F.col("parent").alias("to_a"))
        right = parents.select(F.col("node").alias("b"), F.col("parent").alias("to_b"))
        edges = stored(
            edges.join(left, "a").join(right, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "edges",
        )
        turn += 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) if members is None else members
