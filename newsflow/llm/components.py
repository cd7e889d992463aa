"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.tables import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected edges ``(a, b)``; ``root`` is the smallest one reachable.

    Each round merges every node into its smallest neighbour and follows that merge one
    step further, so the number of rounds grows with the logarithm of a component's size.
    Nodes are hashes, so their order says nothing about the shape of a component.
    """
    edges = checkpointed(edges.select("a", "b").where("a <> b"))
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    first = True
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        parents = checkpointed(parents.select("node", F.least("node", "parent").alias("parent")))
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        parents = checkpointed(parents.join(above, "parent").select("node", F.col("above").alias("parent")))
        to_a, to_b = (parents.select(F.col("node").alias(x), F.col("parent").alias(f"{x}_up")) for x in "ab")
        merged = edges.join(to_a, "a").join(to_b, "b").where("a_up <> b_up")
        merged = merged.select(F.least("a_up", "b_up").alias("a"), F.greatest("a_up", "b_up").alias("b"))
        if first:
            roots, first = parents.select("node", F.col("parent").alias("root")), False
        else:
            up = parents.select(F.col("node").alias("root"), "parent")
            roots = roots.join(up, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
            roots = checkpointed(roots)
        edges = checkpointed(merged.distinct())
    return roots
