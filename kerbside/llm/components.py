"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hook_to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """(node, parent): every node of an edge and the smallest id among itself and
    its neighbours. The minimum is taken before the shuffle, so a node linked
    with a third of all rows costs each task one row."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    return both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component_id) for every node of `edges` (a, b): the smallest node
    reachable from it.

    Each pass hooks every node to its smallest neighbour and replaces the edges by
    those between the hooked nodes, so the graph shrinks until no edge is left.
    Passes are checkpointed in the shared checkpoint folder: a lost executor repeats
    one pass, not the history. Null ends and loops are ignored; no edges give an
    empty table.
    """
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    labels = None
    while not edges.isEmpty():
        parents = _hook_to_smallest_neighbour(edges).checkpoint()
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("component_id"))
        else:
            step = parents.select(F.col("node").alias("component_id"), "parent")
            labels = (
                labels.join(step, "component_id", "left")
                .select("node", F.coalesce("parent", "component_id").alias("component_id"))
                .checkpoint()
            )
        left = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        edges = (
            edges.join(left, "a")
            .join(right, "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct()
            .checkpoint()
        )
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    return labels
