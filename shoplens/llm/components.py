"""Connected components of a graph of any size, by contracting edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import Workspace, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The components of the nodes in ``edges`` (columns a and b, integers): rows (node, component).

    A component is named by its smallest node. In each round every node merges into the
    neighbour, or itself, that comes first in a pseudo-random order new to that round. Edges
    follow their nodes, and those within a merged node vanish. A constant share of the nodes
    goes each round, whatever the shape of the graph, so the rounds grow with the logarithm of
    the longest chain. Direction, repeats, loops and nulls in ``edges`` do not matter.
    """
    with Workspace(edges.sparkSession, "contraction") as work:
        return staged(_contracted(edges, work), "components")


def _contracted(edges: DataFrame, work: Workspace) -> DataFrame:
    left = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b")
    left = work.stage(left.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    merges: list[DataFrame] = []
    while not left.isEmpty():
        order = F.struct(F.xxhash64(F.lit(len(merges)), "to").alias("draw"), F.col("to").alias("to"))
        ends = left.select(F.col("a").alias("node"), F.col("b").alias("to")).union(left.select("b", "a"))
        first = ends.groupBy("node").agg(F.min(order).alias("near"))
        own = F.struct(F.xxhash64(F.lit(len(merges)), "node").alias("draw"), F.col("node").alias("to"))
        merge = work.stage(first.select("node", F.least("near", own)["to"].alias("into")))
        merges.append(merge)
        for end in ("a", "b"):
            left = left.join(merge.select(F.col("node").alias(end), "into"), end).drop(end).withColumnRenamed("into", end)
        left = left.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        left = work.stage(left.distinct())
    if not merges:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(later: DataFrame, merge: DataFrame) -> DataFrame:
        step = later.select(F.col("node").alias("into"), F.col("into").alias("end"))
        return merge.join(step, "into", "left").select("node", F.coalesce("end", "into").alias("into"))

    found = reduce(follow, reversed(merges))
    names = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(names, "into").select("node", "component")
