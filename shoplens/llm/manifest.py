"""A manifest of a dataset: hash trees whose versions share every node that a change leaves alone.

The records of each group are the leaves of a tree, and the groups' roots are the leaves of one more.
Two neighbouring nodes of a level give one node of the next. The trees are cut into aligned blocks of
``2 ** BLOCK_LEVELS`` nodes, the blocks' top nodes into blocks again, until each tree fits into one block. So
no task holds more than a block, however many records a group has.

A changed record makes a new version of the tree: only the nodes above it are copied, first within its
block, then along the path that all records of the block share. All other nodes are those of the old version.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType
from pyspark.sql.window import Window

from shoplens.llm.storage import Workspace, staged

BLOCK_LEVELS = 10
DIGESTS = ArrayType(StringType())


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_digest(*values: Column) -> Column:
    """One digest of several values. Lengths go in front, so that moving text from one value to the next changes it."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels(nodes: Sequence[str], whole: bool) -> list[list[str]]:
    """A block's nodes and all levels above them. ``whole`` says that the block is a whole tree, which ends with its first lone node."""
    found = [list(nodes)]
    while len(found[-1]) > 1 or (not whole and len(found) <= BLOCK_LEVELS):
        below = found[-1]
        found.append([digest("".join(below[k : k + 2])) for k in range(0, len(below), 2)])
    return found


def siblings(tree: list[list[str]], place: int) -> list[str]:
    """What a node needs to recompute the top of ``tree``: per level its neighbour, after ``<`` or ``>`` for
    the side where that one stands, or nothing where the node is alone."""
    path = []
    for height, level in enumerate(tree[:-1]):
        at = place >> height
        path.append(("<" if at & 1 else ">") + level[at ^ 1] if at ^ 1 < len(level) else "")
    return path


def copied_root(node: str, path: Sequence[str]) -> str:
    """The root of the version that has ``node`` at the foot of ``path``; only the nodes above it are made anew."""
    for other in path:
        node = digest(other[1:] + node if other[:1] == "<" else node + other[1:])
    return node


@F.pandas_udf(StringType())
def _top(nodes: pd.Series, whole: pd.Series) -> pd.Series:
    return pd.Series([levels(*block)[-1][0] for block in zip(nodes, whole)])


@F.pandas_udf(ArrayType(DIGESTS))
def _paths(nodes: pd.Series, whole: pd.Series) -> pd.Series:
    trees = (levels(*block) for block in zip(nodes, whole))
    return pd.Series([[siblings(tree, k) for k in range(len(tree[0]))] for tree in trees])


@F.pandas_udf(StructType().add("proofs", DIGESTS).add("roots", DIGESTS))
def _checked(nodes: pd.Series, presented: pd.Series, whole: pd.Series, above: pd.Series) -> pd.DataFrame:
    proofs, roots = [], []
    for block, now, is_whole, rest in zip(nodes, presented, whole, above):
        tree, rest = levels(block, is_whole), list(rest)
        paths = [siblings(tree, k) + rest for k in range(len(block))]
        proofs.append([digest("".join(other[1:] for other in path)) for path in paths])
        roots.append([copied_root(*leaf) for leaf in zip(now, paths)])
    return pd.DataFrame({"proofs": proofs, "roots": roots})


def _placed(nodes: DataFrame, order: list[str], work: Workspace) -> DataFrame:
    """``nodes`` with each one's place in its tree (from 0, by ``order``) and the tree's size, from one range sort over all trees."""
    by = [F.col(name).asc_nulls_first() for name in ("tree", *order)]
    ranged = nodes.repartitionByRange(*by).sortWithinPartitions(*by)
    ranged = work.stage(ranged.withColumns({"part": F.spark_partition_id(), "spot": F.monotonically_increasing_id()}))
    runs = ranged.groupBy("tree", "part").agg(F.min("spot").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(runs, ["tree", "part"]).withColumn("place", F.col("spot") + F.col("shift")).drop("part", "spot", "shift")


def _blocks(nodes: DataFrame, kept: list[str], work: Workspace) -> DataFrame:
    """One row per block: tree, place (among the tree's blocks), size (of the tree), whole, and its nodes' ``kept`` columns as arrays."""
    rows = F.sort_array(F.collect_list(F.struct("place", *kept))).alias("rows")
    found = nodes.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block"), "size").agg(rows)
    whole = (F.col("size") <= 1 << BLOCK_LEVELS).alias("whole")
    return work.stage(found.select("tree", F.col("block").alias("place"), "size", whole, *[F.col(f"rows.{name}").alias(name) for name in kept]))


def _above(blocks: DataFrame, work: Workspace) -> DataFrame:
    """For each block, the path from its top node to the tree's root, and that root: tree, place, above, root."""
    tops = work.stage(blocks.select("tree", "place", F.ceil(F.col("size") / (1 << BLOCK_LEVELS)).alias("size"), _top("node", "whole").alias("node")))
    if tops.filter("size > 1").isEmpty():
        return tops.select("tree", "place", F.array().cast("array<string>").alias("above"), F.col("node").alias("root"))
    upper = _blocks(tops.withColumn("own", F.col("place")), ["own", "node"], work)
    paths = upper.withColumn("path", _paths("node", "whole")).join(_above(upper, work), ["tree", "place"])
    nodes = paths.select("tree", "above", "root", F.inline(F.arrays_zip("own", "path")))
    return work.stage(nodes.select("tree", F.col("own").alias("place"), F.concat("path", "above").alias("above"), "root"))


def check_manifest(records: DataFrame, group: str, key: str, leaf: Column, presented: Column) -> DataFrame:
    """Build the manifest of ``records`` and check each one's present digest against its root.

    ``leaf`` is the digest that a record had when the manifest was made, ``presented`` the one it has now.
    Returns one row per record: ``key``, leaf, subroot (of its group's tree), root (over all groups), proof_sha256 (the
    digest of its siblings from the leaf up), folded_root (the root of the version with the presented digest) and
    verified (whether that is the root).

    Leaves are ordered by ``key``, nulls first, and by digest where keys repeat. A null group is a group of
    its own and comes first. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    with Workspace(records.sparkSession, "manifest") as work:
        leaves = records.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("node"), presented.alias("now"))
        blocks = _blocks(_placed(work.stage(leaves), ["key", "node"], work), ["key", "node", "now"], work)
        above = _above(blocks, work)
        groups = above.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("node")).distinct()
        groups = _blocks(_placed(groups, ["group"], work), ["group", "node"], work)
        top = groups.withColumn("path", _paths("node", "whole")).join(_above(groups, work), ["tree", "place"])
        top = top.select("root", "above", F.inline(F.arrays_zip("group", "node", "path")))
        top = top.select(F.col("group").alias("tree"), F.col("node").alias("subroot"), F.concat("path", "above").alias("rest"), F.col("root").alias("full"))
        paths = above.join(top, "tree").select("tree", "place", "subroot", F.concat("above", "rest").alias("above"), F.col("full").alias("root"))
        found = blocks.join(paths, ["tree", "place"]).withColumn("found", _checked("node", "now", "whole", "above"))
        rows = F.arrays_zip("key", F.col("node").alias("leaf"), F.col("found.proofs").alias("proof_sha256"), F.col("found.roots").alias("folded_root"))
        rows = found.select("subroot", "root", F.inline(rows))
        return staged(rows.select(
            F.col("key").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
        ), "manifest-records")
