"""Near copies among embeddings: all pairs of equal labels, sifted through randomly rotated binary codes.

A unit vector is rotated at random and each coordinate's sign becomes one bit. The code is stored with a
correction factor, the inner product of the vector and its code. Another vector's inner product with the code,
divided by that factor, is an unbiased estimate of its inner product with the vector itself, and the factor
bounds the error as well. Only pairs whose estimate comes within that bound of the threshold are computed
exactly. The bound holds for every pair, not just for most, so no close pair is missed.

The vectors of a label are cut into blocks, and each pair of blocks is compared on its own. Memory is
bounded however many vectors share a label or are near copies; the time grows with the square of a label's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.components import connected_components
from shoplens.llm.storage import Workspace, file_system, staged

#: Vectors in a block, about.
BLOCK_ROWS = 4096
#: Blocks are compared in squares of this many vectors a side.
TILE_ROWS = 1024


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation in ``size`` dimensions."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1; squares of huge or tiny components stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed sign bits of each rotated unit vector, and its correction factor."""
    turned = unit @ rotation(unit.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(unit.shape[1])


def estimator(codes: np.ndarray, factors: np.ndarray, size: int) -> np.ndarray:
    """A row per code whose inner product with a rotated unit vector estimates that with the coded vector, without bias."""
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    return signs / (np.sqrt(size) * factors[:, None]).astype(np.float32)


def least_estimates(factors: np.ndarray, threshold: float, size: int) -> np.ndarray:
    """The lowest estimate that each coded vector can get for an inner product of ``threshold`` or more.

    For inner product s and factor f, an estimate is off by sqrt(1 - f^2) / f * sqrt(1 - s^2) at most.
    """
    factors = np.minimum(factors, 1)
    lowest = np.maximum(min(threshold, 1), -factors)
    error = np.sqrt(1 - factors**2) / factors * np.sqrt(1 - lowest**2)
    return (lowest - error - (size + 8) * 2.0**-23 / factors).astype(np.float32)  # the last term covers the rounding of 32-bit sums


class Block:
    """The vectors of one block, sorted by group, with their codes."""

    def __init__(self, path: str, threshold: float):
        files, folder = file_system(path)
        rows = pq.read_table(folder, filesystem=files, columns=["rep", "copies", "group", "vector", "code", "factor"]).sort_by("group")
        self.ids, self.copies, self.group, factors = (rows[name].to_numpy() for name in ("rep", "copies", "group", "factor"))
        self.unit = unit_vectors(rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1))
        size = self.unit.shape[1]
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
        self.estimator, self.least = estimator(codes, factors, size), least_estimates(factors, threshold, size)

    @cached_property
    def turned(self) -> np.ndarray:
        return (self.unit @ rotation(self.unit.shape[1]).T).astype(np.float32)


def _with_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, part in batch.groupby(batch["vector"].str.len()):
            codes, factors = encode(unit_vectors(np.stack(part["vector"])))
            yield part.assign(code=[code.tobytes() for code in codes], factor=factors)


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's component after the links (a, b), given those before them."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def compare_blocks(a: Block, b: Block, threshold: float) -> pd.DataFrame:
    """The vectors with links between ``a`` and ``b``, or within ``a`` if both are the same: rep, others
    (rows linked directly) and root (a vector of the same component)."""
    shift = 0 if a is b else len(a.ids)
    ids = a.ids if a is b else np.concatenate([a.ids, b.ids])
    others, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i in range(0, len(a.ids), TILE_ROWS):
        for j in range(i if a is b else 0, len(b.ids), TILE_ROWS):
            left, right = slice(i, i + TILE_ROWS), slice(j, j + TILE_ROWS)
            if a.group[left][-1] < b.group[right][0] or b.group[right][-1] < a.group[left][0]:
                continue
            near = a.turned[left] @ b.estimator[right].T >= b.least[right]
            near &= a.group[left][:, None] == b.group[right]
            if a is b and i == j:
                near = np.triu(near, 1)
            rows, cols = i + np.flatnonzero(near.any(1)), j + np.flatnonzero(near.any(0))
            close = (a.unit[rows] @ b.unit[cols].T >= threshold) & near[np.ix_(rows - i, cols - j)]
            others[rows] += close @ b.copies[cols]
            others[shift + cols] += a.copies[rows] @ close
            x, y = np.nonzero(close)
            root = _joined(root, rows[x], shift + cols[y])
    linked = np.flatnonzero(others)
    return pd.DataFrame({"rep": ids[linked], "others": others[linked], "root": ids[root[linked]]})


def similar_vectors(vectors: DataFrame, threshold: float, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Vectors of equal labels linked by a cosine of at least ``threshold``.

    Returns one row per row of ``vectors``: key (an integer), n_links (other rows linked
    directly), component_id (the smallest key reachable by links, its own included) and kept
    (whether its key is that one). No link is below the threshold in double precision. A row
    links with nothing if its label is null or its vector is null, empty, zero or holds null or
    non-finite components. Vectors of different lengths never link. Repeated rows link with each other.
    """
    with Workspace(vectors.sparkSession, "vectors") as work:
        return staged(_linked(vectors, threshold, key, vector, label, work), "vector-groups")


def _linked(vectors: DataFrame, threshold: float, key: str, vector: str, label: str, work: Workspace) -> DataFrame:
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    codes = [F.when(usable, F.xxhash64(F.lit(salt), "label", "vector")).alias(f"code{salt}") for salt in (1, 2)]
    rows = rows.select("id", "label", "vector", *codes)
    known = rows.filter("code1 IS NOT NULL")
    same = known.groupBy("code1", "code2").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    same = work.stage(same.withColumn("group", F.xxhash64("label", F.size("vector"))))

    # Groups that fit into one block share blocks with others of the same vector length; larger ones are cut.
    size, shared = F.size("vector"), same.count() // BLOCK_ROWS + 1
    cuts = same.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("cuts")).filter("cuts > 1")
    cut = same.join(cuts, "group", "left").select(
        "rep", "copies", "group", "vector",
        F.when(F.col("cuts").isNull(), F.xxhash64(size, F.pmod("group", F.lit(shared)))).otherwise(F.col("group")).alias("owner"),
        F.coalesce(F.pmod("code1", "cuts"), F.lit(0)).cast("long").alias("nth"),
    )
    cut = cut.mapInPandas(_with_codes, StructType([*cut.schema]).add("code", "binary").add("factor", "double"))
    path = work.folder()
    cut.repartition("owner", "nth").write.partitionBy("owner", "nth").parquet(path)
    blocks = vectors.sparkSession.read.schema(cut.schema).parquet(path).select("owner", "nth").distinct()
    pairs = blocks.withColumnRenamed("nth", "a").join(blocks.withColumnRenamed("nth", "b"), "owner").filter("a <= b")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for owner, a, b in batch.itertuples(index=False):
                first = Block(f"{path}/owner={owner}/nth={a}", threshold)
                yield compare_blocks(first, first if a == b else Block(f"{path}/owner={owner}/nth={b}", threshold), threshold)

    # A fixed number of partitions, since these few small rows stand for most of the work.
    spread = pairs.select("owner", "a", "b").repartition(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    links = work.stage(spread.mapInPandas(link, "rep long, others long, root long"))

    counts = links.groupBy("rep").agg(F.sum("others").alias("others"))
    parts = connected_components(links.select(F.col("rep").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("rep"), "component")
    found = same.select("code1", "code2", "rep", "copies").join(counts, "rep", "left").join(parts, "rep", "left")
    found = found.select(
        "code1", "code2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component")
    )
    component = F.coalesce("component", "id")
    return rows.select("id", "code1", "code2").join(found, ["code1", "code2"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
