"""Whitening of embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred rows, each step takes a product Xv and a product Xᵀu, both summed over all tasks, and yields one
more row of a small bidiagonal matrix whose singular value decomposition gives the components and deviations.

A left vector u has an entry per row, so it is not stored: u = Xw for a small vector w. Each
row's entry is computed where it is needed, and a lost executor costs nothing but its tasks. Both
sides are orthogonalised against all earlier vectors in every step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import Workspace, staged
from shoplens.llm.sums import matrix, summed


@dataclass
class Centre:
    """How many rows there are and their exact sums per dimension."""

    n: int
    sums: np.ndarray

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """n times the centred rows, as exact integers."""
        return self.n * rows - self.sums


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def principal_components(rows: DataFrame, centre: Centre, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The first ``count`` components of the rows (as columns), their variances and the total variance.

    Directions without variance are left out.
    """
    size = len(centre.sums)
    draw = np.random.default_rng(17)
    right, left, images = [], [], []  # v, w with u = Xw, and Xᵀu
    steps = np.zeros((size, size + 1))
    following, carried, total = draw.normal(size=size), 0.0, 0.0
    following /= np.linalg.norm(following)
    for k in range(size):
        right.append(following)
        start = following - carried * left[-1] if k else following

        def products(batch: pa.RecordBatch) -> np.ndarray:
            x = centre.scaled(matrix(batch["x"])) / centre.n
            u = x @ start
            return np.concatenate([x.T @ u, [u @ u, (x**2).sum()]])

        *image, squares, total = summed(rows, products, size + 2)
        image = np.array(image)
        scale = np.sqrt(total)
        for w, z in zip(left, images):
            share = w @ image
            start, image, squares = start - share * w, image - share * z, squares - share**2
        length = np.sqrt(max(squares, 0))
        if length <= 1e-13 * scale:  # no row has a part in this direction
            length, start, image = 0.0, 0 * start, 0 * image
        else:
            start, image = start / length, image / length
        left.append(start)
        images.append(image)
        steps[k, k] = length
        rest = _orthogonal(image - length * following, right)
        carried = np.linalg.norm(rest)
        if carried <= 1e-13 * scale:  # these directions are complete; go on with a new one
            carried, rest = 0.0, _orthogonal(draw.normal(size=size), right)
        steps[k, k + 1] = carried
        following = rest / max(np.linalg.norm(rest), 1e-300)
        lefts, deviations, turned = np.linalg.svd(steps[: k + 1, : k + 1])
        if carried and k >= count and (carried * np.abs(lefts[-1, :count]) <= 1e-15 * deviations[0]).all():
            break
    kept = np.flatnonzero(deviations[:count] > 1e-12 * max(deviations[0], 1e-300))
    return np.array(right).T @ turned[kept].T, deviations[kept] ** 2 / centre.n, total / centre.n


def whiten(vectors: DataFrame, key: str, vector: str, count: int = 32) -> DataFrame:
    """Project integer vectors on their first ``count`` principal components, each scaled to variance 1.

    ``vector`` is an array of bigint. Sums over integers are exact, so nothing depends on how the rows are
    partitioned; scale and round real numbers first. Every row counts, repeated ones too. Left out are rows whose
    vector is null, empty or holds nulls, and those of another length than most (of equally common lengths, the longest counts).

    Returns one row per remaining row and component: ``key``, component (from 1, by falling variance), n (remaining
    rows), deviation (the exact sum over dimensions of (n * x - sum of x)²; null beyond 64 bits), whitened, explained (the
    component's share of the variance) and identity_error (the largest entry by which the covariance of all whitened
    values differs from the identity). Directions without variance give no component, so equal vectors give no rows.
    """
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    with Workspace(vectors.sparkSession, "vectors") as work:
        rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("x"))
        rows = work.stage(rows.filter((F.size("x") > 0) & F.forall("x", lambda entry: entry.isNotNull())))
        lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        if lengths is None:
            return vectors.sparkSession.createDataFrame([], schema)
        rows = rows.filter(F.size("x") == lengths["size"])
        centre = Centre(lengths["count"], summed(rows, lambda batch: matrix(batch["x"]).sum(0), lengths["size"], whole=True))
        components, variances, total = principal_components(rows, centre, count)
        scaled = components / np.sqrt(variances)

        def squares(batch: pa.RecordBatch) -> np.ndarray:
            values = centre.scaled(matrix(batch["x"])) / centre.n @ scaled
            return (values.T @ values).ravel()

        error = float(np.abs(summed(rows, squares, len(variances) ** 2) / centre.n - np.eye(len(variances)).ravel()).max(initial=0))

        @F.pandas_udf("struct<deviation: long, whitened: array<double>>")
        def project(x: pd.Series) -> pd.DataFrame:
            moved = centre.scaled(np.stack(x))
            fits = (moved.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-12)
            exact = pd.Series((moved**2).sum(1), dtype="Int64").where(fits)
            return pd.DataFrame({"deviation": exact, "whitened": list(moved / centre.n @ scaled)})

        found = rows.select("key", project("x").alias("found")).select("key", "found.deviation", F.posexplode("found.whitened").alias("pos", "whitened"))
        shares = F.array(*[F.lit(float(share)) for share in variances / total]) if len(variances) else F.array().cast("array<double>")
        return staged(found.select(
            F.col("key").alias(key), (F.col("pos") + 1).alias("component"), F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("pos")).alias("explained"), F.lit(error).alias("identity_error"),
        ), "whitened-vectors")
