import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.whitening import whiten

SCHEMA = "vec_id long, x array<bigint>"


def whitened(spark, rows, count):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({name: F.lit(1) for name in ("key", "n", "found", "component")})
    return whiten(df, "vec_id", "x", count).orderBy("vec_id", "component").toPandas()


def test_whitening_equals_a_full_decomposition(spark):
    draw = np.random.default_rng(2)
    x = np.floor(draw.normal(size=(900, 24)) @ draw.normal(size=(24, 24)) * 40).astype(int) + 1_000_000
    x[300:600] = x[0]  # a third of the rows are copies
    found = whitened(spark, [(k, row.tolist()) for k, row in enumerate(x)] + [(-1, None), (-2, []), (-3, [None] * 24), (-4, [1, 2])], 10)
    centred = x - x.mean(0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ components[:, ::-1][:, :10] / np.sqrt(variances[::-1][:10])
    got = found["whitened"].to_numpy().reshape(len(x), 10)
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-9
    assert np.allclose(found["explained"][:10], variances[::-1][:10] / variances.sum(), rtol=1e-9)
    assert found["deviation"][::10].tolist() == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {len(x)}


def test_equal_variances_and_flat_dimensions(spark):
    """Four dimensions of equal variance, and two without any: a Krylov space of one start vector ends after one step."""
    corners = [[s * 5 if k == d else 0 for k in range(4)] + [7, 7] for d in range(4) for s in (-1, 1)]
    found = whitened(spark, list(enumerate(corners)), 6)
    assert found["component"].max() == 4 and np.allclose(found["explained"], 0.25)
    assert found["identity_error"].max() < 1e-12


def test_tables_without_variance_or_rows_give_nothing(spark):
    assert len(whitened(spark, [(1, [4, 5]), (2, [4, 5])], 3)) == 0
    assert len(whitened(spark, [(1, None)], 3)) == 0
    assert whiten(spark.createDataFrame([], SCHEMA), "vec_id", "x").columns[:3] == ["vec_id", "component", "n"]


def test_deviations_beyond_64_bits_are_null(spark):
    found = whitened(spark, [(1, [0, 0]), (2, [1 << 40, 1]), (3, [3, 2])], 2)
    assert found["deviation"].isna().tolist() == [True] * len(found)
