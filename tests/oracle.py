"""Compare a Spark result with DuckDB running a reference SQL statement over the
same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("shop_customers", "shop_orders", "shop_payments")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, t + ".parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


_SPARK_TO_DUCK = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE",
    "timestamp_ntz": "TIMESTAMP", "date": "DATE", "boolean": "BOOLEAN",
}


def _duck_type(spark_type: str) -> str:
    if spark_type.startswith("decimal"):
        return spark_type.upper().replace(" ", "")
    return _SPARK_TO_DUCK.get(spark_type, spark_type.upper())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, sql: str, source_dir: str, check_types: bool = True) -> None:
    rel = duck(source_dir).sql(sql)
    spark_types = [t for _, t in df.dtypes]
    duck_types = [str(t).upper().replace(" ", "") for t in rel.types]
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    if check_types:
        assert [_duck_type(t) for t in spark_types] == duck_types, (spark_types, duck_types)
    got = rows_of(df.collect())
    want = rows_of(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
