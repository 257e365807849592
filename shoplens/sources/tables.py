"""Parquet inputs with an explicit stored order.

Spark has no implicit row order, but the pipeline keeps the *first* record of a
person. ``read_table`` can attach ``src_ord``, a sortable struct of (path position,
file path, row index in file). The row index comes from Parquet's own metadata, so
the order is the same however the files are split into tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.schemas import INPUTS
from shoplens.session import path_exists

ORDER_COLUMN = "src_ord"


def stored_place(position: int = 0) -> Column:
    """Where a row of a file-backed table is stored, as a sortable struct; ``position`` is its path's among several."""
    return F.struct(
        F.lit(position).alias("path_pos"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_table(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    with_order: bool = False,
) -> DataFrame:
    """Read Parquet from one or more paths (file, folder or glob).

    With ``schema``, columns are selected and cast by name, so files with extra or
    differently ordered columns still read the same. With ``with_order``, a
    ``src_ord`` column gives the stored order: paths in the order given, files by
    path, then rows in file order.
    """
    frames = []
    for position, path in enumerate(_as_list(paths)):
        raw = spark.read.parquet(path)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields] if schema else [F.col(c) for c in raw.columns]
        if with_order:
            cols.append(stored_place(position).alias(ORDER_COLUMN))
        frames.append(raw.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def input_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path of a stored table inside a source folder: ``<dir>/<name>.parquet``, or ``<dir>/<name>`` where only that
    exists. ``source_dir`` may be a pattern for several folders."""
    folder = source_dir.rstrip("/")
    plain = f"{folder}/{name}"
    return plain if path_exists(spark, plain) and not path_exists(spark, f"{plain}.parquet") else f"{plain}.parquet"


def read_input(spark: SparkSession, source_dir: str, logical: str, with_order: bool = False) -> DataFrame:
    """Read one raw input (``customers``, ``orders`` or ``payments``) with its declared types."""
    table, schema = INPUTS[logical]
    return read_table(spark, input_path(spark, source_dir, table), schema, with_order=with_order)


def read_inputs(spark: SparkSession, source_dir: str, customers_order: bool = True) -> dict[str, DataFrame]:
    """The three raw inputs under their logical names.

    Only customers carry ``src_ord`` by default: it is needed to keep a person's
    first record, and orders and payments keep full filter pushdown without it.
    """
    return {
        "customers": read_input(spark, source_dir, "customers", with_order=customers_order),
        "orders": read_input(spark, source_dir, "orders"),
        "payments": read_input(spark, source_dir, "payments"),
    }
