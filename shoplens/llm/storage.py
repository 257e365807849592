"""Staged tables and raw files in the folder that all machines of a cluster share."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shoplens.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run, and several
    readers share one computation.
    """
    return _stage(df, scratch_path(df.sparkSession, name))


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: How Spark names the most bytes of rows that a Python worker gets at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: int = 1 << 22) -> Iterator[None]:
    """What runs within the block passes rows to Python workers in batches of about ``size`` bytes.

    Spark's own batches hold thousands of whole texts, which the executor and its worker both keep several times over.
    """
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)


class Workspace:
    """Staged tables that are deleted when the ``with`` block ends.

    Results that outlive the block are staged with ``staged`` before it ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._path = scratch_path(spark, name)
        self._tables = 0

    def __enter__(self) -> Workspace:
        return self

    def stage(self, df: DataFrame) -> DataFrame:
        return _stage(df, self.folder())

    def folder(self) -> str:
        """A path for files that go with the staged tables."""
        self._tables += 1
        return f"{self._path}/{self._tables}"

    def __exit__(self, *error: object) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the folder's path on it; works inside tasks."""
    if re.match(r"file:/(?!/)", uri):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)
