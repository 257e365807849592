"""Session helpers: a shared folder for checkpoints and staged data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for cutting lineage.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one; otherwise a ``_checkpoints`` folder under the SQL warehouse,
    which is shared storage as well. The context is pointed at the folder so that
    ``DataFrame.checkpoint()`` writes there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run's staged data."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other paths unchanged."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, which may be a pattern, matches anything on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop_path)
    return found is not None and len(found) > 0
