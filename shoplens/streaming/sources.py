"""The raw inputs as file streams, with their stored order attached."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import INPUTS
from shoplens.sources.tables import input_path

FILE_COLUMN = "_file"
ROW_COLUMN = "_row"


def stream_input(
    spark: SparkSession, source_dir: str, logical: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One raw input (``customers``, ``orders`` or ``payments``) as a stream of its
    Parquet files, in its declared schema, with the file path and the row's index in
    the file. A table stored as one file is streamed from its folder through a file
    name filter, since a stream source reads folders."""
    table, schema = INPUTS[logical]
    path = input_path(spark, source_dir, table)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not os.path.isdir(path) and "://" not in path:
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).select(
        *[F.col(f.name) for f in schema.fields],
        F.col("_metadata.file_path").alias(FILE_COLUMN),
        F.col("_metadata.row_index").alias(ROW_COLUMN),
    )
