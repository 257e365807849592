"""Taking up a folder of export files run after run.

Three things in the catalog hold the state, for a table named ``raw_orders``:

- ``raw_orders_loads``: all rows ever taken up, each with its file and the load that brought it;
- ``raw_orders_files``: the files, with the load whose rows count for each;
- ``raw_orders``: a view of the rows that count.

Rows are appended first, and only then does the record of files name their load. Rows of a stopped run are named nowhere, so they
never show, and the next run takes their files up again. A run costs as much as its new and changed files. Superseded rows
stay in the first table until its upkeep removes them. Runs on the same table must follow one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import INPUTS
from shoplens.sinks import catalog
from shoplens.sources.csv import read_csv
from shoplens.sources.tables import ORDER_COLUMN

_FILES = "file string, source_file string, size long, modified timestamp, content string, rows long, load_id string"


def _files(spark: SparkSession, pattern: str) -> dict[str, Row]:
    """The files that match, from their listing alone."""
    found = spark.read.format("binaryFile").load(pattern).select(
        "path",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    return {row.file: row for row in found.collect()}


def _contents(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """A fingerprint of each file's lines, whatever their order."""
    if not paths:
        return {}
    lines = spark.read.text(paths, lineSep="\n").select(F.col("_metadata.file_path").alias("file"), "value")
    sums = [F.sum(F.xxhash64(F.lit(seed), "value").cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return dict(map(tuple, lines.groupBy("file").agg(F.concat_ws(" ", F.count(F.lit(1)), *sums)).collect()))


def load_changed_files(spark: SparkSession, pattern: str, logical: str, table: str) -> DataFrame:
    """Bring ``table`` up to date with the headed CSV files of one raw input that ``pattern`` matches.

    Rows of new files are added, and rows of a file whose content has changed replace those taken from it before. A file with
    the size and time of the last run is not read again. Files that are gone keep their rows. Returns one row per
    matching file: source_file, action (loaded, replaced or skipped) and rows.
    """
    loads, files = f"{table}_loads", f"{table}_files"
    known = {row.file: row for row in spark.table(files).collect()} if spark.catalog.tableExists(files) else {}
    found = _files(spark, pattern)
    touched = [f for f, now in found.items() if f not in known or (known[f].size, known[f].modified) != (now.size, now.modified)]
    contents = _contents(spark, [found[f].path for f in touched])
    changed = [f for f in touched if f not in known or known[f].content != contents.get(f)]
    load_id, counts = uuid.uuid4().hex, {}
    if changed:
        rows = read_csv(spark, [found[f].path for f in changed], INPUTS[logical][1], with_order=True, file_column="source_file")
        rows = rows.withColumns({"file": F.col(f"{ORDER_COLUMN}.file"), "load_id": F.lit(load_id)}).drop(ORDER_COLUMN)
        if spark.catalog.tableExists(loads):
            catalog.bulk_append(spark, rows, loads)
        else:
            catalog.replace_table(spark, rows, loads)
        counts = dict(map(tuple, spark.table(loads).where(F.col("load_id") == load_id).groupBy("file").count().collect()))
    record = {file: tuple(row) for file, row in known.items()}
    for f in touched:
        now = found[f]
        kept = (counts.get(f, 0), load_id) if f in changed else (known[f].rows, known[f].load_id)
        record[f] = (f, now.source_file, now.size, now.modified, contents.get(f), *kept)
    if touched:
        catalog.replace_table(spark, spark.createDataFrame(list(record.values()), _FILES), files)
    shown = ", ".join(f"`{c}`" for c in spark.table(loads).columns if c not in ("file", "load_id"))
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {shown} FROM {loads} LEFT SEMI JOIN {files} USING (file, load_id)")
    actions = [(found[f].source_file, "skipped" if f not in changed else "replaced" if f in known else "loaded", record[f][5]) for f in found]
    return spark.createDataFrame(actions, "source_file string, action string, rows long")
