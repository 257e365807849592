"""Document lengths in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import file_system, staged
from shoplens.session import path_exists

#: Bytes that are searched at once; a multiple of every id width.
BLOCK_BYTES = 1 << 24


def count_tokens(spark: SparkSession, files: str, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents of flat files of little-endian ids (``width`` bytes each) that ``end_id`` closes.

    ``files`` is a path or pattern. Returns one row per document: file, nth (from 0 in its file), start (ids before
    it in its file), n_tokens (its end id included) and complete (false for ids after a file's last
    end id). Empty files, and a pattern without any, give no rows.

    Blocks are searched on their own, in parallel within a file too. A running maximum over the
    blocks' last end ids then tells where the first document of each block began, and a running sum
    how many came before.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, length, at in zip(batch["file"], batch["length"], batch["at"]):
                files, path = file_system(file)
                with files.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(min(block_bytes, length - at) // width * width, at), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + at // width + 1
                last, total = at + block_bytes >= length, length // width
                unfinished = bool(last and len(ids) and ids[-1] != end_id)
                ends = np.append(ends, total) if unfinished else ends
                yield pd.DataFrame({"file": [file], "at": [at], "ends": [ends.astype(np.int64)], "unfinished": [unfinished]})

    listed = spark.createDataFrame([], "file string, length long")
    if path_exists(spark, files):
        listed = spark.read.format("binaryFile").load(files).select(F.col("path").alias("file"), "length").filter(F.col("length") >= width)
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))
    blocks = listed.select("file", "length", F.explode(starts).alias("at")).repartition("file", "at")
    found = staged(blocks.mapInPandas(search, "file string, at long, ends array<long>, unfinished boolean"), "block-ends")

    earlier = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select("file", "at", F.array_max("ends").alias("last"), F.size("ends").alias("n"))
    stitched = stitched.select(
        "file", "at", F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("begin"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    joined = found.filter(F.size("ends") > 0).join(stitched, ["file", "at"])
    begins = F.concat(F.array("begin"), F.slice("ends", 1, F.size("ends") - 1))
    docs = joined.select("file", "before", "unfinished", F.size("ends").alias("n"), F.posexplode(F.arrays_zip(begins.alias("begin"), F.col("ends").alias("end"))))
    return docs.select(
        "file",
        (F.col("before") + F.col("pos")).alias("nth"),
        F.col("col.begin").alias("start"),
        (F.col("col.end") - F.col("col.begin")).alias("n_tokens"),
        (~(F.col("unfinished") & (F.col("pos") == F.col("n") - 1))).alias("complete"),
    )
