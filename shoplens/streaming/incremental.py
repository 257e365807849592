"""Incremental views kept up to date from streams of raw rows.

Several of the pipeline's results are not sums that only grow: an order's value
changes when a late payment arrives, and with it the revenue, averages and segment
of its account. Structured Streaming's aggregations cannot take back what they
emitted, so these views are maintained by recomputing the keys a micro-batch
touches:

1. every micro-batch of raw rows is appended to a history store, one folder per
   batch id, so a batch replayed after a failure replaces its own folder and is never
   counted twice. A batch without rows leaves a file that holds only the columns, so a
   store can be read before an input's first row arrives;
2. the view's ``update`` function finds the keys the new rows touch and recomputes
   their rows from the history with the same batch operators as the full job, so
   the result is exact, whatever the order or size of the batches;
3. the recomputed rows go to a changelog, again one folder per batch id; the
   view is the latest row of each key.

Progress is kept by the stream's checkpoint; the history and the changelog live in
the same store folder, so a restart from the checkpoint resumes with the next batch.
Writes are proportional to the batch; each update reads the history once through a
semi join on the touched keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens.session import path_exists

BATCH = "_batch"
SOURCE = "_source"


@dataclass
class Batch:
    """One micro-batch as seen by an update: its id, its new rows per input and the
    whole history per input (this batch included)."""

    spark: SparkSession
    batch_id: int
    new: dict[str, DataFrame]
    history: dict[str, DataFrame]


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder in the store ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def latest(spark: SparkSession, store: str, keys: list[str]) -> DataFrame:
    """The view: the most recent changelog row of each key."""
    path = f"{store}/changes"
    if not path_exists(spark, path):
        raise ValueError(f"no changes written under {store}")
    changes = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return changes.withColumn("_latest", F.row_number().over(w)).where(F.col("_latest") == 1).drop("_latest", BATCH)


def _tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """All input streams as one, each row tagged with its input and carried in a
    struct column named after it (null for the other inputs)."""
    frames = []
    for name, df in streams.items():
        cols = [F.lit(name).alias(SOURCE)]
        for other, other_df in streams.items():
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in df.columns]).alias(other))
            else:
                cols.append(F.lit(None).cast(StructType(other_df.schema.fields)).alias(other))
        frames.append(df.select(*cols))
    return reduce(DataFrame.unionByName, frames)


def start_incremental(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    store: str,
    update: Callable[[Batch], DataFrame | None],
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining a view under ``store`` from ``streams`` (input name ->
    streaming DataFrame). ``update`` returns the recomputed rows of the touched keys,
    or None when it writes its result itself."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for name in streams:
                part = batch_df.where(F.col(SOURCE) == name).select(f"{name}.*")
                write_batch(part, f"{store}/history/{name}", batch_id)
        finally:
            batch_df.unpersist()
        history = {name: spark.read.parquet(f"{store}/history/{name}") for name in streams}
        new = {name: h.where(F.col(BATCH) == batch_id) for name, h in history.items()}
        rows = update(Batch(spark, batch_id, new, history))
        if rows is not None:
            write_batch(rows, f"{store}/changes", batch_id)

    writer = _tagged_union(streams).writeStream.foreachBatch(handle).option(
        "checkpointLocation", f"{store}/checkpoint"
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` stream to process all input, re-raising its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
