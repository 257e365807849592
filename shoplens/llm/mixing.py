"""Mix the documents of several sources to target weights along a training curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import staged

#: White space as ASCII knows it; everything else belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """The source as a join key that also matches where the source is null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """Words to take from each source: rows (key, source_size, target, nth).

    ``sizes`` has the columns source and source_size, one row per source. In code point order,
    null last, the sources take ``weights`` in turn. ``share`` times all sizes is dealt by
    weight. No source gets more than ``passes`` times its size; what it cannot take goes to
    the others by weight. That is a water level: each target is the lesser of the source's
    limit and its weight times one common level.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("nth") % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("nth", nth).withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(passes))
    everything = Window.partitionBy()
    below = Window.orderBy(F.col("limit") / F.col("weight"), "nth")
    used = F.coalesce(F.sum("limit").over(below.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(below.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = limits.withColumn("level", (F.sum("source_size").over(everything) * float(share) - used) / left)
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(everything))
    return levels.select(_source_key(F.col("source")).alias("key"), "source_size", target.alias("target"), "nth")


def curriculum_time(drawn: Column, start: Column) -> Column:
    """When, from 0 to 1, a source has given the share ``drawn`` of its words.

    The source's weight changes evenly from ``start`` at time 0 to ``2 - start`` at time 1 (its
    mean is 1). The share given by time t is the integral ``start * t + (1 - start) * t ** 2``;
    this is its inverse.
    """
    root = F.sqrt(F.greatest(start * start + 4 * (1 - start) * drawn, F.lit(0.0)))
    return F.when(drawn <= 0, 0.0).otherwise(F.least(2 * drawn / (start + root), F.lit(1.0)))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float,
    passes: int = 2,
    starts: Sequence[float] = (1.0,),
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """How much of each document the mix takes, and when in training it comes.

    Each source is a stream of its documents in a fixed pseudo-random order, repeated up to
    ``passes`` times and cut where its target is reached (see ``source_targets``). The document at
    the cut is taken in part. ``starts`` are the sources' curriculum weights at the beginning, in
    turn like ``weights``: above 1 a source comes mostly early, below 1 mostly late.

    Returns one row per document: the key, size (words), source_size, target, taken (words,
    repeats counted) and positions (the training time from 0 to 1 of each copy of which at least
    half is taken). Null or empty texts have size 0 and no positions. A null source is a source of
    its own. Repeated rows count one by one. Other columns are ignored.
    """
    draw = F.xxhash64(F.lit("mix"), "id")
    rows = docs.select(
        F.col(key).alias("id"), _source_key(F.col(source)).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")
    )
    # The draw in the sort key spreads a large source over many partitions.
    spread = rows.withColumn("draw", draw).repartitionByRange("key", "draw").withColumn("part", F.spark_partition_id())
    rows = staged(spread, "mix-sizes")
    parts = rows.groupBy("key", "source", "part").agg(F.sum("size").alias("part_size"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).drop("source", "part_size")
    parts = parts.join(source_targets(sizes, weights, share, passes), "key")

    within = Window.partitionBy("key", "part").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.join(parts, ["key", "part"]).withColumn("begin", F.col("before") + F.sum("size").over(within) - F.col("size"))
    start = F.element_at(F.array(*[F.lit(float(s)) for s in starts]), (F.col("nth") % len(starts) + 1).cast("int"))
    taken, positions = F.lit(0).cast("long"), []
    for nth_pass in range(passes):
        begin = F.col("begin") + nth_pass * F.col("source_size")
        part = F.greatest(F.least(F.round("target").cast("long") - begin, F.col("size")), F.lit(0))
        taken = taken + part
        time = curriculum_time((begin + part / 2) / F.col("target"), start)
        positions.append(F.when((part > 0) & (2 * part >= F.col("size")), time))
    return placed.select(
        F.col("id").alias(key), "size", "source_size", "target", taken.alias("taken"), F.array_compact(F.array(*positions)).alias("positions")
    )


def in_training_order(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document once per position that the mix gives it, range-sorted by position.

    Rows that share a key all take the positions of one of them, so that none is multiplied.
    """
    placed = mix.groupBy(F.col(key).alias("_key")).agg(F.max("positions").alias("positions"))
    copies = placed.select("_key", F.explode("positions").alias("_position"))
    placed = docs.join(copies, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
    return placed.repartitionByRange("_position").sortWithinPartitions("_position").drop("_position")
