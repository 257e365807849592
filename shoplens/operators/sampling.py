"""Exact seeded samples, positional numbering and surrogate ids.

``DataFrame.sample`` draws each row independently, so the sample size varies. Here
every row gets a seeded hash of its position, and exactly the ``round(f * n)`` rows with
the lowest hashes are kept. Rows are first counted per range of hashes, which tells the
ranges to keep; only their rows are shuffled and ranked. A position depends on the
stored order alone, so moving the files or splitting them differently changes nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.hashing import surrogate_id
from shoplens.operators.ranking import value_positions
from shoplens.sources.tables import ORDER_COLUMN

POSITION = "row_position"
#: Hashes are counted in 2 to this power ranges.
RANGE_BITS = 16


def target_size(fraction: float, total: Column) -> Column:
    """``round(fraction * total)`` with halves to even, computed on exact decimals."""
    return F.bround(F.lit(Decimal(str(fraction))) * total.cast("decimal(38,0)"), 0).cast("long")


def exact_sample(df: DataFrame, fraction: float, seed: int, position_col: str = POSITION) -> DataFrame:
    """Exactly ``round(fraction * n)`` whole rows drawn without replacement, with
    ``draw_rank`` (1 = first drawn). The values of ``position_col`` must be distinct."""
    drawn = df.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(position_col)))
    drawn = drawn.withColumn("_range", F.shiftright("_draw", 64 - RANGE_BITS))
    counts = drawn.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("_n").over(Window.partitionBy(F.lit(1)))
    ranges = counts.select(
        "_range", (F.sum("_n").over(upto) - F.col("_n")).alias("_below"), target_size(fraction, total).alias("_target")
    ).where(F.col("_below") < F.col("_target"))
    within = Window.partitionBy("_range").orderBy("_draw", position_col)
    # At most 2 ** RANGE_BITS rows are broadcast.
    ranked = drawn.join(F.broadcast(ranges), "_range").withColumn("draw_rank", F.col("_below") + F.row_number().over(within))
    return ranked.where(F.col("draw_rank") <= F.col("_target")).select(*df.columns, "draw_rank")


def number_rows(df: DataFrame, order_col: str = ORDER_COLUMN, position_col: str = POSITION) -> DataFrame:
    """Number all rows of a stored table from 0 in stored order, without a sort: the rows
    of the files before, plus the row's index in its own file. ``df`` must hold every row
    of its files, with ``order_col`` as ``read_table`` attaches it."""
    place = F.col(order_col)
    placed = df.withColumn("_path", place["path_pos"]).withColumn("_file", place["file"])
    sizes = placed.groupBy("_path", "_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file, as in the driver's own file listing; broadcast, so that the table itself is not shuffled.
    upto = Window.orderBy("_path", "_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = sizes.select("_path", "_file", (F.sum("_n").over(upto) - F.col("_n")).alias("_start"))
    numbered = placed.join(F.broadcast(starts), ["_path", "_file"])
    return numbered.select(
        *[F.col(c) for c in df.columns if c != order_col], (F.col("_start") + place["row"]).cast("long").alias(position_col)
    )


def append_sample(df: DataFrame, fraction: float, seed: int, order_col: str = ORDER_COLUMN) -> DataFrame:
    """All rows numbered 0..n-1 in stored order, followed by an exact sample of them
    numbered n onwards in draw order."""
    originals = number_rows(df, order_col)
    data = [c for c in originals.columns if c != POSITION]
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    extra = exact_sample(originals, fraction, seed).select(
        (total + F.col("draw_rank") - F.lit(1)).cast("long").alias(POSITION), *data
    )
    return originals.select(POSITION, *data).unionByName(extra)


def surrogate_ids(accounts: DataFrame, prefix: str = "cust", key: str = "customer_id") -> DataFrame:
    """Distinct keys numbered from 0 in byte order, with the MD5 of prefix + number."""
    positions = value_positions(accounts.select(key).distinct(), key)
    return positions.select(
        key,
        F.col("below").alias("row_number"),
        surrogate_id(prefix, F.col("below")).alias("surrogate_id"),
    )
