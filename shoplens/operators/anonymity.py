"""Customer figures for readers outside, with places coarsened until enough persons share them.

A hashed key still singles a person out, and so does a small place. Each person is therefore shown with the finest
place that at least ``k`` persons share, and with no key, purchase time or load stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The place columns that each level shows, from the finest level to the coarsest.
PLACE_LEVELS = {
    "zip": ("customer_state", "customer_city", "zip_code"),
    "city": ("customer_state", "customer_city"),
    "state": ("customer_state",),
    "all": (),
}
PLACE = PLACE_LEVELS["zip"]
FIGURES = ("total_orders", "total_revenue", "avg_order_value", "avg_days_deliver", "customer_segment")


def place_levels(places: DataFrame, k: int = 10) -> DataFrame:
    """The level at which the persons of each place are released (null: not at all).

    ``places`` has one row per person. Persons released at a finer level do not count at a coarser one. The persons
    are counted per place first, so everything after that handles one row per place.
    """
    counted = places.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("_persons"))
    level = F.when(F.col("_persons") >= k, "zip")
    for name in ("city", "state"):
        counted = counted.withColumn("place_level", level)
        waiting = F.sum(F.when(F.col("place_level").isNull(), F.col("_persons"))).over(Window.partitionBy(*PLACE_LEVELS[name]))
        level = F.coalesce("place_level", F.when(waiting >= k, name))
    counted = counted.withColumn("place_level", level)
    rest = counted.where(F.col("place_level").isNull()).agg(F.sum("_persons")).scalar()
    return counted.select(*PLACE, F.coalesce("place_level", F.when(rest >= k, "all")).alias("place_level"))


def anonymous_persons(dimension: DataFrame, levels: DataFrame) -> DataFrame:
    """The released persons of ``dimension`` without keys, each with the place columns of its level; the others are null."""
    renamed = levels.where(F.col("place_level").isNotNull()).select("place_level", *[F.col(c).alias(f"_{c}") for c in PLACE])
    same = [dimension[c].eqNullSafe(renamed[f"_{c}"]) for c in PLACE]
    shown = [F.when(F.col("place_level").isin([n for n, cols in PLACE_LEVELS.items() if c in cols]), F.col(c)).alias(c) for c in PLACE]
    return dimension.join(renamed, same).select("place_level", *shown, *FIGURES)
