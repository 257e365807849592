"""Parcels under way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.config import DELIVERED_STATUS
from shoplens.operators.facts import carrier_time, latest_orders


def parcels_in_transit(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Parcels handed over, arrived and under way at the end of each day, per customer state.

    Each order counts by its last stored record. Orders never handed over, delivered ones without an arrival and those
    that arrive before their hand-over are left out; a shipped order without an arrival stays under way. Every state has
    a row for each day from the first to the last purchase. ``orders`` carries the stored-order column.
    """
    status, arrival = F.col("order_status"), F.col("order_delivered_customer_date")
    sent = latest_orders(orders).where(status.isin("shipped", DELIVERED_STATUS)).withColumn("handed", carrier_time())
    sent = sent.where((arrival >= F.col("handed")) | (F.col("handed").isNotNull() & arrival.isNull() & (status != DELIVERED_STATUS)))
    sent = sent.join(locations.select("customer_id", "customer_state"), "customer_id", "left")
    steps = F.array(*[F.struct(F.to_date(at).alias("day"), F.lit(n).alias("handed_over")) for at, n in (("handed", 1), (arrival, 0))])
    moves = sent.select("customer_state", F.inline(steps)).where(F.col("day").isNotNull())
    moves = moves.groupBy("customer_state", "day").agg(F.sum("handed_over").alias("handed_over"), F.count_if(F.col("handed_over") == 0).alias("arrived"))

    # From here on there is one row per state and day.
    purchases = [orders.agg(F.to_date(end("order_purchase_timestamp"))).scalar() for end in (F.min, F.max)]
    calendar = moves.select("customer_state").distinct().select("customer_state", F.explode(F.sequence(*purchases)).alias("day"))
    calendar = calendar.withColumns({"handed_over": F.lit(0).cast("long"), "arrived": F.lit(0).cast("long")})
    daily = moves.unionByName(calendar).groupBy("customer_state", "day").agg(F.sum("handed_over").alias("handed_over"), F.sum("arrived").alias("arrived"))
    so_far = Window.partitionBy("customer_state").orderBy("day")
    under_way = F.sum(F.col("handed_over") - F.col("arrived")).over(so_far)
    return daily.withColumn("in_transit", under_way).where(F.col("day").between(*purchases)).select(
        "day", "customer_state", "handed_over", "arrived", "in_transit"
    )
