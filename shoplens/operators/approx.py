"""Approximate aggregates: distinct counts by HyperLogLog++ sketches and quantiles
by Greenwald-Khanna summaries. Both are built per task and merged, so they cost one
pass and a shuffle of small sketches, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (well inside 5%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_persons_by_state(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimated distinct persons per cleaned state over order rows of any status;
    rows whose account is null or unknown drop out in the inner join. Orders are
    first reduced to their distinct accounts (combined within each task before the
    shuffle), so an account with a huge share of the orders costs one row per task."""
    located = orders.select("customer_id").distinct().join(
        locations.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"
    )
    return located.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("double").alias("persons_estimate")
    )


def approx_delivery_quantiles(delivered: DataFrame, locations: DataFrame) -> DataFrame:
    """Exact row counts and approximate 50th, 90th and 99th percentile of delivery
    days per state (null when the account is unknown)."""
    rows = delivered.where(F.col("days_to_deliver").isNotNull()).join(
        locations.select("customer_id", "customer_state"), "customer_id", "left"
    )
    q = F.percentile_approx("days_to_deliver", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("customer_state").agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("_q")).select(
        "customer_state",
        "rows",
        F.col("_q")[0].cast("long").alias("p50_days"),
        F.col("_q")[1].cast("long").alias("p90_days"),
        F.col("_q")[2].cast("long").alias("p99_days"),
    )


def approx_order_value_quantiles(values: DataFrame) -> DataFrame:
    """Approximate deciles of order totals: one row per q in 0.1 .. 0.9."""
    q = F.percentile_approx("order_value", DECILES, QUANTILE_ACCURACY)
    return values.agg(q.alias("_q")).select(
        F.posexplode("_q").alias("_i", "value")
    ).select(
        ((F.col("_i") + F.lit(1)).cast("double") / F.lit(10.0)).alias("q"),
        F.col("value").cast("decimal(28,2)").alias("value"),
    )
