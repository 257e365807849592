"""Order-side operators: payment totals, delivered orders and per-account metrics.

Both joins of the pipeline attach a grouped (hence unique-key) right side to a
left side, so neither fans out; the aggregations run as partial + final hash
aggregates, which absorbs heavily skewed keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.config import (
    DELIVERED_STATUS,
    LOYAL_MIN_ORDERS,
    LOYAL_MIN_REVENUE,
    VIP_MIN_ORDERS,
    VIP_MIN_REVENUE,
)
from shoplens.functions.temporal import days_to_deliver

MONEY = "decimal(28,2)"


def exact_sum(c: Column | str) -> Column:
    """Exact decimal sum that treats nulls as nothing and an empty or all-null group as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def cents(money: Column) -> Column:
    """A two-place decimal as a whole number of cents (exact)."""
    return (money * F.lit(100)).cast("long")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of two integers as the nearest double; null for 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def order_values(payments: DataFrame) -> DataFrame:
    """Total paid per order_id: the exact sum of its payment rows. Repeated rows count
    again; null order ids are left out; an order whose values are all null gets 0."""
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(exact_sum("payment_value").alias("order_value"))
    )


def filter_delivered(orders: DataFrame, status: str = DELIVERED_STATUS) -> DataFrame:
    """Rows whose status is exactly ``status`` (case and white space matter)."""
    return orders.where(F.col("order_status") == F.lit(status))


def null_unless(condition: Column, value: Column) -> Column:
    """``value`` where ``condition`` holds, null elsewhere (also where it is null)."""
    return F.when(condition, value)


def delivered_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered order rows with their paid total and whole days to delivery.
    Repeated rows stay; an unpaid order or a null order_id gets a null value."""
    delivered = filter_delivered(orders).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"
    )
    return delivered.join(order_values(payments), "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        F.col("order_value").cast(MONEY).alias("order_value"),
        days_to_deliver("order_purchase_timestamp", "order_delivered_customer_date").alias("days_to_deliver"),
    )


def segment(
    total_orders: Column,
    total_revenue: Column,
    vip_orders: int = VIP_MIN_ORDERS,
    vip_revenue: int = VIP_MIN_REVENUE,
    loyal_orders: int = LOYAL_MIN_ORDERS,
    loyal_revenue: int = LOYAL_MIN_REVENUE,
) -> Column:
    """VIP, LOYAL or NEW; the first matching rule wins. Compares the exact values."""
    return (
        F.when((total_orders >= vip_orders) & (total_revenue >= vip_revenue), F.lit("VIP"))
        .when((total_orders >= loyal_orders) | (total_revenue >= loyal_revenue), F.lit("LOYAL"))
        .otherwise(F.lit("NEW"))
    )


def account_metric_parts(delivered: DataFrame) -> DataFrame:
    """Additive per-account parts from which every metric follows exactly: row and
    valued-row counts, exact revenue, the sum and count of delivery days, first and
    last purchase. Parts of disjoint row sets add up, which incremental loads use."""
    return (
        delivered.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            exact_sum("order_value").alias("revenue"),
            F.count("order_value").alias("valued_orders"),
            F.coalesce(F.sum("days_to_deliver"), F.lit(0)).cast("long").alias("days_sum"),
            F.count("days_to_deliver").alias("days_count"),
            F.min("order_purchase_timestamp").alias("first_order_date"),
            F.max("order_purchase_timestamp").alias("last_order_date"),
        )
    )


def stats_from_parts(parts: DataFrame) -> DataFrame:
    """customer_stats columns from metric parts: unrounded averages and the segment."""
    return parts.select(
        "customer_id",
        "total_orders",
        F.col("revenue").cast(MONEY).alias("total_revenue"),
        exact_ratio(cents(F.col("revenue")), F.col("valued_orders") * F.lit(100)).alias("avg_order_value"),
        exact_ratio(F.col("days_sum"), F.col("days_count")).alias("avg_days_deliver"),
        "first_order_date",
        "last_order_date",
        segment(F.col("total_orders"), F.col("revenue")).alias("customer_segment"),
    )


def customer_stats(delivered: DataFrame) -> DataFrame:
    """Per ordering account (non-null customer_id) over delivered rows: counts, exact
    revenue, unrounded averages, first and last purchase, and the value segment."""
    return stats_from_parts(account_metric_parts(delivered))
