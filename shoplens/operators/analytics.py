"""Business reports over delivered orders, payments and the customer dimension.

Reports that break orders down by place first add up each account's rows
(partial + final aggregate, so the shop's own high-volume account collapses to one
row per task before any shuffle), then attach the account's location, then add up
per place. The join therefore sees one row per account, never the raw order rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.config import DELIVERED_STATUS
from shoplens.functions.temporal import (
    MICROS_PER_DAY,
    floor_div,
    micros_between,
    timestamp_iso,
    timestamp_offset,
    valid_date_prefix,
)
from shoplens.operators.orders import MONEY, exact_sum, null_unless

MICROS_PER_HOUR = 3_600_000_000


def month_of(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(col), "month")


def locate(per_account: DataFrame, locations: DataFrame, columns: tuple[str, ...] = ("customer_state",)) -> DataFrame:
    """Attach location columns to rows keyed by customer_id (one row per account on
    both sides). Null or unknown accounts get null locations."""
    return per_account.join(locations.select("customer_id", *columns), "customer_id", "left")


def revenue_by_state(delivered: DataFrame, locations: DataFrame) -> DataFrame:
    """Delivered rows, orders, exact revenue and distinct accounts per cleaned state."""
    per_account = delivered.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("order_id").alias("orders"),
        F.sum("order_value").alias("revenue"),
    )
    return locate(per_account, locations).groupBy("customer_state").agg(
        F.sum("rows").cast("long").alias("delivered_rows"),
        F.sum("orders").cast("long").alias("orders"),
        exact_sum("revenue").alias("revenue"),
        F.count("customer_id").cast("long").alias("accounts"),
    )


def monthly_revenue(delivered: DataFrame) -> DataFrame:
    """Delivered rows, orders, exact revenue and unrounded mean order value per purchase month."""
    return delivered.groupBy(month_of("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("delivered_rows"),
        F.count("order_id").cast("long").alias("orders"),
        exact_sum("order_value").alias("revenue"),
        F.try_divide(F.sum("order_value").cast("double"), F.count("order_value").cast("double")).alias("avg_order_value"),
    )


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Order rows and distinct order ids per purchase month and raw status."""
    return orders.groupBy(month_of("order_purchase_timestamp").alias("month"), "order_status").agg(
        F.count(F.lit(1)).cast("long").alias("order_rows"),
        F.count_distinct("order_id").cast("long").alias("distinct_orders"),
    )


def delivery_days_by_state(delivered: DataFrame, locations: DataFrame) -> DataFrame:
    """Count, mean, extremes and negative count of whole delivery days per state."""
    timed = delivered.where(F.col("days_to_deliver").isNotNull())
    per_account = timed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("days_to_deliver").alias("days_sum"),
        F.min("days_to_deliver").alias("min_days"),
        F.max("days_to_deliver").alias("max_days"),
        F.count_if(F.col("days_to_deliver") < 0).alias("negative_rows"),
    )
    return locate(per_account, locations).groupBy("customer_state").agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("days_sum").cast("double") / F.sum("rows").cast("double")).alias("mean_days"),
        F.min("min_days").cast("long").alias("min_days"),
        F.max("max_days").cast("long").alias("max_days"),
        F.sum("negative_rows").cast("long").alias("negative_rows"),
    )


def late_delivery_rate(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Eligible and late delivered rows and the late share per state. A row is eligible
    when delivered with a known delivery time and a readable promised day; it is late
    when the delivery's calendar date is after the promised day."""
    promised = valid_date_prefix("order_estimated_delivery_date")
    eligible = orders.where(
        (F.col("order_status") == F.lit(DELIVERED_STATUS))
        & F.col("order_delivered_customer_date").isNotNull()
        & promised.isNotNull()
    ).select("customer_id", (F.to_date("order_delivered_customer_date") > promised).alias("is_late"))
    per_account = eligible.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("eligible"), F.count_if("is_late").alias("late")
    )
    return locate(per_account, locations).groupBy("customer_state").agg(
        F.sum("eligible").cast("long").alias("eligible"),
        F.sum("late").cast("long").alias("late"),
    ).withColumn("late_share", F.col("late").cast("double") / F.col("eligible").cast("double"))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Payment rows, distinct paid orders, exact value and value share per payment type.
    The share's total comes from a window over the aggregated rows (one per type)."""
    per_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        exact_sum("payment_value").alias("total_value"),
    )
    grand = F.sum("total_value").over(Window.partitionBy(F.lit(1)))
    return per_type.withColumn(
        "value_share", F.try_divide(F.col("total_value").cast("double"), F.nullif(grand.cast("double"), F.lit(0.0)))
    )


def installment_profile(payments: DataFrame) -> DataFrame:
    """Payment rows, credit-card rows and mean amount per instalment count."""
    return payments.groupBy("payment_installments").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        F.count_if(F.col("payment_type") == F.lit("credit_card")).cast("long").alias("credit_card_payments"),
        F.try_divide(F.sum("payment_value").cast("double"), F.count("payment_value").cast("double")).alias("avg_value"),
    )


def approval_lag_stats(orders: DataFrame) -> DataFrame:
    """Approved and unapproved rows and the purchase-to-approval lag in hours per status."""
    lag = micros_between(F.col("order_purchase_timestamp"), F.col("order_approved_at"))
    return orders.groupBy("order_status").agg(
        F.count("order_approved_at").cast("long").alias("approved_rows"),
        F.count_if(F.col("order_approved_at").isNull()).cast("long").alias("unapproved_rows"),
        (F.sum(lag).cast("double") / F.count(lag).cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("mean_hours"),
        (F.min(lag).cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("min_hours"),
        (F.max(lag).cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("max_hours"),
    )


def payment_sequence_gaps(payments: DataFrame) -> DataFrame:
    """Orders whose distinct payment_sequential values are not exactly 1..m."""
    per_order = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("payment_rows"),
        F.count_distinct("payment_sequential").cast("long").alias("distinct_sequentials"),
        F.max("payment_sequential").cast("long").alias("max_sequential"),
        F.min("payment_sequential").alias("_min"),
    )
    proper = (F.col("_min") == 1) & (F.col("max_sequential") == F.col("distinct_sequentials"))
    return per_order.where(~proper).drop("_min")


def order_value_histogram(values: DataFrame, width: int = 50) -> DataFrame:
    """Orders and exact value per bucket of ``width``; the bucket starts at the value
    rounded down to a multiple of ``width``."""
    bucket = (F.floor(F.col("order_value") / F.lit(width)) * F.lit(width)).cast(MONEY)
    return values.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        exact_sum("order_value").alias("value_sum"),
    )


def weekday_hour_orders(orders: DataFrame) -> DataFrame:
    """Order rows and delivered rows per weekday (1 Monday .. 7 Sunday) and hour."""
    ts = F.col("order_purchase_timestamp")
    return orders.groupBy(
        (F.weekday(ts) + F.lit(1)).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("order_rows"),
        F.count_if(F.col("order_status") == F.lit(DELIVERED_STATUS)).cast("long").alias("delivered_rows"),
    )


def revenue_rollup_state_city(delivered: DataFrame, locations: DataFrame) -> DataFrame:
    """Orders and exact revenue at city, state and total level (a rollup)."""
    per_account = delivered.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"), F.sum("order_value").alias("revenue")
    )
    located = locate(per_account, locations, ("customer_state", "customer_city"))
    rolled = located.rollup("customer_state", "customer_city").agg(
        F.sum("orders").cast("long").alias("orders"),
        exact_sum("revenue").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").otherwise("total")
    return rolled.select(level.alias("level"), "customer_state", "customer_city", "orders", "revenue")


PIVOT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")


def payment_type_monthly_pivot(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid value per month of the order's earliest purchase, one column per payment
    type plus other and total. Payments of unknown or null orders are left out."""
    order_month = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        month_of(F.min("order_purchase_timestamp")).alias("month")
    )
    dated = payments.join(order_month, "order_id")
    value = F.col("payment_value")
    typed = [
        exact_sum(F.when(F.col("payment_type") == F.lit(t), value)).alias(t) for t in PIVOT_TYPES
    ]
    known = F.col("payment_type").isin(*PIVOT_TYPES)
    other = exact_sum(F.when(~known | F.col("payment_type").isNull(), value)).alias("other")
    return dated.groupBy("month").agg(*typed, other, exact_sum(value).alias("total"))


def top_per_group(dimension: DataFrame, group: str = "customer_state", k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue persons per group, ties broken by key. Spark limits each
    group to ``k`` rows inside every task before the shuffle."""
    w = Window.partitionBy(group).orderBy(F.desc("total_revenue"), F.asc("customer_key"))
    return (
        dimension.select(group, "customer_key", "total_revenue", "total_orders")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int"), "customer_key", "total_revenue", "total_orders")
    )


def segment_by_state(dimension: DataFrame) -> DataFrame:
    """Persons per state and value segment."""
    return dimension.groupBy("customer_state", "customer_segment").agg(F.count(F.lit(1)).cast("long").alias("persons"))


def order_milestones(orders: DataFrame, carrier_days: int = 2, delivery_days: int = 15) -> DataFrame:
    """Expected hand-over and delivery times from the approval time, as timestamps and ISO text."""
    carrier = timestamp_offset("order_approved_at", days=carrier_days)
    delivery = timestamp_offset("order_approved_at", days=delivery_days)
    return orders.select(
        "order_id",
        "order_approved_at",
        carrier.alias("expected_carrier_at"),
        delivery.alias("expected_delivery_at"),
        timestamp_iso(carrier).alias("expected_carrier_text"),
        timestamp_iso(delivery).alias("expected_delivery_text"),
    )


def mask_undelivered_times(orders: DataFrame) -> DataFrame:
    """The delivery time only where the status is exactly delivered; null elsewhere."""
    return orders.select(
        "order_id",
        "order_status",
        null_unless(F.col("order_status") == F.lit(DELIVERED_STATUS), F.col("order_delivered_customer_date")).alias("delivered_at"),
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY)


def daily_revenue(delivered: DataFrame) -> DataFrame:
    """Delivered rows, orders and exact revenue per calendar date of purchase."""
    return delivered.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).cast("long").alias("delivered_rows"),
        F.count("order_id").cast("long").alias("orders"),
        exact_sum("order_value").alias("revenue"),
    )


def delivery_promise_gap_by_state(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Delivered rows per state and whole days between the promised day and the
    delivery's calendar date (negative: early, 0: on the day, positive: late). Rows
    are counted per (account, gap) before the location join, so a hot account costs
    one row per gap and task."""
    promised = valid_date_prefix("order_estimated_delivery_date")
    eligible = orders.where(
        (F.col("order_status") == F.lit(DELIVERED_STATUS))
        & F.col("order_delivered_customer_date").isNotNull()
        & promised.isNotNull()
    ).select("customer_id", F.datediff(F.to_date("order_delivered_customer_date"), promised).alias("gap_days"))
    per_account = eligible.groupBy("customer_id", "gap_days").agg(F.count(F.lit(1)).alias("rows"))
    return locate(per_account, locations).groupBy("customer_state", "gap_days").agg(
        F.sum("rows").cast("long").alias("delivered_rows")
    ).select("customer_state", F.col("gap_days").cast("long"), "delivered_rows")


def payment_type_by_segment(orders: DataFrame, payments: DataFrame, kept_accounts: DataFrame, stats: DataFrame) -> DataFrame:
    """Payment rows, exact paid value and share of the segment's paid value per value
    segment and payment type. Counted over the delivered order rows of each person's
    kept account (repeated rows count again), so per segment the paid values add up
    to the dimension's revenue. Payments are combined per (order, type), order rows per
    (order, account), and both per (account, type) before the account's segment is
    attached, so an account with very many orders has one row per type there."""
    delivered = (
        orders.where((F.col("order_status") == F.lit(DELIVERED_STATUS)) & F.col("order_id").isNotNull())
        .groupBy("order_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    by_type = payments.where(F.col("order_id").isNotNull()).groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("payment_value").alias("paid"),
        F.count("payment_value").alias("valued"),
    )
    per_account = delivered.join(by_type, "order_id").groupBy("customer_id", "payment_type").agg(
        F.sum(F.col("payment_rows") * F.col("copies")).alias("payment_rows"),
        exact_sum(F.col("paid") * F.col("copies")).alias("paid_value"),
    )
    segments = stats.join(kept_accounts.select("customer_id"), "customer_id", "left_semi")
    grouped = per_account.join(segments.select("customer_id", "customer_segment"), "customer_id").groupBy(
        "customer_segment", "payment_type"
    ).agg(F.sum("payment_rows").cast("long").alias("payment_rows"), exact_sum("paid_value").alias("paid_value"))
    segment_total = F.sum("paid_value").over(Window.partitionBy("customer_segment"))
    return grouped.withColumn(
        "value_share", F.try_divide(F.col("paid_value").cast("double"), segment_total.cast("double"))
    )
