"""The dimension's history: every version of each person's row over time.

A person's row changes whenever the kept account gets delivered order rows with a new
purchase time. Each version holds the metrics over all of the account's delivered
rows up to and including its ``valid_from`` time, and stays valid until the next
version's time (``valid_to``, exclusive; null for the current version). Every person
starts with a NO_ORDER version that is valid from the beginning (``valid_from`` null)
until the first purchase. Delivered rows without a purchase time cannot be placed in
time; they count from the beginning, in a first version with a null ``valid_from``.
So the current versions are exactly the published dimension, and the version valid
at any time is the row a refresh at that time would have published.

Running totals are split into time buckets, as for the other per-account sequences:
a window over one (account, bucket) pair sums the parts inside the bucket, and a
window over one row per bucket adds the earlier buckets. An account with a large
share of all orders is thereby spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import dedup_customers
from shoplens.operators.dimension import dimension_values
from shoplens.operators.orders import MONEY, delivered_orders, exact_sum, filter_delivered
from shoplens.operators.persons import SECONDS_PER_DAY, time_bucket

# The bucket of rows without a purchase time; it sorts before every real bucket.
UNTIMED_BUCKET = -(2 ** 62)

_ADDITIVE = ["total_orders", "revenue", "valued_orders", "days_sum", "days_count"]


def _time_parts(delivered: DataFrame, bucket_seconds: int) -> DataFrame:
    """Additive metric parts per (account, purchase time), with the time's bucket."""
    parts = delivered.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.col("order_purchase_timestamp").alias("valid_from")
    ).agg(
        F.count("order_id").alias("total_orders"),
        exact_sum("order_value").alias("revenue"),
        F.count("order_value").alias("valued_orders"),
        F.coalesce(F.sum("days_to_deliver"), F.lit(0)).cast("long").alias("days_sum"),
        F.count("days_to_deliver").alias("days_count"),
    )
    bucket = F.coalesce(time_bucket(F.col("valid_from"), bucket_seconds), F.lit(UNTIMED_BUCKET))
    return parts.withColumn("_bucket", bucket.cast("long"))


def account_versions(delivered: DataFrame, bucket_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Cumulative metric parts of each account at each of its purchase times, plus an
    opening version with null parts before the first timed purchase (unless untimed
    rows open the history). Columns: customer_id, valid_from, valid_to, the additive
    parts, first_order_date and last_order_date."""
    parts = _time_parts(delivered, bucket_seconds)
    w_in = Window.partitionBy("customer_id", "_bucket").orderBy("valid_from")
    upto = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_bucket = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    within = parts.select(
        "customer_id", "_bucket", "valid_from",
        *[F.sum(c).over(upto).alias(c) for c in _ADDITIVE],
        F.lead("valid_from").over(w_in).alias("_next_in_bucket"),
        F.min("valid_from").over(in_bucket).alias("_bucket_first"),
    )
    # Times are distinct within an account, so only a bucket's last row has no next
    # time; its running sums are the bucket's totals, with no second aggregation.
    buckets = within.where(F.col("_next_in_bucket").isNull()).select(
        "customer_id", "_bucket", "_bucket_first", *_ADDITIVE
    )
    w_b = Window.partitionBy("customer_id").orderBy("_bucket")
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    whole = w_b.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = buckets.select(
        "customer_id", "_bucket", "_bucket_first",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in _ADDITIVE],
        F.lead("_bucket_first").over(w_b).alias("_next_bucket_first"),
        F.min("_bucket_first").over(whole).alias("_first_at"),
        F.min("_bucket").over(whole).alias("_first_bucket"),
    )
    joined = within.drop("_bucket_first").join(offsets, ["customer_id", "_bucket"])
    versions = joined.select(
        "customer_id",
        "valid_from",
        F.coalesce(F.col("_next_in_bucket"), F.col("_next_bucket_first")).alias("valid_to"),
        (F.col("_before_total_orders") + F.col("total_orders")).cast("long").alias("total_orders"),
        (F.col("_before_revenue") + F.col("revenue")).cast(MONEY).alias("revenue"),
        (F.col("_before_valued_orders") + F.col("valued_orders")).cast("long").alias("valued_orders"),
        (F.col("_before_days_sum") + F.col("days_sum")).cast("long").alias("days_sum"),
        (F.col("_before_days_count") + F.col("days_count")).cast("long").alias("days_count"),
        F.when(F.col("valid_from").isNotNull(), F.col("_first_at")).alias("first_order_date"),
        F.col("valid_from").alias("last_order_date"),
    )
    opening = offsets.where(
        (F.col("_bucket") == F.col("_first_bucket")) & (F.col("_bucket") != F.lit(UNTIMED_BUCKET))
    ).select(
        "customer_id",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.col("_bucket_first").alias("valid_to"),
        *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in _ADDITIVE],
        F.lit(None).cast("timestamp_ntz").alias("first_order_date"),
        F.lit(None).cast("timestamp_ntz").alias("last_order_date"),
    )
    return versions.unionByName(opening)


def dimension_history(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, bucket_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Every version of each person's dimension row with its validity interval.
    ``customers`` must carry the stored-order column (the first record per person is
    kept, as in the dimension). A person whose account has no delivered rows has one
    NO_ORDER version valid throughout."""
    versions = account_versions(delivered_orders(orders, payments), bucket_seconds)
    kept = dedup_customers(customers)
    # An inner join lets Spark split the versions of an account with very many orders,
    # which an outer join does not. Accounts without versions are added apart.
    with_orders = filter_delivered(orders).select("customer_id").distinct()
    without = kept.join(with_orders, "customer_id", "left_anti")
    joined = kept.join(versions, "customer_id").unionByName(without, allowMissingColumns=True)
    return joined.select(
        *dimension_values(F.col("total_orders").isNotNull()),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
