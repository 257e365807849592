"""The order facts that go with the customer dimension, and the members that the dimension still lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.hashing import mask_id
from shoplens.functions.temporal import valid_date_prefix
from shoplens.operators.cleaning import keep_first
from shoplens.operators.orders import exact_sum
from shoplens.sources.tables import ORDER_COLUMN


def latest_orders(orders: DataFrame, order_col: str = ORDER_COLUMN) -> DataFrame:
    """The last stored record of each order, so that a re-export replaces what came before. Rows without an order_id are left out.

    Each task sends at most one record per order to the shuffle.
    """
    latest = Window.partitionBy("order_id").orderBy(F.desc(order_col))
    known = orders.where(F.col("order_id").isNotNull()).withColumn("_nth", F.row_number().over(latest))
    return known.where(F.col("_nth") == 1).drop("_nth", order_col)


def carrier_time() -> Column:
    """When an order was handed to the carrier, from its text; null unless that is a valid date with a valid time."""
    text = F.col("order_delivered_carrier_date")
    return F.when((F.length(text) > len("YYYY-MM-DD")) & valid_date_prefix(text).isNotNull(), text.try_cast("timestamp_ntz"))


def order_facts(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with its person's key, its times and what was paid for it.

    ``customers`` and ``orders`` carry the stored-order column. The person is that of the account's first record; an
    account without a record gets a key of its own, made from its id in the same way. Times given as text that
    do not read as valid ones become null.
    """
    persons = keep_first(customers, "customer_id").select("customer_id", "customer_unique_id")
    paid = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        exact_sum("payment_value").alias("order_value"), F.count(F.lit(1)).alias("payments")
    )
    purchased = F.col("order_purchase_timestamp")
    return latest_orders(orders).join(persons, "customer_id", "left").join(paid, "order_id", "left").select(
        "order_id",
        mask_id(F.coalesce("customer_unique_id", "customer_id")).alias("customer_key"),
        "order_status",
        purchased.alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        carrier_time().alias("carrier_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        valid_date_prefix("order_estimated_delivery_date").alias("promised_day"),
        "order_value",
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.trunc(purchased, "month").alias("purchase_month"),
    )


def facts_without_member(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """The facts whose customer_key is not in the dimension; those without a key included."""
    return facts.join(dimension.select("customer_key"), "customer_key", "left_anti").select(*facts.columns)


def missing_members(customers: DataFrame, orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """The keys of accounts that have orders but no customer record and no row in the dimension yet."""
    accounts = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    unknown = accounts.join(customers.select("customer_id"), "customer_id", "left_anti")
    keys = unknown.select(mask_id("customer_id").alias("customer_key")).distinct()
    return keys.join(dimension.select("customer_key"), "customer_key", "left_anti")
