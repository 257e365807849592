"""Money that comes in by instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.analytics import month_of
from shoplens.operators.orders import MONEY, exact_sum


def instalment_receipts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Receipts per month: how many, their sum, and what is still to come from the orders up to that month.

    A payment arrives in equal monthly parts from its order's month on. Parts are rounded toward zero to whole
    cents, and the last one makes up the rest, so that they add up exactly. Payments without a value and
    those of unknown orders are left out.

    Payments of the same month and number of instalments are added up before they are spread, so the
    spread rows stay few however many payments there are.
    """
    months = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(month_of(F.min("order_purchase_timestamp")).alias("first"))
    known = payments.where(F.col("payment_value").isNotNull()).join(months, "order_id")
    parts = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1))
    cents = (F.col("payment_value") * 100).cast("decimal(20,0)")
    # Integer division rounds toward zero, for refunds too.
    spread = known.select("first", parts.alias("n"), cents.alias("cents")).withColumn("part", F.expr("cents div n"))
    groups = spread.groupBy("first", "n").agg(F.count(F.lit(1)).alias("receipts"), F.sum("cents").alias("cents"), F.sum("part").alias("part"))

    nth = groups.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("nth"))
    rest = F.col("cents") - F.col("part").cast("decimal(30,0)") * (F.col("n") - 1)
    received = F.when(F.col("nth") < F.col("n"), F.col("part").cast("decimal(30,0)")).otherwise(rest)
    dated = nth.select(
        F.add_months("first", (F.col("nth") - 1).cast("int")).alias("month"),
        "receipts",
        (received / 100).cast(MONEY).alias("amount"),
        F.when(F.col("nth") == 1, (F.col("cents") / 100).cast(MONEY)).alias("ordered"),
    )
    monthly = dated.groupBy("month").agg(F.sum("receipts").alias("receipts"), exact_sum("amount").alias("amount"), exact_sum("ordered").alias("ordered"))
    # One row per month. All that came in so far belongs to orders made so far.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outstanding = F.sum(F.col("ordered") - F.col("amount")).over(so_far)
    return monthly.select("month", F.col("receipts").cast("long").alias("receipts"), "amount", outstanding.cast(MONEY).alias("outstanding"))
