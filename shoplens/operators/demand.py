"""Weekly demand per customer state, and its forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weeks that tell the trend and each state's share. Half a year smooths single weeks and still follows growth.
LEARNED_WEEKS = 26


def weekly_orders(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct orders per week (its Monday) and customer state; a state is null where the account has no record.

    ``locations`` has one row per account.
    """
    week = F.to_date(F.date_trunc("week", "order_purchase_timestamp"))
    placed = orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id", week.alias("week")).distinct()
    placed = placed.join(locations.select("customer_id", "customer_state"), "customer_id", "left")
    return placed.groupBy("week", "customer_state").agg(F.count_distinct("order_id").alias("orders"))


def forecast_demand(history: DataFrame, first_week: dt.date, weeks: int = 8) -> DataFrame:
    """Expected orders per state for ``weeks`` weeks from ``first_week`` (a Monday) on, from the weeks before it alone.

    All orders follow a straight line through the last weeks, weeks without orders included. Each state with an order so
    far gets its share of those weeks' orders. ``history`` is what ``weekly_orders`` gives.
    """
    known = history.where(F.col("week") < F.lit(first_week))
    recent = F.col("week") >= F.lit(first_week - dt.timedelta(weeks=LEARNED_WEEKS))
    start = known.where(recent).agg(F.min("week")).first()[0] or first_week - dt.timedelta(weeks=1)
    calendar = history.sparkSession.createDataFrame(
        [(start + dt.timedelta(weeks=k), float(k)) for k in range((first_week - start).days // 7)], "week date, nth double"
    )
    totals = calendar.join(known.groupBy("week").agg(F.sum("orders").alias("orders")), "week", "left")
    orders = F.coalesce("orders", F.lit(0)).cast("double")
    slope, begin, total = totals.agg(F.regr_slope(orders, "nth"), F.regr_intercept(orders, "nth"), F.sum(orders)).first()
    if slope is None:  # a single week
        slope, begin = 0.0, total or 0.0
    ahead = (first_week - start).days // 7
    expected = [(first_week + dt.timedelta(weeks=k), max(0.0, begin + slope * (ahead + k))) for k in range(weeks)]
    states = known.groupBy("customer_state").agg(F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)).alias("own"))
    coming = F.explode(F.array(*[F.struct(F.lit(week).alias("week"), F.lit(n).alias("all")) for week, n in expected])).alias("coming")
    return states.select("customer_state", "own", coming).select(
        "coming.week", "customer_state", (F.col("coming.all") * F.col("own") / F.lit(total or 1.0)).alias("predicted_orders")
    )
