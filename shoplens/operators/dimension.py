"""The customer dimension: one row per person.

Plan shape (each ``*`` is one shuffle):

    payments  - order_values* --------------+
    orders    - delivered ----------------- join* - account parts* -+
    customers - first record per person* ---------------------------- join* - finish

The dimension only keeps each person's first account; orders of the person's other
accounts do not count (``lost_orders_by_identity`` reports them).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.config import NO_ORDER_SEGMENT, PIPELINE_VERSION
from shoplens.functions.hashing import mask_id
from shoplens.functions.numeric import round_half_even_ratio
from shoplens.functions.text import clean_city, clean_state
from shoplens.operators.cleaning import dedup_customers
from shoplens.operators.orders import account_metric_parts, cents, delivered_orders, segment
from shoplens.schemas import DIMENSION_COLUMNS


def utc_now_text() -> str:
    """The current UTC wall-clock time, to microseconds, read once on the driver."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def run_time_literal(run_time: str | _dt.datetime | None) -> Column:
    """One zone-less timestamp literal for the whole run (not ``current_timestamp()``,
    which is re-read by every action)."""
    if run_time is None:
        run_time = utc_now_text()
    if isinstance(run_time, _dt.datetime):
        run_time = run_time.isoformat(sep=" ")
    return F.lit(str(run_time)).cast("timestamp_ntz")


def audit_columns(df: DataFrame, run_time: str | _dt.datetime | None, version: str = PIPELINE_VERSION) -> DataFrame:
    """Stamp every row with the run's load time and the pipeline version."""
    return df.withColumns({"etl_loaded_at": run_time_literal(run_time), "etl_pipeline_ver": F.lit(version)})


def finish_dimension(persons: DataFrame, parts: DataFrame, run_time) -> DataFrame:
    """Join first records to metric parts by account and shape the 13 output columns.

    Rounding is done on exact values: revenue is already exact in cents; the average
    order value and delivery days are rounded half to even from their integer
    numerators and denominators. The segment uses the unrounded values.
    """
    joined = persons.join(parts, "customer_id", "left")
    out = joined.select(*dimension_values(F.col("total_orders").isNotNull()))
    return audit_columns(out, run_time).select(*DIMENSION_COLUMNS)


def dimension_values(matched: Column) -> list[Column]:
    """The 11 published columns (all but the audit stamp) from a person's first record
    joined to metric parts; ``matched`` tells whether the person has metric parts.
    Rows without parts get zero metrics and the NO_ORDER segment."""
    return [
        mask_id("customer_unique_id").alias("customer_key"),
        clean_city("customer_city").alias("customer_city"),
        clean_state("customer_state").alias("customer_state"),
        F.col("customer_zip_code_prefix").alias("zip_code"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(
            round_half_even_ratio(cents(F.col("revenue")), F.col("valued_orders"), 2, numerator_scale=2),
            F.lit(0.0),
        ).alias("avg_order_value"),
        F.coalesce(round_half_even_ratio(F.col("days_sum"), F.col("days_count"), 1), F.lit(0.0)).alias("avg_days_deliver"),
        F.col("first_order_date"),
        F.col("last_order_date"),
        F.when(matched, segment(F.col("total_orders"), F.col("revenue"))).otherwise(F.lit(NO_ORDER_SEGMENT)).alias("customer_segment"),
    ]


def customer_dimension(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    run_time: str | _dt.datetime | None = None,
    cutoff: str | None = None,
) -> DataFrame:
    """Build the dimension from the raw inputs without changing them.

    ``customers`` must carry the stored-order column. ``run_time`` is the load stamp
    (read from the UTC clock when omitted). With ``cutoff``, only orders purchased
    before it take part, as the dimension would have looked then.
    """
    if cutoff is not None:
        orders = orders.where(F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    parts = account_metric_parts(delivered_orders(orders, payments))
    return finish_dimension(dedup_customers(customers), parts, run_time)


def dimension_for_accounts(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    accounts: DataFrame,
    run_time: str | _dt.datetime | None = None,
) -> DataFrame:
    """Dimension rows of the persons whose kept (first) account is among
    ``accounts`` (a ``customer_id`` column), computed from all of that account's
    orders, as a full build would give them. Only those accounts' orders are read
    past the semi join, so the cost follows the number of touched accounts."""
    touched = accounts.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    persons = dedup_customers(customers).join(touched, "customer_id", "left_semi")
    own_orders = orders.join(touched, "customer_id", "left_semi")
    parts = account_metric_parts(delivered_orders(own_orders, payments))
    return finish_dimension(persons, parts, run_time)


def dimension_for_batch(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    batch_orders: DataFrame,
    run_time: str | _dt.datetime | None = None,
) -> DataFrame:
    """Dimension rows of the persons whose kept account has an order in
    ``batch_orders``, recomputed from all of their orders."""
    return dimension_for_accounts(customers, orders, payments, batch_orders, run_time)
