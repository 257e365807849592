"""The pipeline's own queries: the steps of the customer dimension and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.hashing import mask_id
from shoplens.operators import cleaning, dimension, history, orders, reports
from shoplens.sources.tables import read_input, read_inputs

DEFAULT_CUTOFF = "2018-01-01 00:00:00"

# The transform is a pure function of its inputs and a run time. Without an explicit
# run time it stamps this fixed value, so two builds of the same inputs are equal; the
# refresh job passes the UTC clock, read once per run.
DEFAULT_RUN_TIME = "2024-01-01 00:00:00"


def order_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total paid per order."""
    return orders.order_values(read_input(spark, source_dir, "payments"))


def clean_customer_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer record with city and state cleaned as the dimension shows them."""
    return cleaning.clean_locations(read_input(spark, source_dir, "customers"))


def dedup_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first stored record of each person."""
    return cleaning.dedup_customers(read_input(spark, source_dir, "customers", with_order=True))


def duplicates_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customer records deduplication removes."""
    return reports.duplicates_removed(read_input(spark, source_dir, "customers"))


def customer_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published 16-digit key of each person."""
    persons = read_input(spark, source_dir, "customers").select("customer_unique_id").distinct()
    return persons.select("customer_unique_id", mask_id("customer_unique_id").alias("customer_key"))


def delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered order rows with paid total and whole days to delivery."""
    return orders.delivered_orders(read_input(spark, source_dir, "orders"), read_input(spark, source_dir, "payments"))


def customer_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered-order metrics and value segment per ordering account."""
    return orders.customer_stats(delivered_orders(spark, source_dir))


def account_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned location per account, from its first stored record."""
    return cleaning.account_locations(read_input(spark, source_dir, "customers", with_order=True))


def customer_dimension(spark: SparkSession, source_dir: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """The 13-column customer dimension, stamped with ``run_time``."""
    raw = read_inputs(spark, source_dir)
    return dimension.customer_dimension(raw["customers"], raw["orders"], raw["payments"], run_time=run_time)


def dimension_as_of(
    spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF, run_time=DEFAULT_RUN_TIME
) -> DataFrame:
    """The dimension built only from orders purchased before ``cutoff``."""
    raw = read_inputs(spark, source_dir)
    return dimension.customer_dimension(raw["customers"], raw["orders"], raw["payments"], run_time=run_time, cutoff=cutoff)


def dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each person's dimension row with valid-from and valid-to
    times, for point-in-time joins against any moment of the order history."""
    raw = read_inputs(spark, source_dir)
    return history.dimension_history(raw["customers"], raw["orders"], raw["payments"])


def segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons per value segment of the dimension."""
    return reports.segment_counts(customer_dimension(spark, source_dir))


def segments_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment sizes, largest first."""
    return reports.segments_by_size(segment_counts(spark, source_dir))


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the three inputs and of the dimension."""
    raw = read_inputs(spark, source_dir, customers_order=False)
    dim = customer_dimension(spark, source_dir)
    return reports.table_shapes({
        "shop_customers": raw["customers"],
        "shop_orders": raw["orders"],
        "shop_payments": raw["payments"],
        "customer_dimension": dim,
    })


def extract_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per logical input: rows, columns, distinct and null values of its first column."""
    frames = []
    for name in ("customers", "orders", "payments"):
        df = raw[name]
        key = df.columns[0]
        columns = len([c for c in df.columns if c != "src_ord"])
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.col(key)).alias("distinct_keys"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
            ).select(
                F.lit(name).alias("source"),
                F.col("rows").cast("long"),
                F.lit(columns).cast("long").alias("columns"),
                F.col("distinct_keys").cast("long"),
                F.col("null_keys").cast("long"),
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the three inputs under their logical names and report what was read."""
    return extract_report(read_inputs(spark, source_dir, customers_order=False))


def segment_migration(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How persons moved between value segments from the dimension as of ``cutoff``
    to the current one: persons per (segment then, segment now)."""
    return reports.segment_migration(dimension_as_of(spark, source_dir, cutoff), customer_dimension(spark, source_dir))
