"""Declared schemas of the three raw inputs and of the customer dimension."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = StructType([
    StructField("customer_id", StringType()),
    StructField("customer_unique_id", StringType()),
    StructField("customer_zip_code_prefix", StringType()),
    StructField("customer_city", StringType()),
    StructField("customer_state", StringType()),
])

ORDERS = StructType([
    StructField("order_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("order_status", StringType()),
    StructField("order_purchase_timestamp", TimestampNTZType()),
    StructField("order_approved_at", TimestampNTZType()),
    StructField("order_delivered_carrier_date", StringType()),
    StructField("order_delivered_customer_date", TimestampNTZType()),
    StructField("order_estimated_delivery_date", StringType()),
])

PAYMENTS = StructType([
    StructField("order_id", StringType()),
    StructField("payment_sequential", LongType()),
    StructField("payment_type", StringType()),
    StructField("payment_installments", LongType()),
    StructField("payment_value", DecimalType(18, 2)),
])

# Logical input name -> (stored table name, schema).
INPUTS = {
    "customers": ("shop_customers", CUSTOMERS),
    "orders": ("shop_orders", ORDERS),
    "payments": ("shop_payments", PAYMENTS),
}

DIMENSION = StructType([
    StructField("customer_key", StringType()),
    StructField("customer_city", StringType()),
    StructField("customer_state", StringType()),
    StructField("zip_code", StringType()),
    StructField("total_orders", LongType()),
    StructField("total_revenue", DoubleType()),
    StructField("avg_order_value", DoubleType()),
    StructField("avg_days_deliver", DoubleType()),
    StructField("first_order_date", TimestampNTZType()),
    StructField("last_order_date", TimestampNTZType()),
    StructField("customer_segment", StringType()),
    StructField("etl_loaded_at", TimestampNTZType()),
    StructField("etl_pipeline_ver", StringType()),
])

DIMENSION_COLUMNS = [f.name for f in DIMENSION.fields]

# Target table definition: lengths, a non-null key and zero defaults for the counters.
DIMENSION_DDL = """
    customer_key      VARCHAR(16) NOT NULL,
    customer_city     VARCHAR(100),
    customer_state    VARCHAR(2),
    zip_code          VARCHAR(10),
    total_orders      BIGINT DEFAULT 0,
    total_revenue     DOUBLE DEFAULT 0,
    avg_order_value   DOUBLE DEFAULT 0,
    avg_days_deliver  DOUBLE,
    first_order_date  TIMESTAMP_NTZ,
    last_order_date   TIMESTAMP_NTZ,
    customer_segment  VARCHAR(20),
    etl_loaded_at     TIMESTAMP_NTZ,
    etl_pipeline_ver  VARCHAR(20)
"""
