import pytest

from shoplens.plans import core, reference_sql
from tests.oracle import assert_matches_sql

FIXED_TIME = "2024-01-01 00:00:00"

PLAIN = [
    "order_values", "clean_customer_locations", "dedup_customers", "duplicates_removed",
    "customer_key_map", "delivered_orders", "customer_stats", "account_locations", "extract_sources",
]


def test_dimension_matches_sql(spark, medium_dir):
    df = core.customer_dimension(spark, medium_dir, run_time=FIXED_TIME)
    assert_matches_sql(df, reference_sql("customer_dimension"), medium_dir)
