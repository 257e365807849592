import pytest
from pyspark.sql import functions as F

from shoplens.plans import core, reports

REPORTS = [
    "revenue_by_state", "monthly_revenue", "order_status_by_month", "delivery_days_by_state",
    "late_delivery_rate", "payment_type_mix", "installment_profile", "cohort_retention",
    "repeat_purchase_rate", "rfm_scores", "top_customers_per_state", "segment_by_state",
    "lost_orders_by_identity", "revenue_reconciliation", "orphan_payments", "orders_without_customer",
    "duplicate_rows_report", "null_profile", "inter_purchase_gaps", "running_customer_revenue",
    "approval_lag_stats", "payment_sequence_gaps", "order_value_histogram", "customer_key_collisions",
    "city_state_conflicts", "weekday_hour_orders", "revenue_rollup_state_city",
    "payment_type_monthly_pivot", "order_milestones", "mask_undelivered_times", "surrogate_ids",
    "dimension_violations", "dimension_pii_check", "input_quality_report", "delivery_promise_gap_by_state",
    "payment_type_by_segment",
]


def test_paid_value_per_segment_adds_up_to_dimension_revenue(spark, medium_dir):
    paid = {r.customer_segment: r.v for r in reports.payment_type_by_segment(spark, medium_dir)
            .groupBy("customer_segment").agg(F.sum("paid_value").alias("v")).collect()}
    kept = {r.customer_segment: r.v for r in core.customer_dimension(spark, medium_dir)
            .groupBy("customer_segment").agg(F.sum(F.col("total_revenue").cast("decimal(28,2)")).alias("v")).collect()}
    for segment_name, value in paid.items():
        assert value == kept[segment_name], (segment_name, value, kept[segment_name])
