"""Reports, quality checks and derived tables over a source folder.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame, except
``input_quality_report``, which first writes the quarantine table it reports on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import analytics, anonymity, approx, cleaning, persons, places, quality, receipts, sampling, transit
from shoplens.operators.cleaning import CUSTOMER_COLUMNS
from shoplens.operators.cleaning import dedup_customers as keep_first_person
from shoplens.plans import core
from shoplens.sinks.catalog import replace_table
from shoplens.sources.tables import read_input, read_inputs

QUARANTINE_TABLE = "input_quarantine"


def _delivered(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.delivered_orders(spark, source_dir)


def _locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return core.account_locations(spark, source_dir)


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows, orders, revenue and accounts per customer state."""
    return analytics.revenue_by_state(_delivered(spark, source_dir), _locations(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows, orders, revenue and mean order value per purchase month."""
    return analytics.monthly_revenue(_delivered(spark, source_dir))


def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows per purchase month and raw status."""
    return analytics.order_status_by_month(read_input(spark, source_dir, "orders"))


def delivery_days_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole delivery days per state: count, mean, extremes, negatives."""
    return analytics.delivery_days_by_state(_delivered(spark, source_dir), _locations(spark, source_dir))


def late_delivery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered orders that arrived after the promised day, per state."""
    return analytics.late_delivery_rate(read_input(spark, source_dir, "orders"), _locations(spark, source_dir))


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows, paid orders and value share per payment type."""
    return analytics.payment_type_mix(read_input(spark, source_dir, "payments"))


def installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and mean amount per instalment count."""
    return analytics.installment_profile(read_input(spark, source_dir, "payments"))


def approval_lag_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase-to-approval lag in hours per order status."""
    return analytics.approval_lag_stats(read_input(spark, source_dir, "orders"))


def payment_sequence_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payment sequence is not a gap-free 1..n."""
    return analytics.payment_sequence_gaps(read_input(spark, source_dir, "payments"))


def order_value_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order totals in buckets of 50."""
    return analytics.order_value_histogram(core.order_values(spark, source_dir))


def weekday_hour_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows by weekday and hour of purchase."""
    return analytics.weekday_hour_orders(read_input(spark, source_dir, "orders"))


def revenue_rollup_state_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue rolled up from city to state to a grand total."""
    return analytics.revenue_rollup_state_city(_delivered(spark, source_dir), _locations(spark, source_dir))


def payment_type_monthly_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid value per month, one column per payment type."""
    return analytics.payment_type_monthly_pivot(
        read_input(spark, source_dir, "orders"), read_input(spark, source_dir, "payments")
    )


def top_customers_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-revenue persons per state."""
    return analytics.top_per_group(core.customer_dimension(spark, source_dir))


def segment_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons per state and value segment."""
    return analytics.segment_by_state(core.customer_dimension(spark, source_dir))


def order_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected hand-over and delivery times from approval."""
    return analytics.order_milestones(read_input(spark, source_dir, "orders"))


def mask_undelivered_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery times kept only for delivered orders."""
    return analytics.mask_undelivered_times(read_input(spark, source_dir, "orders"))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly purchase cohorts of persons and their later activity."""
    return persons.cohort_retention(_delivered(spark, source_dir), _locations(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buying persons with two or more distinct delivered orders."""
    return persons.repeat_purchase_rate(_delivered(spark, source_dir), _locations(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person with 1..5 scores."""
    return persons.rfm_scores(
        _delivered(spark, source_dir), _locations(spark, source_dir), read_input(spark, source_dir, "orders")
    )


def inter_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest gap between a person's consecutive delivered orders."""
    return persons.inter_purchase_gaps(_delivered(spark, source_dir), _locations(spark, source_dir))


def running_customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative delivered revenue per account, order by order."""
    return persons.running_customer_revenue(_delivered(spark, source_dir))


def lost_orders_by_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and revenue on a person's accounts other than the kept one."""
    customers = read_input(spark, source_dir, "customers", with_order=True)
    return persons.lost_orders_by_identity(customers, keep_first_person(customers), _delivered(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money paid, delivered revenue and dimension revenue, and where they differ."""
    raw = read_inputs(spark, source_dir)
    return quality.revenue_reconciliation(
        raw["payments"], raw["orders"], _delivered(spark, source_dir), keep_first_person(raw["customers"])
    )


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows tied to no order."""
    return quality.orphan_payments(read_input(spark, source_dir, "payments"), read_input(spark, source_dir, "orders"))


def orders_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows whose account is missing or unknown."""
    return quality.orders_without_customer(read_input(spark, source_dir, "orders"), read_input(spark, source_dir, "customers"))


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = read_inputs(spark, source_dir, customers_order=False)
    return {"shop_customers": raw["customers"], "shop_orders": raw["orders"], "shop_payments": raw["payments"]}


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and repeated keys per raw input."""
    return quality.duplicate_rows_report(_raw_tables(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and blank values per column of each raw input."""
    return quality.null_profile_report(_raw_tables(spark, source_dir))


def customer_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published keys that two or more persons would share."""
    return quality.customer_key_collisions(core.customer_key_map(spark, source_dir))


def city_state_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned cities recorded under more than one state."""
    return quality.city_state_conflicts(_locations(spark, source_dir))


def dimension_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension rows that break the target definition, with the rule."""
    return quality.dimension_violations(core.customer_dimension(spark, source_dir))


def dimension_pii_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw identifiers found in the published dimension (0 when clean)."""
    return quality.dimension_pii_check(core.customer_dimension(spark, source_dir), read_input(spark, source_dir, "customers"))


def input_quality_report(spark: SparkSession, source_dir: str, quarantine_table: str = QUARANTINE_TABLE) -> DataFrame:
    """Offending rows per input rule. The offending rows themselves are first written
    to ``quarantine_table`` (replacing an earlier run's), and the counts are read from
    that table, so report and quarantine always agree."""
    raw = read_inputs(spark, source_dir, customers_order=False)
    records = quality.quarantine_records(raw["customers"], raw["orders"], raw["payments"])
    replace_table(spark, records, quarantine_table)
    return quality.rule_counts(spark.read.table(quarantine_table))


DEFAULT_SAMPLE_FRACTION = 0.02
DEFAULT_SAMPLE_SEED = 42


def exact_sample_customers(
    spark: SparkSession, source_dir: str, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SAMPLE_SEED
) -> DataFrame:
    """A seeded sample of exactly round(fraction * n) customer records."""
    customers = read_input(spark, source_dir, "customers", with_order=True)
    return sampling.exact_sample(sampling.number_rows(customers), fraction, seed).select(*CUSTOMER_COLUMNS)


def inject_duplicate_customers(
    spark: SparkSession, source_dir: str, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SAMPLE_SEED
) -> DataFrame:
    """Customer records followed by a seeded exact sample of themselves, numbered."""
    customers = read_input(spark, source_dir, "customers", with_order=True)
    return sampling.append_sample(customers, fraction, seed)


def surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deterministic 32-digit surrogate id per account."""
    return sampling.surrogate_ids(read_input(spark, source_dir, "customers"))


def approx_distinct_persons_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering persons per customer state."""
    return approx.approx_distinct_persons_by_state(read_input(spark, source_dir, "orders"), _locations(spark, source_dir))


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per state."""
    return approx.approx_delivery_quantiles(_delivered(spark, source_dir), _locations(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles of order totals."""
    return approx.approx_order_value_quantiles(core.order_values(spark, source_dir))


def delivery_promise_gap_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rows per state by whole days between promised and actual delivery."""
    return analytics.delivery_promise_gap_by_state(read_input(spark, source_dir, "orders"), _locations(spark, source_dir))


def payment_type_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid value per payment type within each value segment of the dimension."""
    raw = read_inputs(spark, source_dir)
    return analytics.payment_type_by_segment(
        raw["orders"], raw["payments"], keep_first_person(raw["customers"]), core.customer_stats(spark, source_dir)
    )


def standard_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard spelling for each spelling of a city, per state."""
    return places.standard_cities(_locations(spark, source_dir))


def instalment_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money received per month from payments by instalments, and what is still to come."""
    return receipts.instalment_receipts(read_input(spark, source_dir, "orders"), read_input(spark, source_dir, "payments"))


def repurchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of buyers who order again within so many days."""
    return persons.repurchase_curve(read_input(spark, source_dir, "orders"), _locations(spark, source_dir))


def parcels_in_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parcels handed over, arrived and under way per day and customer state."""
    return transit.parcels_in_transit(read_input(spark, source_dir, "orders", with_order=True), _locations(spark, source_dir))


def anonymous_dimension(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Customer figures without keys, with places that at least ``k`` persons share."""
    places = cleaning.clean_locations(core.dedup_customers(spark, source_dir)).withColumnRenamed("customer_zip_code_prefix", "zip_code")
    return anonymity.anonymous_persons(core.customer_dimension(spark, source_dir), anonymity.place_levels(places, k))
