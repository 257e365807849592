"""Data quality: repeats, missing values, broken references, dimension rules.

Reference checks are anti joins against the referenced keys (no collect, no
broadcast of a key set that grows with the data). Per-table profiles are one
aggregation pass each, unpivoted afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.config import KNOWN_ORDER_STATUSES, TEXT_LIMITS
from shoplens.functions.temporal import valid_date_prefix
from shoplens.functions.text import is_blank
from shoplens.operators.orders import exact_sum
from shoplens.schemas import INPUTS
from shoplens.sources.tables import ORDER_COLUMN


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ORDER_COLUMN]


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct whole rows (nulls equal), repeated rows and the number of
    non-null first-column values found on more than one row."""
    cols = _data_columns(df)
    key = cols[0]
    whole = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    keys = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count_if(F.col("_n") > 1).cast("long").alias("repeated_keys")
    )
    return whole.withColumn("repeated_keys", keys.scalar()).select(
        F.lit(name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_keys",
    )


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_rows(df, name) for name, df in tables.items()])


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls and (for text columns) blank values."""
    fields = [f for f in df.schema.fields if f.name != ORDER_COLUMN]
    aggs = [F.count(F.lit(1)).cast("long").alias("_rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).cast("long").alias(f"n_{f.name}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(is_blank(f.name)).cast("long").alias(f"b_{f.name}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"b_{f.name}"))
    one = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n_{f.name}").alias("nulls"),
            F.col(f"b_{f.name}").alias("blanks"),
        )
        for f in fields
    ]))
    return one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), stacked).select(
        "table_name", "column_name", "rows", "nulls", "blanks"
    )


def null_profile_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_profile(df, name) for name, df in tables.items()])


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows whose order_id is null or matches no order."""
    return payments.join(orders.select("order_id"), "order_id", "left_anti")


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows whose customer_id is null or matches no customer record."""
    return orders.join(customers.select("customer_id"), "customer_id", "left_anti").select(*orders.columns)


def customer_key_collisions(key_map: DataFrame) -> DataFrame:
    """Keys held by two or more distinct persons."""
    return key_map.groupBy("customer_key").agg(
        F.count_distinct("customer_unique_id").cast("long").alias("identities")
    ).where(F.col("identities") >= 2)


def city_state_conflicts(locations: DataFrame) -> DataFrame:
    """Cleaned cities recorded under two or more states, with accounts per state."""
    usable = locations.where(
        F.col("customer_city").isNotNull() & (F.col("customer_city") != "") & F.col("customer_state").isNotNull()
    )
    pairs = usable.groupBy("customer_city", "customer_state").agg(F.count(F.lit(1)).cast("long").alias("accounts"))
    conflicting = pairs.groupBy("customer_city").agg(F.count(F.lit(1)).alias("_states")).where(F.col("_states") >= 2)
    return pairs.join(conflicting.select("customer_city"), "customer_city", "left_semi")


# Dimension rules: (rule name, column, maximum length in characters).
LENGTH_RULES = (
    ("key_too_long", "customer_key", TEXT_LIMITS["customer_key"]),
    ("city_too_long", "customer_city", TEXT_LIMITS["customer_city"]),
    ("state_too_long", "customer_state", TEXT_LIMITS["customer_state"]),
    ("zip_too_long", "zip_code", TEXT_LIMITS["zip_code"]),
    ("segment_too_long", "customer_segment", TEXT_LIMITS["customer_segment"]),
    ("version_too_long", "etl_pipeline_ver", TEXT_LIMITS["etl_pipeline_ver"]),
)


def _violation(rule: str, length: Column | None) -> Column:
    return F.struct(F.lit(rule).alias("rule"), (length if length is not None else F.lit(None)).cast("long").alias("value_length"))


VIOLATIONS = "violations"


def shared_keys(dimension: DataFrame) -> DataFrame:
    """The keys that more than one dimension row has."""
    return dimension.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1).select("customer_key")


def flag_violations(dimension: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Every dimension row with an array of the target rules it breaks (empty when
    it fits). Only the duplicate-key rule needs a grouping; the others are per row.
    ``shared`` holds the dimension's ``shared_keys`` where they are known already."""
    shared = shared_keys(dimension) if shared is None else shared
    flagged = dimension.join(shared.withColumn("_shared", F.lit(True)), "customer_key", "left")
    checks = [
        F.when(F.col("customer_key").isNull(), _violation("null_key", None)),
        F.when(F.col("_shared"), _violation("duplicate_key", None)),
    ] + [
        F.when(F.char_length(F.col(column)) > limit, _violation(rule, F.char_length(F.col(column))))
        for rule, column, limit in LENGTH_RULES
    ]
    return flagged.select(*dimension.columns, F.filter(F.array(*checks), lambda v: v.isNotNull()).alias(VIOLATIONS))


def dimension_violations(dimension: DataFrame, columns: tuple[str, ...] = ("customer_key",)) -> DataFrame:
    """One row per dimension row and target rule it breaks, with the offending length."""
    return flag_violations(dimension).select(*columns, F.explode(VIOLATIONS).alias("_v")).select(
        *columns, "_v.rule", "_v.value_length"
    )


def fitting_rows(dimension: DataFrame) -> DataFrame:
    """Dimension rows that break no rule."""
    return flag_violations(dimension).where(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)


TEXT_COLUMNS = ("customer_key", "customer_city", "customer_state", "zip_code", "customer_segment", "etl_pipeline_ver")


def dimension_pii_check(dimension: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows, text cells equal to a raw account or person id, and distinct keys."""
    cells = dimension.select(F.explode(F.array(*[F.col(c) for c in TEXT_COLUMNS])).alias("value")).where(
        F.col("value").isNotNull()
    )
    ids = customers.select(F.col("customer_id").alias("value")).unionByName(
        customers.select(F.col("customer_unique_id").alias("value"))
    )
    raw_cells = cells.join(ids, "value", "left_semi").agg(F.count(F.lit(1)).cast("long").alias("n"))
    counts = dimension.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("customer_key").cast("long").alias("distinct_keys"),
    )
    return counts.select("rows", raw_cells.scalar().alias("raw_id_cells"), "distinct_keys")


ZIP_PATTERN = r"^[0-9]{5}\z"

INPUT_COLUMNS = {table: schema.fieldNames() for table, schema in INPUTS.values()}

# (table, rule) pairs of the input quality report, in report order.
INPUT_RULES = (
    ("shop_customers", "exact_repeat"),
    ("shop_customers", "repeated_account"),
    ("shop_customers", "bad_zip"),
    ("shop_orders", "null_order_id"),
    ("shop_orders", "exact_repeat"),
    ("shop_orders", "unknown_customer"),
    ("shop_orders", "odd_status"),
    ("shop_orders", "delivered_before_purchase"),
    ("shop_orders", "unparsed_estimate"),
    ("shop_payments", "null_order_id"),
    ("shop_payments", "exact_repeat"),
    ("shop_payments", "unknown_order"),
    ("shop_payments", "bad_value"),
)


def _records(df: DataFrame, table: str, rule: Column, copies: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        rule.alias("rule"),
        F.to_json(F.struct(*[F.col(c) for c in INPUT_COLUMNS[table]])).alias("record"),
        copies.cast("long").alias("copies"),
    )


def _breaking_rows(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """The rows that break a rule that needs no other row, once per rule; one read checks all rules."""
    broken = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in rules.items()]))
    return _records(df.withColumn("_rule", F.explode(broken)), table, F.col("_rule"), F.lit(1))


def _distinct_records(df: DataFrame, table: str) -> DataFrame:
    return df.groupBy(*INPUT_COLUMNS[table]).agg(F.count(F.lit(1)).alias("_n"))


def _extra_copies(distinct: DataFrame, table: str) -> DataFrame:
    return _records(distinct.where(F.col("_n") > 1), table, F.lit("exact_repeat"), F.col("_n") - F.lit(1))


def _extra_accounts(distinct: DataFrame) -> DataFrame:
    """All records of an account but one copy of the smallest."""
    record = F.struct(*INPUT_COLUMNS["shop_customers"])
    firsts = distinct.groupBy("customer_id").agg(F.min(record).alias("_first"), F.sum("_n").alias("_rows")).where(F.col("_rows") > 1)
    repeated = distinct.join(firsts.select(F.col("customer_id").alias("_account"), "_first"), F.col("customer_id").eqNullSafe(F.col("_account")))
    extra = repeated.withColumn("_extra", F.col("_n") - record.eqNullSafe(F.col("_first")).cast("int")).where(F.col("_extra") > 0)
    return _records(extra, "shop_customers", F.lit("repeated_account"), F.col("_extra"))


def quarantine_records(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Offending rows of every input rule as (table_name, rule, record JSON, copies).
    ``copies`` is the number of offending rows the record stands for: extra copies
    of a repeated row are kept as one record with their count."""
    est = F.col("order_estimated_delivery_date")
    people = _distinct_records(customers, "shop_customers")
    unknown_order = payments.where(F.col("order_id").isNotNull()).join(orders.select("order_id"), "order_id", "left_anti")
    parts = [
        _breaking_rows(customers, "shop_customers", {
            "bad_zip": ~F.coalesce(F.col("customer_zip_code_prefix").rlike(ZIP_PATTERN), F.lit(False)),
        }),
        _extra_copies(people, "shop_customers"),
        _extra_accounts(people),
        _breaking_rows(orders, "shop_orders", {
            "null_order_id": F.col("order_id").isNull(),
            "odd_status": ~F.coalesce(F.col("order_status").isin(*KNOWN_ORDER_STATUSES), F.lit(False)),
            "delivered_before_purchase": F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"),
            "unparsed_estimate": est.isNotNull() & valid_date_prefix(est).isNull(),
        }),
        _extra_copies(_distinct_records(orders, "shop_orders"), "shop_orders"),
        _records(orders_without_customer(orders, customers), "shop_orders", F.lit("unknown_customer"), F.lit(1)),
        _breaking_rows(payments, "shop_payments", {
            "null_order_id": F.col("order_id").isNull(),
            "bad_value": F.col("payment_value").isNull() | (F.col("payment_value") < 0),
        }),
        _extra_copies(_distinct_records(payments, "shop_payments"), "shop_payments"),
        _records(unknown_order, "shop_payments", F.lit("unknown_order"), F.lit(1)),
    ]
    return reduce(DataFrame.unionByName, parts)


def rule_counts(quarantine: DataFrame) -> DataFrame:
    """Offending rows per (table, rule); rules with none are listed with 0."""
    spark = quarantine.sparkSession
    rules = spark.createDataFrame(list(INPUT_RULES), "table_name string, rule string")
    counts = quarantine.groupBy("table_name", "rule").agg(F.sum("copies").alias("bad_rows"))
    return rules.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows")
    )


def revenue_reconciliation(
    payments: DataFrame, orders: DataFrame, delivered: DataFrame, kept_accounts: DataFrame
) -> DataFrame:
    """Exact money totals from payments through delivered orders to the dimension."""
    matched = payments.join(
        orders.select("order_id").distinct().withColumn("_matched", F.lit(True)), "order_id", "left"
    )
    paid = matched.agg(
        exact_sum("payment_value").alias("paid_total"),
        exact_sum(F.when(F.col("_matched").isNull(), F.col("payment_value"))).alias("unmatched_paid"),
    )
    flagged = delivered.join(
        kept_accounts.select("customer_id").distinct().withColumn("_kept", F.lit(True)), "customer_id", "left"
    )
    value = F.col("order_value")
    booked = flagged.agg(
        exact_sum(value).alias("delivered_value"),
        exact_sum(F.when(F.col("_kept"), value)).alias("dimension_value"),
        exact_sum(F.when(F.col("customer_id").isNotNull() & F.col("_kept").isNull(), value)).alias("lost_value"),
        exact_sum(F.when(F.col("customer_id").isNull(), value)).alias("null_account_value"),
        F.count_if(value.isNull()).cast("long").alias("unpaid_delivered_rows"),
    )
    totals = booked.select(F.struct("*").alias("t")).scalar()
    return paid.select(
        "paid_total",
        "unmatched_paid",
        *[totals.getField(c).alias(c) for c in booked.columns],
    )
