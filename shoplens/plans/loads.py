"""The load jobs: refresh of the dim_customers table, incremental merge, JDBC load
and CSV export/ingest. Each job writes, then returns the written data read back."""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEMAND_TABLE, DIM_REJECTS_TABLE, DIM_TABLE, FACTS_ALONE_TABLE, FACTS_TABLE, RAW_ORDERS_TABLE
from shoplens.functions.hashing import mask_id
from shoplens.operators import demand, disclosure, erasure, facts
from shoplens.operators.cleaning import CUSTOMER_COLUMNS, account_locations
from shoplens.operators.dimension import customer_dimension, dimension_for_batch, utc_now_text
from shoplens.schemas import INPUTS
from shoplens.session import scratch_path
from shoplens.sinks import catalog, csv, file_loads, guard, jdbc
from shoplens.sources.csv import infer_csv_types, read_csv, read_csv_input, read_csv_inputs
from shoplens.sources.jdbc import read_jdbc_input
from shoplens.sources.tables import ORDER_COLUMN, read_input, read_inputs

log = logging.getLogger(__name__)


def refresh_customer_dimension(
    spark: SparkSession,
    source_dir: str,
    table: str = DIM_TABLE,
    rejects_table: str = DIM_REJECTS_TABLE,
    run_time: str | _dt.datetime | None = None,
) -> DataFrame:
    """The whole job: read the three inputs, build the dimension and fully replace
    ``table`` with its fitting rows. Returns the table's content afterwards."""
    catalog.refresh_dimension(spark, read_inputs(spark, source_dir), table, rejects_table, run_time)
    return spark.table(table)


def guarded_refresh(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    limit: float = 0.1,
    table: str = DIM_TABLE,
    rejects_table: str = DIM_REJECTS_TABLE,
    run_time: str | _dt.datetime | None = None,
) -> list[guard.Comparison]:
    """The whole job over opened inputs, unless the new rows differ too much from the published ones.

    A missing export or one delivered twice changes the persons, orders or revenue by more than the share ``limit``. The job then
    leaves ``table`` as it is and raises ``LoadRefused``, which names those measures. Returns the comparisons otherwise.
    """
    compared: list[guard.Comparison] = []

    def accept(rows: DataFrame) -> None:
        compared.extend(guard.compare(spark.table(table), rows, limit))
        if not all(c.within_limit for c in compared):
            raise guard.LoadRefused(table, limit, compared)

    catalog.refresh_dimension(spark, raw, table, rejects_table, run_time, accept)
    return compared


def refresh_from_database(
    spark: SparkSession,
    url: str,
    options: dict[str, str] | None = None,
    table: str = DIM_TABLE,
    rejects_table: str = DIM_REJECTS_TABLE,
    run_time: str | _dt.datetime | None = None,
) -> DataFrame:
    """The whole job with its inputs read from the database at ``url``; ``options`` carries credentials and the driver class.

    The source tables are named like the stored inputs and number their rows in ``row_no``. Each is read once, to its end, before the
    dimension is built, so a table that is missing or breaks off leaves ``table`` as it was.
    """
    staged = {}
    try:
        for name in INPUTS:
            staged[name] = catalog.stage(spark, read_jdbc_input(spark, url, options, name), f"{name}-from-database")
        catalog.refresh_dimension(spark, {name: rows for name, (rows, _) in staged.items()}, table, rejects_table, run_time)
    finally:
        for _, path in staged.values():
            catalog.drop_staged(spark, path)
    return spark.table(table)


def merge_new_orders(
    spark: SparkSession,
    source_dir: str,
    batch_orders: DataFrame,
    table: str = DIM_TABLE,
    rejects_table: str = DIM_REJECTS_TABLE,
    run_time: str | _dt.datetime | None = None,
) -> DataFrame:
    """Merge the persons touched by ``batch_orders`` into ``table`` by customer_key,
    recomputed from all of their orders, and return the table afterwards."""
    raw = read_inputs(spark, source_dir)
    updates = dimension_for_batch(raw["customers"], raw["orders"], raw["payments"], batch_orders, run_time or utc_now_text())
    catalog.upsert_dimension(spark, updates, table, rejects_table)
    return spark.table(table)


def merge_orders_since(
    spark: SparkSession,
    source_dir: str,
    since: str,
    table: str = DIM_TABLE,
    run_time: str | _dt.datetime | None = None,
) -> DataFrame:
    """Incremental load of the orders purchased at or after ``since``."""
    orders = read_input(spark, source_dir, "orders")
    batch = orders.where(F.col("order_purchase_timestamp") >= F.lit(since).cast("timestamp_ntz"))
    return merge_new_orders(spark, source_dir, batch, table, run_time=run_time)


def jdbc_dimension_load(
    spark: SparkSession,
    source_dir: str,
    url: str,
    options: dict[str, str] | None = None,
    table: str = DIM_TABLE,
    run_time: str | _dt.datetime | None = None,
    column_types: str | None = jdbc.JDBC_COLUMN_TYPES,
) -> DataFrame:
    """The full refresh into ``table`` of the database at ``url``; returns the table
    read back over the same connection."""
    raw = read_inputs(spark, source_dir)
    dim = customer_dimension(raw["customers"], raw["orders"], raw["payments"], run_time=run_time or utc_now_text())
    jdbc.jdbc_full_refresh(spark, dim, url, options, table, column_types=column_types)
    return jdbc.read_jdbc_table(spark, url, options, table)


def csv_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Export the customer records as headed CSV to ``target`` (a fresh folder under
    the checkpoint folder when omitted) and return the export read back as lines."""
    target = target or scratch_path(spark, "customers-export")
    csv.export_csv(read_input(spark, source_dir, "customers").select(*CUSTOMER_COLUMNS), target)
    return csv.read_export_lines(spark, target)


def csv_ingest_orders(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read the three inputs from headed CSV files and return the orders as read."""
    return read_csv_inputs(spark, paths)["orders"]


def ingest_order_exports(spark: SparkSession, pattern: str) -> DataFrame:
    """All order exports that a path pattern matches as one table, each read by its own header. ``source_file``
    names the file of each row. A pattern that matches no file is an error."""
    return read_csv_input(spark, pattern, "orders", file_column="source_file")


def load_changed_exports(spark: SparkSession, pattern: str, table: str = RAW_ORDERS_TABLE) -> DataFrame:
    """Bring ``table`` up to date with the order exports that a path pattern matches, and return what was done with each file."""
    return file_loads.load_changed_files(spark, pattern, "orders", table)


def infer_csv_inputs(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read the three inputs from headed CSV files without a declared schema.

    Returns a report with one row per column (table_name, column_name, inferred_type, missing) and the inputs with the
    types found. Only which columns are times is taken as known.
    """
    report, inputs = [], {}
    for name, (table, declared) in INPUTS.items():
        times = [f.name for f in declared.fields if f.dataType.typeName() == "timestamp_ntz"]
        schema, missing = infer_csv_types(spark, paths[name], times)
        inputs[name] = read_csv(spark, paths[name], schema)
        report += [(table, f.name, f.dataType.simpleString(), missing[f.name]) for f in schema.fields]
    return spark.createDataFrame(report, "table_name string, column_name string, inferred_type string, missing long"), inputs


def load_order_facts(spark: SparkSession, source_dir: str, table: str = FACTS_TABLE, members: str = DIM_TABLE) -> DataFrame:
    """Replace all rows of the order fact table and return them.

    Facts whose customer is not in the dimension ``members`` go to ``fact_orders_without_customer`` as well, if there is a dimension.
    """
    orders, customers = (read_input(spark, source_dir, name, with_order=True) for name in ("orders", "customers"))
    written = catalog.replace_table(spark, facts.order_facts(customers, orders, read_input(spark, source_dir, "payments")), table)
    loaded = spark.table(table)
    if spark.catalog.tableExists(members):
        alone = catalog.replace_table(spark, facts.facts_without_member(loaded, spark.table(members)), FACTS_ALONE_TABLE)
        log.info("%s: %d facts, %d without a row in %s", table, written, alone, members)
    return loaded


def add_placeholder_members(spark: SparkSession, source_dir: str, table: str = DIM_TABLE) -> DataFrame:
    """Add a row with the key alone for each account that has orders but no customer record, and return the table."""
    customers, orders = (read_input(spark, source_dir, name) for name in ("customers", "orders"))
    catalog.append_with_defaults(spark, facts.missing_members(customers, orders, spark.table(table)), table)
    return spark.table(table)


def erase_persons(
    spark: SparkSession, source_dir: str, persons: DataFrame, target_dir: str, table: str = DIM_TABLE, rejects_table: str = DIM_REJECTS_TABLE
) -> DataFrame:
    """Erase ``persons`` (a customer_unique_id column) from the raw records and from the published dimension.

    Cleaned copies of the customer and order records are written to ``target_dir`` in their stored order, so that a
    refresh from there gives the same dimension. The persons' orders lose their account id and stay otherwise. Returns the rows
    before and after, deleted and blanked, per table.
    """
    customers, orders = (read_input(spark, source_dir, name, with_order=True) for name in ("customers", "orders"))
    # Both lists are staged: several steps read them, and Spark can broadcast a small one once it knows the size.
    listed, listed_path = catalog.stage(spark, persons.select("customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct(), "erased-persons")
    paths = [listed_path]
    try:
        accounts, accounts_path = catalog.stage(spark, erasure.orphaned_accounts(customers, listed), "erased-accounts")
        paths.append(accounts_path)
        cleaned = {
            "shop_customers": erasure.without_persons(customers, listed).withColumn("blanked", F.lit(False)),
            "shop_orders": erasure.without_accounts(orders, accounts),
        }
        report = []
        for name, rows in cleaned.items():
            # Files are named in the order of the ranges. Rows are counted on their way to them.
            counted = Observation(f"erasure_{uuid.uuid4().hex}")
            rows = rows.repartitionByRange(ORDER_COLUMN).sortWithinPartitions(ORDER_COLUMN)
            rows = rows.observe(counted, F.count(F.lit(1)).alias("after"), F.count_if("blanked").alias("blanked"))
            rows.drop(ORDER_COLUMN, "blanked").write.parquet(f"{target_dir}/{name}.parquet")
            after = counted.get["after"]
            before = customers.count() if name == "shop_customers" else after  # orders only lose their account
            report.append((name, before, before - after, counted.get["blanked"], after))
        keys = listed.select(mask_id("customer_unique_id").alias("customer_key"))
        if spark.catalog.tableExists(rejects_table):
            catalog.delete_keys(spark, keys, rejects_table)
        before, after = catalog.delete_keys(spark, keys, table)
        report.append((table, before, before - after, 0, after))
    finally:
        for path in paths:
            catalog.drop_staged(spark, path)
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_deleted long, rows_blanked long, rows_after long")


def export_person_data(spark: SparkSession, source_dir: str, persons: DataFrame, target_dir: str, table: str = DIM_TABLE) -> DataFrame:
    """Write everything stored about ``persons`` (a customer_unique_id column) to ``target_dir``, one folder per person.

    The folders hold the persons' customer, order and payment records and their rows of the dimension ``table``. Returns the raw records,
    one row per person and stored row, as comma-separated lines.
    """
    raw = read_inputs(spark, source_dir)
    records = disclosure.person_records(persons, raw["customers"], raw["orders"], raw["payments"])
    disclosure.write_by_person(records.unionByName(disclosure.member_records(persons, spark.table(table), table)), target_dir)
    return records.drop("named")


def weekly_demand_forecast(spark: SparkSession, source_dir: str, table: str = DEMAND_TABLE, weeks: int = 8) -> DataFrame:
    """Forecast the weekly orders per state and write them to ``table``, from the week of the latest purchase on.

    Returns the forecast that would have been made ``weeks`` weeks earlier, beside the orders that came, to show how far it can be trusted.
    """
    orders = read_input(spark, source_dir, "orders")
    history = demand.weekly_orders(orders, account_locations(read_input(spark, source_dir, "customers", with_order=True)))
    history, _ = catalog.stage(spark, history, "weekly-orders")
    now = history.agg(F.max("week")).first()[0] or _dt.date(1970, 1, 5)
    catalog.replace_table(spark, demand.forecast_demand(history, now, weeks), table)
    tested = demand.forecast_demand(history, now - _dt.timedelta(weeks=weeks), weeks).alias("f")
    same = (F.col("f.week") == F.col("h.week")) & F.col("f.customer_state").eqNullSafe(F.col("h.customer_state"))
    found = tested.join(history.alias("h"), same, "left")
    return found.select("f.week", "f.customer_state", F.coalesce("orders", F.lit(0)).alias("actual_orders"), "predicted_orders")


def run_pipeline(
    spark: SparkSession,
    csv_paths: dict[str, str],
    table: str = DIM_TABLE,
    rejects_table: str = DIM_REJECTS_TABLE,
) -> catalog.LoadReport:
    """The whole job from headed CSV files: ``csv_paths`` maps ``customers``,
    ``orders`` and ``payments`` to files, folders or globs. Reads them with declared
    types, builds the dimension stamped with one UTC time and fully refreshes
    ``table``. Returns the load report (rows written and rejected, duplicates
    removed, table shapes and segment counts)."""
    return catalog.refresh_dimension(spark, read_csv_inputs(spark, csv_paths), table, rejects_table)
