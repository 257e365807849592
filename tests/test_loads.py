import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.config import DIM_TABLE
from shoplens.operators.dimension import customer_dimension
from shoplens.operators.quality import fitting_rows
from shoplens.plans import core, loads, reference_sql
from shoplens.schemas import CUSTOMERS, DIMENSION_COLUMNS, ORDERS, PAYMENTS
from shoplens.sinks import catalog
from shoplens.sources.csv import read_csv
from shoplens.sources.tables import read_inputs
from tests.oracle import assert_matches_sql, rows_of

STAMP = "2024-01-01 00:00:00"
NOT_STAMP = [c for c in DIMENSION_COLUMNS if c != "etl_loaded_at"]


def fresh_table(spark):
    spark.sql(f"DROP TABLE IF EXISTS {DIM_TABLE}")
    catalog.create_dimension_table(spark)
    catalog.truncate_table(spark)


def expected_rows(spark, source_dir, cutoff=None):
    raw = read_inputs(spark, source_dir)
    dim = customer_dimension(raw["customers"], raw["orders"], raw["payments"], run_time=STAMP, cutoff=cutoff)
    return fitting_rows(dim)


def same_rows(a, b):
    return rows_of(a.select(*NOT_STAMP).collect()) == rows_of(b.select(*NOT_STAMP).collect())


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_refresh_holds_exactly_the_fitting_rows(spark, medium_dir, odd_dir, which):
    source = medium_dir if which == "medium" else odd_dir
    fresh_table(spark)
    table = loads.refresh_customer_dimension(spark, source)
    assert same_rows(table, expected_rows(spark, source))
    assert table.select("etl_loaded_at").distinct().count() == 1
    assert table.groupBy("customer_key").count().where("count > 1").count() == 0


def test_refresh_replaces_stale_rows_and_rerun_is_stable(spark, small_dir):
    fresh_table(spark)
    stale = expected_rows(spark, small_dir, core.DEFAULT_CUTOFF)
    ghost = stale.limit(1).withColumn("customer_key", F.lit("0000000000000000"))
    catalog.bulk_append(spark, stale.unionByName(ghost))
    report = catalog.full_refresh_load(spark, expected_rows(spark, small_dir))
    table = spark.table(DIM_TABLE)
    assert report.rows_written == table.count()
    assert table.where(F.col("customer_key") == "0000000000000000").count() == 0
    first = rows_of(table.select(*NOT_STAMP).collect())
    loads.refresh_customer_dimension(spark, small_dir)
    assert rows_of(spark.table(DIM_TABLE).select(*NOT_STAMP).collect()) == first


def test_rejects_hold_rows_that_break_the_definition(spark, odd_dir):
    fresh_table(spark)
    loads.refresh_customer_dimension(spark, odd_dir)
    rejects = spark.table("dim_customers_rejects")
    want = reference_sql("dimension_violations")
    assert_matches_sql(rejects.select("customer_key", "rule", "value_length"), want, odd_dir)


def test_truncate_keeps_definition_and_ignores_absent_table(spark, small_dir):
    spark.sql(f"DROP TABLE IF EXISTS {DIM_TABLE}")
    assert catalog.truncate_table(spark) is False
    assert not spark.catalog.tableExists(DIM_TABLE)
    loads.refresh_customer_dimension(spark, small_dir)
    assert spark.table(DIM_TABLE).count() > 0
    assert catalog.truncate_table(spark) is True
    assert spark.table(DIM_TABLE).count() == 0
    assert len(spark.table(DIM_TABLE).columns) == 13


def test_append_matches_names_without_case_and_counts(spark, small_dir):
    fresh_table(spark)
    rows = expected_rows(spark, small_dir)
    upper = rows.select(*[F.col(c).alias(c.upper()) for c in reversed(DIMENSION_COLUMNS)])
    a = upper.where(F.col("CUSTOMER_SEGMENT") == "NO_ORDER")
    b = upper.where(F.col("CUSTOMER_SEGMENT") != "NO_ORDER")
    assert catalog.bulk_append(spark, a) == a.count()
    assert catalog.bulk_append(spark, b) == b.count()
    assert same_rows(spark.table(DIM_TABLE), rows)


def test_append_fails_loudly(spark, small_dir):
    fresh_table(spark)
    rows = expected_rows(spark, small_dir)
    with pytest.raises(ValueError):
        catalog.bulk_append(spark, rows.drop("customer_city"))
    too_long = rows.limit(1).withColumn("customer_state", F.lit("TOO LONG"))
    with pytest.raises(Exception):
        catalog.bulk_append(spark, too_long)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_merge_ends_where_a_full_refresh_would(spark, medium_dir, odd_dir, which):
    source = medium_dir if which == "medium" else odd_dir
    fresh_table(spark)
    catalog.bulk_append(spark, expected_rows(spark, source, core.DEFAULT_CUTOFF))
    merged = loads.merge_orders_since(spark, source, core.DEFAULT_CUTOFF)
    assert same_rows(merged, expected_rows(spark, source))
    again = loads.merge_orders_since(spark, source, core.DEFAULT_CUTOFF)
    assert same_rows(again, expected_rows(spark, source))


def test_restart_after_a_stop_needs_no_clean_up(spark, small_dir):
    fresh_table(spark)
    # A stopped run: its staged folder exists, the table holds part of its rows.
    catalog.bulk_append(spark, expected_rows(spark, small_dir).limit(10))
    loads.refresh_customer_dimension(spark, small_dir)
    assert same_rows(spark.table(DIM_TABLE), expected_rows(spark, small_dir))


def test_a_failed_write_leaves_the_old_rows(spark, small_dir):
    fresh_table(spark)
    rows = expected_rows(spark, small_dir).limit(5)
    catalog.replace_table(spark, rows, DIM_TABLE)
    broken = rows.withColumn("customer_city", F.raise_error(F.lit("made up for this test")).cast("string"))
    with pytest.raises(Exception, match="made up for this test"):
        catalog.replace_table(spark, broken, DIM_TABLE)
    assert spark.table(DIM_TABLE).count() == 5


def test_databases_do_not_share_rows(spark, small_dir):
    fresh_table(spark)
    rows = expected_rows(spark, small_dir)
    catalog.bulk_append(spark, rows)
    spark.sql("CREATE DATABASE IF NOT EXISTS other")
    catalog.full_refresh_load(spark, rows.limit(3), f"other.{DIM_TABLE}", "other.rejects")
    assert spark.table(f"other.{DIM_TABLE}").count() == 3
    assert spark.table(DIM_TABLE).count() == rows.count()
    spark.sql("DROP DATABASE other CASCADE")


def test_a_used_warehouse_serves_a_catalog_that_lost_the_table(spark, small_dir):
    rows = expected_rows(spark, small_dir)
    for _ in range(2):
        fresh_table(spark)
        catalog.full_refresh_load(spark, rows)
        assert catalog.truncate_table(spark) is True
        assert catalog.bulk_append(spark, rows) == rows.count()


def test_jdbc_round_trip(spark, small_dir):
    url = f"jdbc:derby:memory:{os.path.basename(tempfile.mkdtemp())};create=true"
    options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    loads.jdbc_dimension_load(spark, small_dir, url, options, column_types=None)
    back = loads.jdbc_dimension_load(spark, small_dir, url, options, column_types=None)
    assert [t for _, t in back.dtypes] == [t for _, t in expected_rows(spark, small_dir).dtypes]
    assert same_rows(back, expected_rows(spark, small_dir))


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_csv_export_matches_sql_and_replaces(spark, medium_dir, odd_dir, which, tmp_path):
    source = medium_dir if which == "medium" else odd_dir
    target = str(tmp_path / "export")
    loads.csv_export(spark, source, target)
    lines = loads.csv_export(spark, source, target)
    assert_matches_sql(lines, reference_sql("csv_export"), source)


def test_csv_reader_rejects_colliding_headers(spark, tmp_path):
    path = tmp_path / "h.csv"
    path.write_text("Order Id,order_id\n1,2\n")
    with pytest.raises(ValueError):
        read_csv(spark, str(path), schema=None)
    with pytest.raises(ValueError):
        read_csv(spark, str(path), ORDERS)


def test_csv_reader_fails_on_a_bad_timestamp_naming_it(spark, tmp_path):
    # Made-up order rows; the second has an unreadable purchase time.
    path = tmp_path / "orders.csv"
    path.write_text(
        "Order Id,Customer Id,Order Status,Order Purchase Timestamp,Order Approved At,"
        "Order Delivered Carrier Date,Order Delivered Customer Date,Order Estimated Delivery Date\n"
        "a1,c1,delivered,2017-01-02T03:04:05,NA,,2017-01-09T00:00:00,2017-01-20T00:00:00\n"
        "a2,c2,delivered,next tuesday,,,,\n"
    )
    df = read_csv(spark, str(path), ORDERS)
    with pytest.raises(Exception, match="next tuesday"):
        df.collect()


def test_csv_reader_types_customers_and_payments(spark, tmp_path):
    # Made-up rows: a zip with a leading zero, a missing-value marker and a decimal amount.
    customers = tmp_path / "c.csv"
    customers.write_text(
        "Customer Id,Customer Unique Id,Customer Zip Code Prefix,Customer City,Customer State\n"
        "c1,p1,01310, sao paulo ,N/A\n"
    )
    payments = tmp_path / "p.csv"
    payments.write_text("Order Id,Payment Sequential,Payment Type,Payment Installments,Payment Value\no1,1,voucher,3,12.30\n")
    c = read_csv(spark, str(customers), CUSTOMERS).first()
    assert c.customer_zip_code_prefix == "01310" and c.customer_city == " sao paulo " and c.customer_state is None
    p = read_csv(spark, str(payments), PAYMENTS)
    assert dict(p.dtypes)["payment_value"] == "decimal(18,2)" and dict(p.dtypes)["payment_installments"] == "bigint"
    assert str(p.first().payment_value) == "12.30"
