import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplens.operators.dimension import customer_dimension
from shoplens.operators.quality import fitting_rows
from shoplens.plans import reference_sql
from shoplens.schemas import DIMENSION, DIMENSION_COLUMNS
from shoplens.sources.tables import read_inputs
from shoplens.streaming import jobs
from tests.oracle import assert_matches_sql, rows_of

TABLES = ("shop_customers", "shop_orders", "shop_payments")
CHUNKS = 4


def split_tables(spark, source_dir, target_dir, chunks=CHUNKS, keep=None):
    """Copy each table into a folder of ``chunks`` files that keep the stored order,
    file names and modification times rising together, so a file stream reads them
    in stored order. With ``keep``, only the first ``keep`` files are written."""
    for table in TABLES:
        folder = os.path.join(target_dir, f"{table}.parquet")
        os.makedirs(folder, exist_ok=True)
        df = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet")).withColumn(
            "_i", F.col("_metadata.row_index")
        )
        n = df.count()
        size = max(1, -(-n // chunks))
        for i in range(chunks if keep is None else keep):
            name = os.path.join(folder, f"part-{i:03d}.parquet")
            if os.path.exists(name):
                continue
            scratch = os.path.join(target_dir, f"_tmp_{table}_{i}")
            part = df.where((F.col("_i") >= i * size) & (F.col("_i") < (i + 1) * size)).orderBy("_i").drop("_i")
            part.coalesce(1).write.parquet(scratch)
            (produced,) = [f for f in os.listdir(scratch) if f.endswith(".parquet")]
            os.rename(os.path.join(scratch, produced), name)
            os.utime(name, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.fixture(scope="module")
def split_medium(spark, medium_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("split-medium"))
    split_tables(spark, medium_dir, target)
    return target


@pytest.fixture(scope="module")
def split_odd(spark, odd_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("split-odd"))
    split_tables(spark, odd_dir, target)
    return target


CASES = [
    ("streaming_order_value", "order_values"),
    ("streaming_customer_stats", "customer_stats"),
    ("streaming_daily_revenue", "streaming_daily_revenue"),
    ("streaming_latest_order_state", "streaming_latest_order_state"),
    ("streaming_segment_counts", "segment_counts"),
]


def test_split_copy_reads_like_the_original(spark, medium_dir, split_medium):
    for t in TABLES:
        a = spark.read.parquet(os.path.join(medium_dir, f"{t}.parquet"))
        b = spark.read.parquet(os.path.join(split_medium, f"{t}.parquet"))
        assert rows_of(a.collect()) == rows_of(b.collect())


def _dimension_rows(spark, source_dir):
    raw = read_inputs(spark, source_dir)
    dim = customer_dimension(raw["customers"], raw["orders"], raw["payments"], run_time="2024-01-01 00:00:00")
    return fitting_rows(dim)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_streaming_dimension_ends_like_a_refresh(spark, split_medium, split_odd, which, tmp_path):
    source = split_medium if which == "medium" else split_odd
    table = jobs.streaming_dimension(spark, source, store=str(tmp_path / "store"), max_files_per_trigger=1)
    cols = [c for c in DIMENSION_COLUMNS if c != "etl_loaded_at"]
    assert rows_of(table.select(*cols).collect()) == rows_of(_dimension_rows(spark, source).select(*cols).collect())


@pytest.mark.parametrize("job,sql", CASES[:4])
def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, medium_dir, job, sql, tmp_path):
    source = str(tmp_path / "growing")
    store = str(tmp_path / "store")
    split_tables(spark, medium_dir, source, keep=2)
    getattr(jobs, job)(spark, source, store=store, max_files_per_trigger=1)
    # Stopped after half the input; the rest arrives and the job starts again.
    split_tables(spark, medium_dir, source)
    result = getattr(jobs, job)(spark, source, store=store, max_files_per_trigger=1)
    assert_matches_sql(result, reference_sql(sql), source)
    again = getattr(jobs, job)(spark, source, store=store, max_files_per_trigger=1)
    assert_matches_sql(again, reference_sql(sql), source)


def test_watermark_closes_hours_and_drops_late_rows(spark, medium_dir, tmp_path):
    source = str(tmp_path / "growing")
    split_tables(spark, medium_dir, source)
    result = jobs.streaming_late_orders_watermark(
        spark, source, store=str(tmp_path / "store"), lateness="6 hours", max_files_per_trigger=1
    )
    assert result.where(F.col("hour_end") != F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    assert result.groupBy("hour_start").count().where("count > 1").count() == 0
    delivered = spark.read.parquet(os.path.join(medium_dir, "shop_orders.parquet")).where("order_status = 'delivered'")
    assert 0 < result.agg(F.sum("delivered_orders")).first()[0] <= delivered.count()
    assert result.count() > 0


def test_streams_run_before_payments_or_deliveries_arrive(spark, medium_dir, tmp_path):
    source, store = str(tmp_path / "source"), str(tmp_path / "store")
    for table in TABLES:
        rows = spark.read.parquet(os.path.join(medium_dir, f"{table}.parquet"))
        if table == "shop_orders":
            rows = rows.where("order_status <> 'delivered'")
        rows.limit(0 if table == "shop_payments" else 500).write.parquet(os.path.join(source, f"{table}.parquet"))
    assert jobs.streaming_customer_stats(spark, source, store=store).count() == 0
    for table in TABLES:
        spark.read.parquet(os.path.join(medium_dir, f"{table}.parquet")).where(
            "order_status = 'delivered'" if table == "shop_orders" else "true"
        ).write.mode("append").parquet(os.path.join(source, f"{table}.parquet"))
    assert_matches_sql(jobs.streaming_customer_stats(spark, source, store=store), reference_sql("customer_stats"), medium_dir)


def test_load_time_stays_while_the_row_does(spark):
    values = {c: None for c in DIMENSION_COLUMNS} | {"customer_key": "a", "total_orders": 1, "etl_loaded_at": datetime(2024, 1, 1)}
    stored = spark.createDataFrame([values], DIMENSION)
    same = values | {"etl_loaded_at": datetime(2024, 2, 1)}
    rows = spark.createDataFrame([same, same | {"customer_key": "b"}], DIMENSION)
    changed = spark.createDataFrame([same | {"total_orders": 2}], DIMENSION)
    times = {r.customer_key: str(r.etl_loaded_at)[:10] for r in jobs.keep_load_times(rows, stored).collect()}
    assert times == {"a": "2024-01-01", "b": "2024-02-01"}
    assert str(jobs.keep_load_times(changed, stored).first().etl_loaded_at)[:10] == "2024-02-01"
