"""The streaming jobs. Each reads the raw inputs of a source folder as file
streams, runs until all present input is processed (``availableNow``), and returns
the view's final state. ``store`` is the folder holding the stream's checkpoint,
history and changelog; starting again with the same store resumes from the
checkpoint. Without it, a fresh folder under the shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import DELIVERED_STATUS, DIM_TABLE, SEGMENTS
from shoplens.functions.temporal import from_wall_clock_micros, wall_clock_micros
from shoplens.operators.analytics import daily_revenue
from shoplens.operators.dimension import dimension_for_accounts, utc_now_text
from shoplens.operators.orders import customer_stats, delivered_orders, order_values
from shoplens.schemas import DIMENSION_COLUMNS, ORDERS
from shoplens.session import path_exists, scratch_path
from shoplens.sinks import catalog
from shoplens.sinks.catalog import plain_dimension
from shoplens.sources.tables import ORDER_COLUMN
from shoplens.streaming.incremental import BATCH, Batch, latest, run_to_end, start_incremental, write_batch
from shoplens.streaming.sources import FILE_COLUMN, ROW_COLUMN, stream_input

ORDER_COLUMNS = [f.name for f in ORDERS.fields]


def _store(spark: SparkSession, store: str | None, name: str) -> str:
    return store or scratch_path(spark, name)


def _streams(spark: SparkSession, source_dir: str, names: tuple[str, ...], max_files: int | None) -> dict[str, DataFrame]:
    return {name: stream_input(spark, source_dir, name, max_files) for name in names}


def _ids(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def _accounts_touched(b: Batch, with_customers: bool = False) -> DataFrame:
    """Accounts whose metrics a batch can change: those of its new order rows, and
    those whose orders received new payment rows."""
    orders = b.history["orders"]
    via_payments = orders.join(_ids(b.new["payments"], "order_id"), "order_id", "left_semi").select("customer_id")
    touched = b.new["orders"].select("customer_id").unionByName(via_payments)
    if with_customers:
        touched = touched.unionByName(b.new["customers"].select("customer_id"))
    return _ids(touched, "customer_id")


def _orders_and_payments_of(b: Batch, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The touched accounts' order rows and only the payments of those orders."""
    own = b.history["orders"].join(accounts, "customer_id", "left_semi")
    paid = b.history["payments"].join(_ids(own, "order_id"), "order_id", "left_semi")
    return own, paid


def streaming_order_value(
    spark: SparkSession, source_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-order payment totals kept up to date from the payment stream."""
    store = _store(spark, store, "stream-order-value")

    def update(b: Batch) -> DataFrame:
        keys = _ids(b.new["payments"], "order_id")
        return order_values(b.history["payments"].join(keys, "order_id", "left_semi"))

    run_to_end(start_incremental(spark, _streams(spark, source_dir, ("payments",), max_files_per_trigger), store, update))
    return latest(spark, store, ["order_id"])


def streaming_customer_stats(
    spark: SparkSession, source_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-account delivered-order metrics and segment from the order and payment
    streams; a payment may come before or long after its order."""
    store = _store(spark, store, "stream-customer-stats")

    def update(b: Batch) -> DataFrame:
        own, paid = _orders_and_payments_of(b, _accounts_touched(b))
        return customer_stats(delivered_orders(own, paid))

    streams = _streams(spark, source_dir, ("orders", "payments"), max_files_per_trigger)
    run_to_end(start_incremental(spark, streams, store, update))
    return latest(spark, store, ["customer_id"])


def streaming_daily_revenue(
    spark: SparkSession, source_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delivered rows, orders and revenue per purchase day from the order and payment
    streams; late rows update their day."""
    store = _store(spark, store, "stream-daily-revenue")

    def update(b: Batch) -> DataFrame:
        orders = b.history["orders"].withColumn("purchase_date", F.to_date("order_purchase_timestamp"))
        delivered = orders.where(F.col("order_status") == DELIVERED_STATUS)
        new_rows = b.new["orders"].where(F.col("order_status") == DELIVERED_STATUS).select(
            F.to_date("order_purchase_timestamp").alias("purchase_date")
        )
        via_payments = delivered.join(_ids(b.new["payments"], "order_id"), "order_id", "left_semi").select("purchase_date")
        days = new_rows.unionByName(via_payments).distinct()
        own = delivered.join(days, "purchase_date", "left_semi")
        paid = b.history["payments"].join(_ids(own, "order_id"), "order_id", "left_semi")
        return daily_revenue(delivered_orders(own, paid))

    streams = _streams(spark, source_dir, ("orders", "payments"), max_files_per_trigger)
    run_to_end(start_incremental(spark, streams, store, update))
    return latest(spark, store, ["purchase_date"])


def streaming_latest_order_state(
    spark: SparkSession, source_dir: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The last exported record of every order id, from the order stream. Each batch
    only reads its own rows: the last per order id within the batch goes to the
    changelog, and the latest batch wins."""
    store = _store(spark, store, "stream-latest-order")

    def update(b: Batch) -> DataFrame:
        rows = b.new["orders"].where(F.col("order_id").isNotNull())
        last = rows.groupBy("order_id").agg(
            F.max_by(F.struct(*ORDER_COLUMNS), F.struct(FILE_COLUMN, ROW_COLUMN)).alias("r")
        )
        return last.select("r.*")

    run_to_end(start_incremental(spark, _streams(spark, source_dir, ("orders",), max_files_per_trigger), store, update))
    return latest(spark, store, ["order_id"])


def _with_stored_order(customers: DataFrame) -> DataFrame:
    """Arrival order of customer records: batch, then file, then row in the file."""
    return customers.withColumn(ORDER_COLUMN, F.struct(F.col(BATCH), F.col(FILE_COLUMN), F.col(ROW_COLUMN)))


def _touched_persons(b: Batch) -> DataFrame:
    """Dimension rows, stamped with this batch's time, of every person the batch
    touches (a new first record, new orders or new payments of the kept account)."""
    return dimension_for_accounts(
        _with_stored_order(b.history["customers"]),
        b.history["orders"],
        b.history["payments"],
        _accounts_touched(b, with_customers=True),
        run_time=utc_now_text(),
    )


def keep_load_times(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the load time that ``table`` has for an equal row, so the time tells
    when a row last changed."""
    values = [c for c in DIMENSION_COLUMNS if c != "etl_loaded_at"]
    # Casts drop the length limits that the table's columns carry.
    stored = plain_dimension(table)
    before = stored.select(F.col("customer_key"), F.struct(*values).alias("_before"), F.col("etl_loaded_at").alias("_loaded"))
    unchanged = F.struct(*values).eqNullSafe(F.col("_before"))
    return rows.join(before, "customer_key", "left").select(
        *values, F.when(unchanged, F.col("_loaded")).otherwise(F.col("etl_loaded_at")).alias("etl_loaded_at")
    )


def _dimension_update(table: str):
    def update(b: Batch) -> None:
        touched = keep_load_times(_touched_persons(b), b.spark.table(table))
        staged, path = catalog.stage(b.spark, touched, f"{table}-stream-batch")
        try:
            catalog.upsert_dimension(b.spark, staged, table)
        finally:
            catalog.drop_staged(b.spark, path)

    return update


def _start_dimension(spark: SparkSession, source_dir: str, store: str, table: str, max_files: int | None, update):
    if not path_exists(spark, f"{store}/checkpoint"):
        catalog.create_dimension_table(spark, table)
        catalog.truncate_table(spark, table)
    streams = _streams(spark, source_dir, ("customers", "orders", "payments"), max_files)
    run_to_end(start_incremental(spark, streams, store, update))


def streaming_dimension(
    spark: SparkSession,
    source_dir: str,
    store: str | None = None,
    table: str = DIM_TABLE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """dim_customers maintained from the three streams: each batch upserts the
    persons it touches by customer_key. A fresh store starts from an empty table."""
    store = _store(spark, store, "stream-dimension")
    _start_dimension(spark, source_dir, store, table, max_files_per_trigger, _dimension_update(table))
    return spark.table(table)


def streaming_segment_counts(
    spark: SparkSession,
    source_dir: str,
    store: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Persons per value segment from the three streams. Each batch logs the new
    segment of every person it touches; after the batch every known segment's count
    over the latest segment per person is logged, 0 included, so a segment that
    empties is not left with an old count. Segments at 0 are left out."""
    store = _store(spark, store, "stream-segments")
    persons_path = f"{store}/persons"

    def update(b: Batch) -> DataFrame:
        persons = _touched_persons(b).select("customer_key", "customer_segment")
        write_batch(persons, persons_path, b.batch_id)
        w = Window.partitionBy("customer_key").orderBy(F.col(BATCH).desc())
        current = (
            b.spark.read.parquet(persons_path)
            .withColumn("_latest", F.row_number().over(w))
            .where(F.col("_latest") == 1)
        )
        counts = current.groupBy("customer_segment").agg(F.count(F.lit(1)).cast("long").alias("customers"))
        known = b.spark.createDataFrame([(s,) for s in SEGMENTS], "customer_segment string")
        return known.join(counts, "customer_segment", "full").select(
            "customer_segment", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
        )

    streams = _streams(spark, source_dir, ("customers", "orders", "payments"), max_files_per_trigger)
    run_to_end(start_incremental(spark, streams, store, update))
    return latest(spark, store, ["customer_segment"]).where(F.col("customers") > 0)


def streaming_late_orders_watermark(
    spark: SparkSession,
    source_dir: str,
    store: str | None = None,
    lateness: str = "6 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered orders per purchase hour from the order stream. An hour is closed
    and written once the watermark (latest purchase time seen minus ``lateness``)
    passes its end; rows for closed hours are dropped. Hours still open when the
    input ends are not written."""
    store = _store(spark, store, "stream-hourly")
    orders = stream_input(spark, source_dir, "orders", max_files_per_trigger)
    # Watermarks need a zoned time. Counting from the epoch as if the clock ran on UTC keeps
    # every hour apart, whatever the session's zone does at a clock change.
    event_time = F.timestamp_micros(wall_clock_micros("order_purchase_timestamp"))
    hourly = (
        orders.where(F.col("order_status") == DELIVERED_STATUS)
        .withColumn("event_time", event_time)
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).cast("long").alias("delivered_orders"))
        .select(
            from_wall_clock_micros(F.unix_micros("window.start")).alias("hour_start"),
            from_wall_clock_micros(F.unix_micros("window.end")).alias("hour_end"),
            "delivered_orders",
        )
    )
    query = (
        hourly.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{store}/output")
        .option("checkpointLocation", f"{store}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if not path_exists(spark, f"{store}/output"):
        return spark.createDataFrame([], "hour_start timestamp_ntz, hour_end timestamp_ntz, delivered_orders bigint")
    return spark.read.parquet(f"{store}/output")
