import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators.history import account_versions
from shoplens.plans import core, reference_sql
from shoplens.schemas import DIMENSION_COLUMNS
from tests.oracle import assert_matches_sql

PUBLISHED = [c for c in DIMENSION_COLUMNS if not c.startswith("etl_")]


def test_history_matches_sql(spark, medium_dir):
    assert_matches_sql(core.dimension_history(spark, medium_dir), reference_sql("dimension_history"), medium_dir)


def test_history_matches_sql_on_odd_rows(spark, odd_dir):
    assert_matches_sql(core.dimension_history(spark, odd_dir), reference_sql("dimension_history"), odd_dir)


def test_current_versions_are_the_dimension(spark, odd_dir):
    history = core.dimension_history(spark, odd_dir)
    current = history.where("is_current").select(*PUBLISHED)
    dim = core.customer_dimension(spark, odd_dir).select(*PUBLISHED)
    assert current.exceptAll(dim).count() == 0
    assert dim.exceptAll(current).count() == 0


def test_one_version_per_person_at_any_time(spark, medium_dir):
    history = core.dimension_history(spark, medium_dir)
    cutoff = F.lit(core.DEFAULT_CUTOFF).cast("timestamp_ntz")
    valid = history.where(
        (F.col("valid_from").isNull() | (F.col("valid_from") < cutoff))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= cutoff))
    ).select(*PUBLISHED)
    as_of = core.dimension_as_of(spark, medium_dir).select(*PUBLISHED)
    # Delivered rows without a purchase time count from the beginning in the history
    # but never before a cutoff; leave out the persons that have such rows.
    orders = spark.read.parquet(f"{medium_dir}/shop_orders.parquet")
    untimed = orders.where((F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNull())
    assert untimed.count() == 0
    assert valid.count() == as_of.count()
    assert valid.exceptAll(as_of).count() == 0


def _brute_versions(rows):
    """Cumulative counts and revenue per account at each distinct time, by sorting."""
    out = {}
    by_account = {}
    for acct, ts, value in rows:
        by_account.setdefault(acct, []).append((ts, value))
    for acct, items in by_account.items():
        times = sorted({ts for ts, _ in items}, key=lambda t: (t is not None, t or dt.datetime.min))
        for i, t in enumerate(times):
            upto = [v for ts, v in items if ts == t or (t is not None and (ts is None or ts <= t))]
            nxt = times[i + 1] if i + 1 < len(times) else None
            out[(acct, t)] = (nxt, len(upto), sum((v for v in upto if v is not None), Decimal("0.00")))
        if times[0] is not None:
            out[(acct, None)] = (times[0], None, None)
    return out


def test_versions_on_skewed_input_match_brute_force(spark):
    # Made-up delivered rows: one account holds a third of them, spread over many
    # days with repeated times; a few rows have no time or no value.
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(3000):
        acct = "hot" if i % 3 == 0 else f"a{i % 97}"
        ts = None if i % 251 == 0 else base + dt.timedelta(hours=(i * 7) % 500)
        value = None if i % 13 == 0 else Decimal(i % 50) + Decimal("0.25")
        rows.append((acct, ts, value))
    df = spark.createDataFrame(
        [(f"o{i}", a, t, v, None) for i, (a, t, v) in enumerate(rows)],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, "
        "order_value decimal(28,2), days_to_deliver bigint",
    )
    got = {
        (r.customer_id, r.valid_from): (r.valid_to, r.total_orders, r.revenue)
        for r in account_versions(df, bucket_seconds=6 * 3600).collect()
    }
    assert got == _brute_versions(rows)
