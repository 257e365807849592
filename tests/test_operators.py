import json
import os
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.temporal import parse_timestamp_text
from shoplens.operators import quality
from shoplens.operators.cleaning import keep_first
from shoplens.operators.sampling import exact_sample
from shoplens.plans import reports
from shoplens.schemas import INPUTS


def skewed_rows(n=30_000):
    # Made-up rows: a third share one hot key, the rest spread over many keys,
    # with a few null keys; the stored position is the row number.
    rows = []
    for i in range(n):
        if i % 3 == 0:
            key = "hot"
        elif i % 97 == 0:
            key = None
        else:
            key = f"k{i % 1000}"
        rows.append((key, i, (i * 7919) % 1013))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "key string, pos long, value long").repartition(16)
    return rows, df


def test_keep_first_picks_the_earliest_row_of_every_key(skewed):
    rows, df = skewed
    got = {r.key: r.pos for r in keep_first(df.withColumn("src_ord", F.col("pos")), "key").collect()}
    want = {}
    for key, pos, _ in rows:
        want.setdefault(key, pos)
    assert got == want


@pytest.mark.parametrize("fraction", [0.02, 0.5, 0.125, 1.0, 0.0])
def test_exact_sample_has_exactly_the_rounded_size(skewed, fraction):
    rows, df = skewed
    picked = exact_sample(df, fraction, seed=7, position_col="pos")
    want = int((Decimal(str(fraction)) * len(rows)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    positions = [r.pos for r in picked.select("pos").collect()]
    assert len(positions) == want == len(set(positions))
    again = [r.pos for r in exact_sample(df.repartition(5), fraction, seed=7, position_col="pos").select("pos").collect()]
    assert sorted(again) == sorted(positions)


def test_sample_stays_when_files_move_or_split(spark, medium_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(medium_dir, "shop_customers.parquet"))
    one, many = str(tmp_path / "one/shop_customers.parquet"), str(tmp_path / "many/shop_customers.parquet")
    rows.coalesce(1).write.parquet(one)
    spark.read.parquet(one).coalesce(1).write.option("maxRecordsPerFile", 100).parquet(many)
    samples = [sorted(map(str, reports.exact_sample_customers(spark, str(tmp_path / d)).collect())) for d in ("one", "many")]
    assert samples[0] == samples[1]
    appended = reports.inject_duplicate_customers(spark, str(tmp_path / "many")).orderBy("row_position").collect()
    n = rows.count()
    assert [r.row_position for r in appended] == list(range(n + len(samples[0])))
    assert [r[1:] for r in appended[:n]] == [tuple(r) for r in spark.read.parquet(one).collect()]


def test_quarantine_keeps_every_record_of_an_account_but_one(spark):
    # Made-up records of one account.
    people = spark.createDataFrame(
        [("a", "p", "01310", city, "SP") for city in ("x", "y", "z", "z")] + [("b", "q", "01310\n", "x", "SP")],
        INPUTS["customers"][1],
    )
    orders, payments = (spark.createDataFrame([], INPUTS[name][1]) for name in ("orders", "payments"))
    found = quality.quarantine_records(people, orders, payments).collect()
    extra = {json.loads(r.record)["customer_city"]: r.copies for r in found if r.rule == "repeated_account"}
    assert extra == {"y": 1, "z": 2}
    assert [json.loads(r.record)["customer_id"] for r in found if r.rule == "bad_zip"] == ["b"]


def test_timestamps_are_read_alike_in_every_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        texts = spark.createDataFrame([("2017-10-15T00:30:00",), ("2017-10-15 00:30:00.25",), ("2017-10-15",)], "t string")
        got = [r.t for r in texts.select(parse_timestamp_text("t", "t").cast("string").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2017-10-15 00:30:00", "2017-10-15 00:30:00.25", "2017-10-15 00:00:00"]
