import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions.temporal import days_to_deliver, seconds_between


def test_whole_days_do_not_depend_on_the_session_time_zone(spark):
    # Made-up times around a daylight-saving switch of the chosen zone.
    rows = [
        (dt.datetime(2017, 10, 14, 23, 0), dt.datetime(2017, 10, 15, 1, 0), 0),
        (dt.datetime(2017, 10, 14, 12, 0), dt.datetime(2017, 10, 15, 12, 0), 1),
        (dt.datetime(2017, 10, 15, 12, 0), dt.datetime(2017, 10, 15, 11, 0), -1),
        (dt.datetime(2018, 2, 17, 12, 0), dt.datetime(2018, 2, 18, 11, 30), 0),
        (dt.datetime(2018, 2, 17, 12, 0), None, None),
    ]
    df = spark.createDataFrame(rows, "start timestamp_ntz, stop timestamp_ntz, want long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(days_to_deliver("start", "stop").alias("d"), "want").collect()
            assert [r.d for r in got] == [r.want for r in got], zone
            secs = df.select(seconds_between("start", "stop").alias("s")).collect()
            assert secs[0].s == 7200.0 and secs[1].s == 86400.0, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_fractional_seconds_are_exact(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 0, 0, 0, 250000), dt.datetime(2018, 1, 2, 0, 0, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    row = df.select(seconds_between("a", "b").alias("s"), days_to_deliver("a", "b").alias("d")).first()
    assert row.s == 86399.75 and row.d == 0
    assert df.select(F.lit(1)).count() == 1
