import os

import pytest
from pyspark.sql import functions as F
from shoplens.plans import core, reports
from shoplens.sources.tables import read_input


def rank_ok(values, v, q, slack):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + slack and at_or_below >= q * n - slack


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_distinct_persons_within_error(spark, medium_dir, odd_dir, which):
    source = medium_dir if which == "medium" else odd_dir
    got = {r.customer_state: r.persons_estimate for r in reports.approx_distinct_persons_by_state(spark, source).collect()}
    located = read_input(spark, source, "orders").select("customer_id").join(
        core.account_locations(spark, source).select("customer_id", "customer_unique_id", "customer_state"), "customer_id"
    )
    exact = {r.customer_state: r.n for r in located.groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= max(0.05 * n, 2), (state, got[state], n)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_delivery_quantiles_hold_their_rank_bounds(spark, medium_dir, odd_dir, which):
    source = medium_dir if which == "medium" else odd_dir
    got = reports.approx_delivery_quantiles(spark, source).collect()
    rows = core.delivered_orders(spark, source).where(F.col("days_to_deliver").isNotNull()).join(
        core.account_locations(spark, source).select("customer_id", "customer_state"), "customer_id", "left"
    )
    groups = {}
    for r in rows.select("customer_state", "days_to_deliver").collect():
        groups.setdefault(r.customer_state, []).append(r.days_to_deliver)
    assert {r.customer_state for r in got} == set(groups)
    for r in got:
        values = groups[r.customer_state]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            assert rank_ok(values, v, q, 0.01 * len(values)), (r, q)


def test_order_value_deciles_hold_their_rank_bounds(spark, medium_dir):
    got = reports.approx_order_value_quantiles(spark, medium_dir).orderBy("q").collect()
    values = [r.order_value for r in core.order_values(spark, medium_dir).collect()]
    assert [r.q for r in got] == [pytest.approx(0.1 * i) for i in range(1, 10)]
    assert [r.value for r in got] == sorted(r.value for r in got)
    for r in got:
        assert rank_ok(values, r.value, r.q, 0.005 * len(values)), r
