"""Guarded refreshes, changed export files, inputs from a database, copies of a person's data, and anonymous figures."""

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.config import DIM_TABLE
from shoplens.operators.anonymity import PLACE, anonymous_persons, place_levels
from shoplens.plans import core, loads, reference_sql, reports
from shoplens.sinks import catalog
from shoplens.sinks.guard import LoadRefused
from shoplens.sources.tables import  read_inputs
from tests.oracle import assert_matches_sql, rows_of

HEADER = "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def exported(*ids):
    """An export with made-up orders."""
    return HEADER + "".join(f"{i},c{i},created,2018-01-0{i}T00:00:00,,,,\n" for i in ids)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_anonymous_figures_match_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_matches_sql(reports.anonymous_dimension(spark, source), reference_sql("anonymous_dimension"), source)


@pytest.mark.parametrize("k", [1, 3, 10, 10**6])
def test_every_shown_place_has_enough_persons(spark, odd_dir, k):
    dimension = core.customer_dimension(spark, odd_dir)
    found = anonymous_persons(dimension, place_levels(dimension.select(*PLACE), k)).select("place_level", *PLACE).collect()
    assert all(n >= k for n in collections.Counter(map(tuple, found)).values())
    missing = dimension.count() - len(found)
    assert missing < k and (k < 10**6 or not found)


def test_a_refused_refresh_changes_nothing(spark, small_dir):
    spark.sql(f"DROP TABLE IF EXISTS {DIM_TABLE}")
    raw = read_inputs(spark, small_dir)
    assert all(c.within_limit for c in loads.guarded_refresh(spark, raw))  # anything may follow no rows
    before = rows_of(spark.table(DIM_TABLE).collect())
    with pytest.raises(LoadRefused, match="total_revenue") as refused:
        loads.guarded_refresh(spark, raw | {"payments": raw["payments"].limit(0)})
    assert [c.measure for c in refused.value.comparisons if not c.within_limit] == ["total_revenue"]
    with pytest.raises(LoadRefused, match="persons"):
        loads.guarded_refresh(spark, raw | {"customers": raw["customers"].limit(0)})
    assert rows_of(spark.table(DIM_TABLE).collect()) == before
    loads.guarded_refresh(spark, raw | {"payments": raw["payments"].limit(0)}, limit=1)
    assert spark.table(DIM_TABLE).agg(F.sum("total_revenue")).first()[0] == 0


def test_run_reports_count_no_table_twice(spark, odd_dir, monkeypatch):
    counted, shape = {}, catalog.reports.table_shape

    def noted(df, name, rows=None):
        counted[name] = rows is None
        return shape(df, name, rows)

    monkeypatch.setattr(catalog.reports, "table_shape", noted)
    raw = read_inputs(spark, odd_dir)
    shapes = {r["table_name"]: r["rows"] for r in catalog.refresh_dimension(spark, raw).details["table_shapes"]}
    assert counted == {"shop_customers": False, "shop_orders": True, "shop_payments": True, DIM_TABLE: False}
    assert shapes == {f"shop_{name}": rows.count() for name, rows in raw.items()} | {DIM_TABLE: spark.table(DIM_TABLE).count()}


def test_export_files_are_taken_up_once(spark, tmp_path, monkeypatch):
    def run():
        done = loads.load_changed_exports(spark, f"{tmp_path}/*/x*.csv", "taken_orders")
        ids = sorted(r.order_id for r in spark.table("taken_orders").collect())
        return {r.source_file: (r.action, r.rows) for r in done.collect()}, "".join(ids)

    def deliver(name, text):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)

    deliver("a/x1.csv", exported(1, 1, 2))
    deliver("a/x2.csv", exported(3))
    assert run() == ({"x1.csv": ("loaded", 3), "x2.csv": ("loaded", 1)}, "1123")
    assert run() == ({"x1.csv": ("skipped", 3), "x2.csv": ("skipped", 1)}, "1123")
    deliver("a/x1.csv", exported(1, 2))
    os.utime(tmp_path / "a/x2.csv", (1, 1))  # delivered again, unchanged
    deliver("b/x3.csv", exported(4))
    # The rows are appended, but the run stops before it records their files.
    with monkeypatch.context() as patched:
        patched.setattr(catalog, "replace_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert "".join(sorted(r.order_id for r in spark.table("taken_orders").collect())) == "1123"
    assert run() == ({"x1.csv": ("replaced", 2), "x2.csv": ("skipped", 1), "x3.csv": ("loaded", 1)}, "1234")
    deliver("a/x1.csv", HEADER)
    assert run() == ({"x1.csv": ("replaced", 0), "x2.csv": ("skipped", 1), "x3.csv": ("skipped", 1)}, "34")


def test_a_person_gets_all_of_their_own_data(spark, odd_dir, tmp_path):
    loads.refresh_customer_dimension(spark, odd_dir)
    raw = read_inputs(spark, odd_dir)
    some = [r[0] for r in raw["customers"].join(raw["orders"], "customer_id").select("customer_unique_id").distinct().limit(3).collect()]

    def export(ids, name):
        persons = spark.createDataFrame([(i,) for i in [*ids, None, "nobody"]], "customer_unique_id string")
        return rows_of(loads.export_person_data(spark, odd_dir, persons, f"{tmp_path}/{name}").collect())

    everyone = export(some, "all")
    assert [r for r in everyone if r[0] == some[0]] == export(some[:1], "one")
    assert {r[0] for r in everyone} == set(some)
    folders = [p for p in (tmp_path / "all").iterdir() if p.is_dir()]
    assert len(folders) == 3
    handed = 0
    for folder in folders:
        lines = {p.name: [json.loads(line) for f in p.glob("*.txt") for line in f.read_text().splitlines()] for p in folder.iterdir()}
        assert len({r["customer_unique_id"] for r in lines["table_name=shop_customers"]}) == 1
        assert len(lines[f"table_name={DIM_TABLE}"]) == 1
        handed += sum(map(len, lines.values()))
    assert handed == len(everyone) + 3
