"""Facts, placeholders, erasure, changes between versions, and CSV files that differ in their headers."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoplens.config import DEMAND_TABLE, DIM_REJECTS_TABLE, DIM_TABLE, FACTS_ALONE_TABLE, FACTS_TABLE
from shoplens.functions.hashing import mask_id
from shoplens.operators.changes import apply_changes, table_changes
from shoplens.operators.cleaning import account_locations
from shoplens.operators.demand import forecast_demand, weekly_orders
from shoplens.plans import core, loads, reference_sql, reports
from shoplens.schemas import DIMENSION_COLUMNS
from shoplens.sinks import catalog
from shoplens.sources.csv import infer_csv_types, read_csv
from shoplens.sources.tables import read_inputs
from tests.oracle import assert_matches_sql, duck, rows_of

VALUES = DIMENSION_COLUMNS[1:11]


@pytest.fixture(params=["medium", "odd"])
def source(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


@pytest.fixture
def loaded(spark, source):
    spark.sql(f"DROP TABLE IF EXISTS {DIM_TABLE}")
    loads.refresh_customer_dimension(spark, source)
    return source


def write(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    write(tmp_path, "a/x_1.csv", 'Order Id,Note\n1,"a,\nb"\nNote,Order Id\n')
    write(tmp_path, "b/x_2.csv", "note,order_id\nthere,2\n,NA\n")
    write(tmp_path, "b/x_2.csv.bak", "note,order_id\nnot an export,3\n")
    found = read_csv(spark, f"{tmp_path}/*/x_*.csv")
    assert sorted(map(tuple, found.collect())) == [("1", "a,\nb"), ("2", "there"), ("NA", None), ("Note", "Order Id")]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, f"{tmp_path}/*/y_*.csv")


def test_csv_parts_continue_the_headed_part_of_their_folder(spark, tmp_path):
    write(tmp_path, "one/part-0.csv", "a,b\n1,2\n")
    write(tmp_path, "one/part-1.csv", "3,4\n")
    write(tmp_path, "two/part-0.csv", "b,a\n6,5\n")
    write(tmp_path, "two/part-1.csv", "8,7\n")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/*").collect())) == [("1", "2"), ("3", "4"), ("5", "6"), ("7", "8")]
    write(tmp_path, "zoo/part-0.csv", "c,a\n0,0\n")
    with pytest.raises(ValueError, match="no header"):
        read_csv(spark, f"{tmp_path}/*")


def test_types_are_inferred_from_every_value_of_all_files(spark, tmp_path):
    columns = {
        "flag": ["True", "false", "NA"], "whole": ["+1", "", "-0007"], "wide": ["1", "9223372036854775808", ""],
        "real": [".5", "1e3", "-2."], "text": ["1", "2", "1 "], "mixed": ["true", "1", ""], "none": ["", "NaN", "null"], "at": ["", "2020-01-01T00:00:00", ""],
    }
    for k, row in enumerate(zip(*columns.values())):
        write(tmp_path, f"{k}.csv", "\n".join([",".join(columns), ",".join(row), ""]))
    schema, missing = infer_csv_types(spark, str(tmp_path), times=["at"])
    types = ["boolean", "bigint", "double", "double", "string", "string", "string", "timestamp_ntz"]
    assert [(f.name, f.dataType.simpleString()) for f in schema] == list(zip(columns, types))
    assert missing == {"flag": 1, "whole": 1, "wide": 1, "real": 0, "text": 0, "mixed": 1, "none": 3, "at": 2}
    first = read_csv(spark, f"{tmp_path}/0.csv", schema).first()
    assert (first.flag, first.whole, first.real, first.none, first["at"]) == (True, 1, 0.5, None, None)


def test_inputs_can_be_a_pattern(spark, medium_dir, small_dir):
    both = core.extract_sources(spark, f"{os.path.dirname(medium_dir)}/sf0.0*1").collect()
    parts = [core.extract_sources(spark, folder).collect() for folder in (medium_dir, small_dir)]
    assert [r.rows for r in both] == [a.rows + b.rows for a, b in zip(*parts)]


def test_facts_match_sql_and_replace_earlier_ones(spark, loaded):
    loads.load_order_facts(spark, loaded)
    facts = loads.load_order_facts(spark, loaded)
    assert_matches_sql(facts, reference_sql("load_order_facts"), loaded)
    keys = {r.customer_key for r in spark.table(DIM_TABLE).select("customer_key").collect()}
    alone = {r.order_id for r in facts.collect() if r.customer_key not in keys}
    assert {r.order_id for r in spark.table(FACTS_ALONE_TABLE).collect()} == alone and alone
    assert spark.catalog.tableExists(FACTS_TABLE)


@pytest.mark.parametrize("name", ["standard_cities", "instalment_receipts", "parcels_in_transit"])
def test_reports_match_sql(spark, source, name):
    assert_matches_sql(getattr(reports, name)(spark, source), reference_sql(name), source)


def test_repurchase_curve_matches_sql(spark, source):
    """The shares are products of many factors, so their last digits depend on the order of multiplication."""
    found = sorted(map(tuple, reports.repurchase_curve(spark, source).collect()))
    want = sorted(duck(source).sql(reference_sql("repurchase_curve")).fetchall())
    assert [row[:3] for row in found] == [row[:3] for row in want]
    shares = [row[3] for row in found]
    assert shares == pytest.approx([row[3] for row in want], rel=1e-10) and shares == sorted(shares)


def test_placeholders_take_the_tables_defaults_once(spark, loaded):
    before = rows_of(spark.table(DIM_TABLE).collect())
    after = rows_of(loads.add_placeholder_members(spark, loaded).collect())
    assert rows_of(loads.add_placeholder_members(spark, loaded).collect()) == after
    added = [row for row in after if row not in set(before)]
    assert len(added) == len(after) - len(before) > 0
    assert all(row[1:] == (None, None, None, 0, 0.0, 0.0, *[None] * 6) for row in added)
    raw = read_inputs(spark, loaded)
    accounts = {r[0] for r in raw["orders"].select("customer_id").collect()} - {r[0] for r in raw["customers"].select("customer_id").collect()} - {None}
    keys = spark.createDataFrame([(a,) for a in accounts], "id string").select(mask_id("id")).collect()
    assert {row[0] for row in added} == {r[0] for r in keys} - {row[0] for row in before}
    with pytest.raises(ValueError, match="unknown columns"):
        catalog.append_with_defaults(spark, spark.range(1), DIM_TABLE)


def test_changes_lead_from_the_old_version_to_the_new(spark, loaded):
    after = spark.table(DIM_TABLE)
    gone = after.limit(1).withColumn("customer_key", F.lit("gone-person"))
    before = core.dimension_as_of(spark, loaded, "2018-01-01").join(after, "customer_key", "left_semi").where("total_orders > 0").unionByName(gone)
    changes = table_changes(before, after, "customer_key", VALUES).cache()
    assert {r.change for r in changes.select("change").distinct().collect()} == {"insert", "update", "delete"}
    assert [(r.customer_key, r.customer_segment) for r in changes.where("change = 'delete'").collect()] == [("gone-person", None)]
    assert rows_of(apply_changes(before, changes, "customer_key", VALUES).collect()) == rows_of(after.select("customer_key", *VALUES).collect())
    assert table_changes(after, after, "customer_key", VALUES).isEmpty()
    old, new = {r.customer_key: r for r in before.collect()}, {r.customer_key: r for r in after.collect()}
    for row in changes.where("change = 'update'").collect():
        assert row.changed_columns == ",".join(c for c in VALUES if old[row.customer_key][c] != new[row.customer_key][c])


def test_a_merge_keeps_the_rejects_of_other_persons(spark, medium_dir):
    spark.sql(f"DROP TABLE IF EXISTS {DIM_TABLE}")
    table = loads.refresh_customer_dimension(spark, medium_dir)
    first, second = (r.customer_key for r in table.orderBy("customer_key").limit(2).collect())
    # Made up for this test: both persons were rejected before, and a new row for the first one is too long.
    marked = table.where(F.col("customer_key").isin(first, second)).select("*", F.lit("earlier").alias("rule"), F.lit(1).alias("value_length"))
    catalog.replace_table(spark, marked, DIM_REJECTS_TABLE)
    catalog.upsert_dimension(spark, catalog.plain_dimension(table).where(F.col("customer_key") == first).withColumn("zip_code", F.lit("0" * 11)))
    left = {(r.customer_key, r.rule) for r in spark.table(DIM_REJECTS_TABLE).collect()}
    assert (second, "earlier") in left and (first, "earlier") not in left and {key for key, _ in left} == {first, second}


def test_erased_persons_leave_no_trace(spark, loaded, tmp_path):
    raw = read_inputs(spark, loaded)
    persons = raw["customers"].where(F.sha2("customer_unique_id", 256).startswith("0")).select("customer_unique_id")
    keys = persons.select(mask_id("customer_unique_id").alias("customer_key"))
    rejects = spark.table(DIM_TABLE).join(keys, "customer_key", "left_semi").limit(1).select("*", F.lit("made up for this test").alias("rule"), F.lit(1).alias("value_length"))
    catalog.replace_table(spark, rejects, DIM_REJECTS_TABLE)
    report = {r.table_name: r for r in loads.erase_persons(spark, loaded, persons, str(tmp_path)).collect()}

    for folder in (tmp_path, tmp_path / "again"):
        raw["payments"].write.parquet(f"{folder}/shop_payments.parquet")
    left = read_inputs(spark, str(tmp_path))
    assert left["customers"].join(persons, "customer_unique_id").isEmpty()
    assert all(spark.table(t).join(keys, "customer_key").isEmpty() for t in (DIM_TABLE, DIM_REJECTS_TABLE))
    assert catalog.earlier_versions(spark, DIM_TABLE) == []
    for name, table in (("customers", "shop_customers"), ("orders", "shop_orders")):
        assert (report[table].rows_before, report[table].rows_after) == (raw[name].count(), left[name].count())
    known = {r[0] for r in left["customers"].select("customer_id").collect()}
    erased = {r[0] for r in raw["customers"].select("customer_id").collect()} - known
    assert report["shop_orders"].rows_blanked == raw["orders"].where(F.col("customer_id").isin(*erased)).count() > 0
    assert not erased & {r[0] for r in left["orders"].select("customer_id").collect()}

    stamp = DIMENSION_COLUMNS.index("etl_loaded_at")
    dimension = [row[:stamp] for row in rows_of(spark.table(DIM_TABLE).collect())]
    again = loads.erase_persons(spark, str(tmp_path), persons, str(tmp_path / "again")).collect()
    assert all((r.rows_deleted, r.rows_blanked) == (0, 0) for r in again)
    assert [row[:stamp] for row in rows_of(loads.refresh_customer_dimension(spark, str(tmp_path)).collect())] == dimension


def test_an_erasure_computes_its_list_once(spark, small_dir, tmp_path):
    """Missing, repeated and unknown ids are among the listed ones."""
    loads.refresh_customer_dimension(spark, small_dir)
    customers = read_inputs(spark, small_dir)["customers"]
    person = customers.first().customer_unique_id

    def note(batches):
        for batch in batches:
            with open(tmp_path / "computed", "a") as out:
                out.write("x" * len(batch))
            yield batch

    listed = spark.createDataFrame([(person,), (person,), (None,), ("nobody",)], "customer_unique_id string")
    report = {r.table_name: r for r in loads.erase_persons(spark, small_dir, listed.mapInPandas(note, listed.schema), f"{tmp_path}/erased").collect()}
    assert (tmp_path / "computed").read_text() == "xxxx"
    assert report["shop_customers"].rows_deleted == customers.where(F.col("customer_unique_id") == person).count()
    assert report["shop_orders"].rows_before == report["shop_orders"].rows_after == read_inputs(spark, small_dir)["orders"].count()
    assert report[DIM_TABLE].rows_deleted == 1


def test_forecast_beats_last_years_weeks(spark, large_dir):
    rows = loads.weekly_demand_forecast(spark, large_dir).collect()
    raw = read_inputs(spark, large_dir)
    history = {(r.week, r.customer_state): r.orders for r in weekly_orders(raw["orders"], account_locations(raw["customers"])).collect()}
    assert all(r.actual_orders == history.get((r.week, r.customer_state), 0) and r.predicted_orders >= 0 for r in rows)
    year = dt.timedelta(weeks=52)
    missed = sum(abs(r.predicted_orders - r.actual_orders) for r in rows)
    assert missed <= 0.9 * sum(abs(history.get((r.week - year, r.customer_state), 0) - r.actual_orders) for r in rows)
    ahead = {r.week for r in spark.table(DEMAND_TABLE).collect()}
    assert len(ahead) == len({r.week for r in rows}) == 8 and min(ahead) == max(r.week for r in rows) + dt.timedelta(weeks=1)


def test_forecast_follows_the_trend_and_each_states_share(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(monday + dt.timedelta(weeks=k), state, n * (10 + k)) for k in range(30) for state, n in (("A", 3), (None, 1))]
    rows += [(monday, "gone", 5)]
    found = forecast_demand(spark.createDataFrame(rows, "week date, customer_state string, orders long"), monday + dt.timedelta(weeks=30), 2)
    got = {(r.week, r.customer_state): r.predicted_orders for r in found.collect()}
    weeks = [monday + dt.timedelta(weeks=k) for k in (30, 31)]
    assert got == pytest.approx({(w, s): n * (40 + k) for k, w in enumerate(weeks) for s, n in (("A", 3), (None, 1), ("gone", 0))})


def test_a_merge_computes_its_updates_once(spark, small_dir, tmp_path):
    table = loads.refresh_customer_dimension(spark, small_dir)
    before = rows_of(table.collect())
    updates = catalog.plain_dimension(table.limit(3))

    def note(batches):
        for batch in batches:
            with open(tmp_path / "computed", "a") as out:
                out.write("x" * len(batch))
            yield batch

    catalog.upsert_dimension(spark, updates.mapInPandas(note, updates.schema))
    assert (tmp_path / "computed").read_text() == "xxx"
    assert rows_of(spark.table(DIM_TABLE).collect()) == before


def test_a_merge_stages_only_its_updates(spark, small_dir, monkeypatch):
    table, staged, stage = loads.refresh_customer_dimension(spark, small_dir), [], catalog.stage

    def counted(*args):
        copy = stage(*args)
        staged.append(copy[0].count())
        return copy

    monkeypatch.setattr(catalog, "stage", counted)
    catalog.upsert_dimension(spark, catalog.plain_dimension(table.limit(3)))
    assert max(staged) == 3 < spark.table(DIM_TABLE).count()


def test_a_merge_sets_aside_what_was_appended_unchecked(spark, small_dir):
    """Rows that repeat a key or lack one, in the table and in the updates. An update replaces all rows of its key."""
    rows = catalog.plain_dimension(loads.refresh_customer_dimension(spark, small_dir)).orderBy("customer_key").limit(6).collect()
    keys = [row.customer_key for row in rows]
    known = spark.createDataFrame([*rows, rows[0], rows[1]], spark.table(DIM_TABLE).schema)
    lacking = known.limit(1).withColumn("customer_key", F.lit(None).cast("string"))
    catalog.replace_table(spark, known.unionByName(lacking), DIM_TABLE)
    catalog.replace_table(spark, spark.table(DIM_REJECTS_TABLE).limit(0), DIM_REJECTS_TABLE)
    updates = spark.createDataFrame([rows[1], rows[2], rows[2]], known.schema)
    report = catalog.upsert_dimension(spark, updates.unionByName(lacking))
    assert sorted(r.customer_key for r in spark.table(DIM_TABLE).collect()) == sorted([keys[1], *keys[3:]])
    found = sorted((r.customer_key or "", r.rule) for r in spark.table(DIM_REJECTS_TABLE).collect())
    assert found == sorted([(keys[0], "duplicate_key")] * 2 + [(keys[2], "duplicate_key")] * 2 + [("", "null_key")] * 2)
    assert (report.rows_written, report.rows_rejected) == (4, 6)


def test_a_merge_fills_an_empty_table(spark, small_dir):
    rows = catalog.plain_dimension(loads.refresh_customer_dimension(spark, small_dir)).limit(4).collect()
    catalog.truncate_table(spark)
    updates = spark.createDataFrame(rows, spark.table(DIM_TABLE).schema)
    assert catalog.upsert_dimension(spark, updates.limit(0)).rows_written == 0
    assert catalog.upsert_dimension(spark, updates).rows_written == spark.table(DIM_TABLE).count() == 4
