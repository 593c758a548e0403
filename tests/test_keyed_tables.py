"""Keyed tables rewrite only the parts they touch; latest states give the same facts as the history."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.temporal import latest_per_key
from tidewater.plans.deployment import Deployment
from tidewater.plans.facts import latest_rows
from tidewater.session import new_workspace
from tidewater.sources.keyed import KeyedTable
from tidewater.sources.tables import SourceSet
from tidewater.streaming.jobs import StreamTarget, _latest_lines_merge

ROWS = "order_line_id long, quantity int, last_edited_when timestamp_ntz"


def test_a_small_batch_rewrites_one_part(spark):
    target = StreamTarget(spark, new_workspace(spark, "keyed-test"), "order_line_id", ids_per_part=100)
    first = spark.range(1000).selectExpr("id AS order_line_id", "1 AS quantity", "TIMESTAMP_NTZ'2015-01-01' AS last_edited_when")
    first = first.unionByName(spark.createDataFrame([(None, 5, dt.datetime(2015, 1, 1))], ROWS))
    target.apply(0, first, _latest_lines_merge(first, "order_line_id"))
    before = target.describe(target.latest())["parts"]
    assert len(before) == 11

    def edit(quantity, day):
        return spark.createDataFrame([(250, quantity, dt.datetime(2015, 1, day))], ROWS)

    for _ in range(2):  # the second time stands for a micro-batch replayed after a crash
        target.apply(1, edit(7, 3), _latest_lines_merge(edit(7, 3), "order_line_id"))
    target.apply(2, edit(9, 2), _latest_lines_merge(edit(9, 2), "order_line_id"))
    after = target.describe(target.latest())["parts"]
    assert {part for part in after if after[part] != before[part]} == {"2"}
    rows = target.read(target.latest())
    assert rows.count() == 1001 and [r["quantity"] for r in rows.where("order_line_id = 250").collect()] == [7]
    assert target.read(target.latest(), ["2"]).count() == 100 and target.read(target.latest(), ["77"]).count() == 0
    assert len(target.versions()) == 3


def test_empty_changes_keep_every_part(spark):
    table = KeyedTable(spark, new_workspace(spark, "keyed-empty"), "order_line_id")
    none = spark.createDataFrame([], ROWS)
    table.merge("a", None, none, lambda old: none)
    assert table.read("a") is None
    one = spark.createDataFrame([(1, 1, None)], ROWS)
    table.merge("b", "a", one, lambda old: one)
    table.merge("c", "b", none, lambda old: none)
    assert table.read("c").count() == 1


def test_facts_from_latest_states_equal_those_from_history(spark, data_dir, monkeypatch):
    monkeypatch.setattr("tidewater.sources.keyed.IDS_PER_PART", 200)
    tables = ["dim_city", "dim_customer", "dim_stock_item", "dim_employee", "dim_date", "fact_order", "fact_sale"]
    sources = SourceSet(spark, f"{data_dir}/sf0.001")
    staged, direct = (
        Deployment(spark, new_workspace(spark, "states"), sources, read_staging=staged, warehouse_tables=tables)
        for staged in (True, False))
    for cutoff in ("2014-01-01", "2015-01-01", "2019-01-01"):
        staged.stage(cutoff)
        for d in (staged, direct):
            assert all(run.status == "Success" for run in d.refresh(cutoff))
        for name in ("fact_order", "fact_sale"):
            a, b = staged.table(name), direct.table(name)
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), (name, cutoff)
    state, version = staged.latest_state("order_lines", "2019-01-01")
    want = latest_per_key(staged.staged("order_lines").drop("load_date"), "order_line_id", ["last_edited_when"])
    got = state.read(version)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_batch_opens_only_parts_of_its_orders(spark, data_dir):
    d = Deployment(spark, new_workspace(spark, "window"), SourceSet(spark, f"{data_dir}/sf0.001"), staging_tables=["order_lines"])
    d.stage("2015-01-01")
    state, version = d.latest_state("order_lines", "2015-01-01")
    state = KeyedTable(spark, state.folder + "-split", "order_id", ids_per_part=20)
    lines = d.staged("order_lines")
    state.merge(version, None, lines, lambda old: lines)
    touched = state.touched(lines.where(F.col("order_id") == 60))
    assert touched == {"3"} and len(state.describe(version)["parts"]) > 5
    assert len(state.read(version, touched).inputFiles()) < len(state.read(version).inputFiles())


def test_latest_rows_come_from_the_latest_state(spark):
    edits = "order_line_id bigint, order_id bigint, last_edited_when timestamp_ntz"
    table = KeyedTable(spark, new_workspace(spark, "latest-rows"), "order_id")
    rows = spark.createDataFrame([(1, 1, None), (2, 1, None)], edits)
    table.merge("a", None, rows, lambda old: rows)

    def view(name):
        raise AssertionError("the edit history is read again")

    view.latest = lambda name: (table, "a")
    got = latest_rows(view, "order_lines", "order_line_id", ["order_line_id"], "2015-01-01")
    assert sorted(r.order_line_id for r in got.collect()) == [1, 2]
