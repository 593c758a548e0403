"""A single value changed on the way to staging fails the batch until it is staged again."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.quality import row_checksum
from tidewater.plans.deployment import STAGING, Deployment
from tidewater.session import new_workspace
from tidewater.sources.tables import SourceSet

A, B = dt.datetime(2014, 1, 1), dt.datetime(2015, 1, 1)


def test_checksum_sees_nulls_and_repeats(spark):
    def total(*rows):
        return spark.createDataFrame(rows, "a string, b string").agg(row_checksum(["a", "b"])).first()[0]

    assert total(("x", None), ("y", "z")) == total(("y", "z"), ("x", None))
    different = [total(("x", None)), total((None, "x")), total(("x", "")), total(("x", None), ("x", None)), total(("x", None), (None, None))]
    assert len(set(different)) == len(different)


def test_one_changed_value_fails_the_batch(spark, data_dir):
    sources = SourceSet(spark, f"{data_dir}/sf0.001")
    tables = ["order_lines", "city_versions"]
    d = Deployment(spark, new_workspace(spark, "compare"), sources, staging_tables=tables)
    assert {r.status for r in d.stage(A)} == {"Success"}
    window = sources["order_lines"].where((F.col("last_edited_when") > F.lit(A)) & (F.col("last_edited_when") <= F.lit(B)))
    last = window.agg(F.max("order_line_id")).first()[0]
    copies = window.where(F.col("order_line_id") == last).count()

    def damage(table, rows):  # made up for the test
        wrong = F.when(F.col("order_line_id") == last, F.col("quantity") + 1).otherwise(F.col("quantity")) if table == "order_lines" else None
        return rows if wrong is None else rows.withColumn("quantity", wrong)

    d.copy_rows = damage
    report = {r["table_name"]: r for r in d.staging_report(d.stage(B)).collect()}
    assert report["order_lines"]["status"] == "Failed" and report["city_versions"]["status"] == "Success"
    assert report["order_lines"]["missing_rows"] == report["order_lines"]["extra_rows"] == copies
    assert report["order_lines"]["source_rows"] == report["order_lines"]["staged_rows"] == window.count()
    assert d.completed(STAGING) == [A]
    d.copy_rows = lambda table, rows: rows
    assert [r.table_name for r in d.stage(B)] == ["order_lines"] and d.completed(STAGING) == [A, B]
    assert d.staged("order_lines").where(F.col("load_date") == F.lit(B)).drop("load_date").exceptAll(window).isEmpty()
