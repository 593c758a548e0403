"""Rollback across migrations and definitions, repeated batches, and checks that fail a batch."""

import pytest

from tidewater.operators import quality
from tidewater.plans import runs
from tidewater.plans.deployment import WAREHOUSE, Deployment
from tidewater.session import new_workspace, to_datetime
from tidewater.sources.tables import SALES_SOURCES, SourceSet


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_row_differences_match_repeated_rows_one_to_one(spark):
    before = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, name string")
    after = spark.createDataFrame([(1, "a"), (2, None), (3, "C"), (4, "d")], "id int, name string")
    assert tuple(quality.row_differences(before, after).first()) == (4, 4, 2, 2)
    assert tuple(quality.row_differences(before.limit(0), after).first()) == (0, 4, 0, 4)
    assert quality.row_differences(before, before.drop("name")).first().missing_rows == 3


def test_failing_rows_name_every_failed_check(spark):
    df = spark.createDataFrame([(1, 5), (None, 5), (3, None), (9, 1)], "a int, b int")
    rows = quality.failing_rows(df, {"ordered": "a <= b", "known": "a IS NOT NULL", "low": "a < 9"}, "t")
    assert sorted((r.check, r.a, r.b) for r in rows.collect()) == [("known", None, 5), ("low", 9, 1), ("ordered", 9, 1)]


def test_dimension_returns_with_its_former_definition(spark, small):
    restored = runs.customer_definition_rollback(spark, small)
    expected = runs.warehouse(spark, SourceSet(spark, small), ["dim_customer"], runs.WINDOW).table("dim_customer")
    assert "is_on_credit_hold" in restored.columns
    counts = quality.row_differences(expected, restored).first()
    assert counts.rows_before > 1 and (counts.missing_rows, counts.extra_rows) == (0, 0)


def test_staging_equals_sources_after_rollback(spark, small):
    rows = runs.staging_rollback_parity(spark, small).collect()
    assert {r.table_name for r in rows} == set(SALES_SOURCES)
    assert all(r.source_rows == r.staged_rows and r.missing_rows == r.extra_rows == 0 for r in rows)


def test_failing_rows_leave_the_batch_open(spark, small):
    d = Deployment(spark, new_workspace(spark, "failing"), SourceSet(spark, small), read_staging=False,
                   warehouse_tables=["dim_country"], row_checks={"dim_country": {"named": "country <> 'Nowhere'",
                                                                                 "even": "country_key % 2 = 0"}})
    for n in runs.WINDOW:
        d.refresh(n)
    rows = d.failing_rows("dim_country", runs.WINDOW[0]).collect()
    assert rows and {r.check for r in rows} == {"even"}
    assert d.completed(WAREHOUSE) == [to_datetime(runs.WINDOW[1])]
