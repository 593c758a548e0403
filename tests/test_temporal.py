import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.temporal import as_of, changed_in_window, extract_edits, latest_edit

L, N = dt.datetime(2014, 1, 1), dt.datetime(2015, 1, 1)
US = dt.timedelta(microseconds=1)
OPEN = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)


def versions(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")


def test_window_bounds(spark):
    df = spark.createDataFrame([(1, L), (2, L + US), (3, N), (4, N + US)], "id bigint, last_edited_when timestamp_ntz")
    assert sorted(r.id for r in extract_edits(df, L, N).collect()) == [2, 3]


def test_version_ending_at_instant_loses_to_successor(spark):
    df = versions(spark, [(1, "old", L, N), (1, "new", N, OPEN)])
    assert [r.name for r in as_of(df, "id", N).collect()] == ["new"]
    assert sorted(r.name for r in as_of(df, "id", N, dedupe=False).collect()) == ["new", "old"]


def test_zero_length_version_deleted_entity_and_copies(spark):
    df = versions(spark, [
        (1, "zero", N, N), (1, "after", N, OPEN),
        (2, "gone", L, N - US),
        (3, "copy", L, OPEN), (3, "copy", L, OPEN),
        (4, None, L, OPEN),  # a NULL attribute survives
    ])
    got = {r.id: r.name for r in as_of(df, "id", N).collect()}
    assert got == {1: "after", 3: "copy", 4: None}


def test_changed_in_window_keeps_only_latest_in_window(spark):
    df = versions(spark, [(1, "a", L - US, L + US), (1, "b", L + US, N - US), (1, "c", N - US, OPEN),
                          (2, "x", L - US, OPEN)])
    assert [(r.id, r.name) for r in changed_in_window(df, "id", L, N).collect()] == [(1, "c")]


def test_latest_edit_ignores_later_rows_and_file_order(spark):
    df = spark.createDataFrame(
        [(1, 5, N + US), (1, 3, L), (1, 4, L + US), (1, 4, L + US), (2, 9, N)],
        "id bigint, qty int, last_edited_when timestamp_ntz")
    got = sorted((r.id, r.qty) for r in latest_edit(df, "id", N).collect())
    assert got == [(1, 4), (2, 9)]
    assert latest_edit(df, "id", N).filter(F.col("id") == 1).count() == 1


def test_union_versions_then_as_of(spark):
    from tidewater.operators.temporal import union_versions

    current = versions(spark, [(1, "new", N, OPEN)])
    archive = versions(spark, [(1, "old", L, N), (1, "new", N, OPEN)])
    assert union_versions(current, archive).count() == 3
    assert union_versions(current, archive, distinct=True).count() == 2
    assert [r.name for r in as_of(union_versions(current, archive), "id", N).collect()] == ["new"]
