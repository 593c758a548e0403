import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.keys import sequence_numbers
from tidewater.operators.merge import upsert

A, B = dt.datetime(2014, 1, 1), dt.datetime(2015, 1, 1)


def test_new_keys_follow_max_and_natural_order(spark):
    target = spark.createDataFrame(
        [(0, 0, "Unknown", A, None), (3, 20, "t", A, None), (7, 5, "s", A, None)],
        "k bigint, id bigint, name string, load_date timestamp_ntz, last_load_date timestamp_ntz")
    changes = spark.createDataFrame([(30, "c"), (20, "t2"), (10, "a")], "id bigint, name string")
    table = upsert(target, changes, "k", ["id"], B).table
    got = {r.id: (r.k, r.name, r.load_date, r.last_load_date) for r in table.collect()}
    assert got[10][0] == 8 and got[30][0] == 9
    assert got[20] == (3, "t2", B, A)
    assert got[5] == (7, "s", A, None)
    assert got[0][0] == 0


def test_unknown_member_added_once_with_lineage(spark):
    unknown = spark.createDataFrame([(0, 0, "Unknown")], "k bigint, id bigint, name string")
    first = upsert(None, spark.createDataFrame([(1, "x")], "id bigint, name string"), "k", ["id"], A,
                   unknown_member=unknown).table.cache()
    second = upsert(first, spark.createDataFrame([(1, "y")], "id bigint, name string"), "k", ["id"], B,
                    unknown_member=unknown).table
    rows = {r.id: r for r in second.collect()}
    assert len([r for r in rows.values() if r.k == 0]) == 1
    assert (rows[1].k, rows[1].name, rows[1].load_date, rows[1].last_load_date) == (1, "y", B, A)


def test_sequence_numbers_are_gap_free_and_ordered(spark):
    df = spark.range(0, 500).selectExpr("id * 7 % 500 AS v").repartition(7)
    got = sorted((r.seq, r.v) for r in sequence_numbers(df, ["v"], 100, "seq").collect())
    assert [s for s, _ in got] == list(range(101, 601))
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_a_change_set_is_written_once(spark):
    target = spark.createDataFrame(
        [(1, 40, "a", A, None), (2, 10, "b", A, None)],
        "k bigint, id bigint, name string, load_date timestamp_ntz, last_load_date timestamp_ntz")
    changes = spark.range(0, 100, 5).selectExpr("id", "'x' AS name").repartition(7)
    written = upsert(target, changes, "k", ["id"], B).written
    keys = {r.id: r.k for r in written.collect()}
    new = [i for i in range(0, 100, 5) if i not in (10, 40)]
    assert keys == {40: 1, 10: 2} | {i: k for k, i in enumerate(new, 3)}
    assert len({file.rsplit("/", 1)[0] for file in written.inputFiles()}) == 1


def test_null_safe_match_keeps_both_sides(spark):
    target = spark.createDataFrame(
        [(1, 5, None, "c", A, None), (2, None, 5, "s", A, None)],
        "k bigint, c bigint, s bigint, v string, load_date timestamp_ntz, last_load_date timestamp_ntz")
    changes = spark.createDataFrame([(5, None, "c2")], "c bigint, s bigint, v string")
    rows = {r.k: r.v for r in upsert(target, changes, "k", ["c", "s"], B, null_safe=True).table.collect()}
    assert rows == {1: "c2", 2: "s"}


def test_small_change_sets_take_few_tasks(spark):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64")
    try:
        changes = spark.range(100).selectExpr("id % 10 AS id", "'x' AS name").groupBy("id").agg(F.max("name").alias("name"))
        written = upsert(None, changes, "k", ["id"], A).written
        assert written.rdd.getNumPartitions() < 64
        assert sorted(r.k for r in written.collect()) == list(range(1, 11))
    finally:
        spark.conf.set(setting, before)
