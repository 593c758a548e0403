from tidewater.operators import quality


def test_unique_counts_values_with_null_as_value(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "v bigint")
    assert quality.unique(df, ["v"], "t").first().error_count == 2


def test_relationship_ignores_null_children_and_parents(spark):
    child = spark.createDataFrame([(1,), (9,), (None,)], "p bigint")
    parent = spark.createDataFrame([(1,), (None,)], "id bigint")
    assert quality.relationship(child, "p", parent, "id", "t").first().error_count == 1


def test_reconcile_null_safe(spark):
    actual = spark.createDataFrame([(1, "a"), (2, "x"), (3, None), (4, "d")], "id bigint, v string")
    expected = spark.createDataFrame([(1, "a"), (2, "y"), (3, "c"), (5, "e")], "id bigint, v string")
    assert quality.reconcile(actual, expected, ["id"], ["v"]).count() == 4
    assert quality.reconcile(actual, expected, ["id"], ["v"], null_safe=False).count() == 3


def test_not_null_and_expression(spark):
    df = spark.createDataFrame([(1, 2, 3), (None, 2, 4), (1, None, 5)], "a int, b int, c int")
    nn = {r.column_name: r.error_count for r in quality.not_null(df, ["a", "b", "c"], "t").collect()}
    assert nn == {"a": 1, "b": 1, "c": 0}
    assert quality.equals_expression(df, {"c": "a + b"}, "t").first().error_count == 0


def test_column_absent(spark):
    df = spark.createDataFrame([(1, True), (2, False)], "id int, IsOnCreditHold boolean")
    assert quality.column_absent(df, "isoncredithold", "t").first().error_count == 2
    assert quality.column_absent(df.drop("IsOnCreditHold"), "isoncredithold", "t").first().error_count == 0


def test_unique_against_counts_collisions_with_earlier_rows(spark):
    import datetime as dt

    a, b = dt.datetime(2014, 1, 1), dt.datetime(2015, 1, 1)
    table = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b), (3, b), (None, b), (None, b)],
                                  "k bigint, load_date timestamp_ntz")
    batch = table.filter(table.load_date == b)
    assert quality.unique_against(batch, table, ["k"], "t").first().error_count == 3
