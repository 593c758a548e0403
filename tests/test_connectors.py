import datetime as dt
import uuid

from pyspark.sql import functions as F

from tidewater.operators.history import TABLE_LEDGER, purge_uncommitted
from tidewater.sources import connectors


def test_jdbc_round_trip_with_parallel_ranges(spark):
    # an in-process embedded database, private to this test
    url = f"jdbc:derby:memory:tw{uuid.uuid4().hex[:8]};create=true"
    rows = spark.range(1, 1001).select(F.col("id"), (F.col("id") * 2).alias("v"))
    connectors.write_jdbc(rows, url, "ITEMS", mode="overwrite", driver="org.apache.derby.jdbc.EmbeddedDriver")
    back = connectors.read_jdbc(spark, url, "ITEMS", partition_column="ID", lower_bound=1, upper_bound=1000,
                                num_partitions=4, driver="org.apache.derby.jdbc.EmbeddedDriver")
    assert back.rdd.getNumPartitions() == 4
    assert back.agg(F.count("*"), F.sum("V")).first() == (1000, 1001000)


def test_register_views(spark):
    names = connectors.register_views(spark, {"tw_numbers": spark.range(5)})
    assert names == ["tw_numbers"] and spark.sql("SELECT count(*) FROM tw_numbers").first()[0] == 5


def test_purge_uncommitted(spark):
    a, b, c = dt.datetime(2014, 1, 1), dt.datetime(2015, 1, 1), dt.datetime(2019, 1, 1)
    staged = spark.createDataFrame([(1, a), (2, b), (3, c)], "id bigint, load_date timestamp_ntz")
    ledger = spark.createDataFrame(
        [("t", "staging", a, None, "Success", a, "[]", 1, 0, 0, 1, None),
         ("t", "staging", b, a, "Failed", b, "[]", 1, 0, 0, 1, None)], TABLE_LEDGER)
    assert [r.id for r in purge_uncommitted(staged, ledger, "t", dt.datetime(2012, 12, 1)).collect()] == [1]
    empty = ledger.filter(F.lit(False))
    assert purge_uncommitted(staged, empty, "t", dt.datetime(2012, 12, 1)).count() == 0
