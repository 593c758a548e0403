"""Streaming jobs stopped and restarted on the same checkpoint lose and repeat nothing."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidewater.operators.temporal import latest_per_key
from tidewater.streaming import jobs


def _split(source, folder, parts, first=0):
    table = pq.read_table(f"{source}/order_lines.parquet")
    n = table.num_rows
    for i, (start, stop) in enumerate(parts, start=first):
        pq.write_table(table.slice(int(n * start), int(n * stop) - int(n * start)), f"{folder}/order_lines-{i}.parquet")


def test_stage_stream_restart_exactly_once(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    incoming, root = tempfile.mkdtemp(prefix="tw-in-"), tempfile.mkdtemp(prefix="tw-out-")
    _split(source, incoming, [(0, 0.4), (0.4, 0.7)])
    first = jobs.stage_order_lines_stream(spark, incoming, root).count()
    _split(source, incoming, [(0.7, 1.0)], first=2)
    staged = jobs.stage_order_lines_stream(spark, incoming, root).drop("ingested_at")
    original = spark.read.parquet(f"{source}/order_lines.parquet")
    assert 0 < first < staged.count()
    assert staged.exceptAll(original).count() == 0 and original.exceptAll(staged).count() == 0


def test_latest_state_independent_of_arrival(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    incoming, root = tempfile.mkdtemp(prefix="tw-in-"), tempfile.mkdtemp(prefix="tw-out-")
    # the end of the extract (late rows with old stamps) arrives first
    _split(source, incoming, [(0.8, 1.0), (0.0, 0.5), (0.5, 0.8)])
    got = jobs.latest_line_state_stream(spark, incoming, root)
    original = spark.read.parquet(f"{source}/order_lines.parquet")
    expected = latest_per_key(original, "order_line_id", ["last_edited_when"])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.groupBy("order_line_id").count().filter(F.col("count") > 1).count() == 0


def test_hourly_value_counts_copies_once(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    incoming, root = tempfile.mkdtemp(prefix="tw-in-"), tempfile.mkdtemp(prefix="tw-out-")
    table = pq.read_table(f"{source}/order_lines.parquet")
    # the first rows are made to arrive twice
    pq.write_table(pa.concat_tables([table, table.slice(0, 100)]), f"{incoming}/order_lines-0.parquet")
    got = {r["hour_start"]: (r["lines"], r["order_value"])
           for r in jobs.hourly_order_value_stream(spark, incoming, root).collect()}
    edits = spark.read.parquet(f"{source}/order_lines.parquet").dropDuplicates(["order_line_id", "last_edited_when"])
    value = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"))
    hours = edits.groupBy(F.date_trunc("hour", "last_edited_when").cast("timestamp_ntz").alias("hour")).agg(
        F.count("*").alias("lines"), F.sum(value).cast("decimal(28,2)").alias("value")).orderBy("hour").collect()
    # only the last hours may still wait for the watermark
    closed = hours[:-3]
    assert {r["hour"] for r in closed} <= got.keys() <= {r["hour"] for r in hours}
    assert all(got[r["hour"]] == (r["lines"], r["value"]) for r in hours if r["hour"] in got)


def _in_parts(spark, data_dir):
    """A folder with one extract of four part files, the newest edits first."""
    incoming = tempfile.mkdtemp(prefix="tw-in-")
    original = spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet")
    original.repartitionByRange(4, F.desc("last_edited_when")).write.parquet(f"{incoming}/order_lines.parquet")
    return incoming, original


def test_extract_in_part_files_is_staged_whole(spark, data_dir):
    incoming, original = _in_parts(spark, data_dir)
    staged = jobs.stage_order_lines_stream(spark, incoming)
    assert staged.select("ingested_at").distinct().count() == 1
    staged = staged.drop("ingested_at")
    assert staged.exceptAll(original).count() == 0 and original.exceptAll(staged).count() == 0


def test_part_files_of_another_table_are_left_alone(spark, data_dir):
    incoming, original = _in_parts(spark, data_dir)
    lines = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines.parquet")
    lines.repartition(3).write.parquet(f"{incoming}/invoice_lines.parquet")
    out = tempfile.mkdtemp(prefix="tw-out-")
    stream = jobs.line_stream(spark, incoming, "invoice_lines").writeStream.format("parquet")
    stream.option("checkpointLocation", f"{out}/state").trigger(availableNow=True).start(f"{out}/lines").awaitTermination()
    assert spark.read.parquet(f"{out}/lines").count() == lines.count()


def test_latest_state_of_an_extract_in_part_files(spark, data_dir):
    incoming, original = _in_parts(spark, data_dir)
    latest = jobs.latest_line_state_stream(spark, incoming)
    assert latest.exceptAll(latest_per_key(original, "order_line_id", ["last_edited_when"])).count() == 0
    assert latest.count() == original.select("order_line_id").distinct().count()


def test_no_part_file_of_an_extract_is_late(spark, data_dir):
    incoming, original = _in_parts(spark, data_dir)
    hours = jobs.hourly_order_value_stream(spark, incoming)
    edits = original.select("order_line_id", "last_edited_when").distinct().count()
    assert edits * 0.9 < hours.agg(F.sum("lines")).first()[0] <= edits
