"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_workspace

#: Rows that one Arrow batch hands to Python, so that a run of long texts still fits in a worker.
ARROW_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def arrow_rows(spark: SparkSession, rows: int = ARROW_ROWS):
    """Jobs started inside hand at most ``rows`` rows at a time to Python workers."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` below the shared folder and returns the written table.

    The lineage ends there: whatever reads the result neither repeats the work nor depends
    on the executors that did it.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    with arrow_rows(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(column: str, buckets: int):
    """CRC-32 of an id's decimal text modulo ``buckets``; null ids fall into no fold."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % buckets


def sampled(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of a stored table, or all if it has no more.

    Each row is drawn by itself, so nothing is sorted or gathered in one task.
    """
    share = rows / max(rows, df.count())
    return df if share == 1 else df.sample(share, seed=7)
