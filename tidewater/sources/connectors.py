"""Reading and writing operational databases and other stores, and naming tables.

JDBC reads split into parallel range queries on a numeric or date column, so an
extract is read by many tasks instead of one; writes append in batches.  Other
stores (a warehouse connector, files) go through Spark's data source API with
their own options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
    **options,
) -> DataFrame:
    """Reads a table or a ``(SELECT ...)`` query; with a partition column and bounds the
    read is split into ``num_partitions`` range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    if table_or_query.lstrip().upper().startswith("SELECT"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000,
               **options) -> None:
    """Appends rows to a database table in batched inserts, one connection per task."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def read_source(spark: SparkSession, fmt: str, schema=None, path: str | None = None, **options) -> DataFrame:
    """Reads any Spark data source (a warehouse connector, Parquet, ...) with its options."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path is not None else reader.load()


def write_sink(df: DataFrame, fmt: str, path: str | None = None, mode: str = "append", **options) -> None:
    """Appends to any Spark data source sink."""
    writer = df.write.format(fmt).mode(mode)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path) if path is not None else writer.save()


def register_views(spark: SparkSession, frames: dict) -> list[str]:
    """Makes DataFrames queryable by logical name in ``spark.sql`` (with ``args=`` for cutoffs)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)


def ensure_table(spark: SparkSession, name: str, schema: str, location: str, partitioned_by=()) -> None:
    """Creates a Parquet table at a location once; a second call changes nothing."""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{parts} LOCATION '{location}'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Removes a table from the catalog if it exists (an external location keeps its files)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)
