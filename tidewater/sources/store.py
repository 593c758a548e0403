"""Immutable Parquet table versions and small versioned ledgers under one root.

Nothing is overwritten or deleted.  A batch writes its result to a fresh folder;
the table ledger row that records the batch names that folder, which publishes
it.  A staged table is the union of the folders its successful ledger rows name;
a warehouse table is the folder (or, for a month-partitioned fact, the manifest of
month folders) of its latest successful row.  Rolling back or retrying therefore
only changes which folders the ledgers name.  Ledgers are tiny (one row per table
and batch); each change writes the whole ledger as the next numbered version.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import label, new_workspace


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file atomically: a temporary name in the same folder, then a rename."""
    fs, target = _hadoop_path(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not fs.rename(tmp, target):
        raise RuntimeError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate table below the shared folder and returns the written table.

    It is computed once, in as many tasks as its size calls for; a cached table would keep one
    partition for every shuffle partition, however small."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"


def manifest(location: str | None) -> dict:
    """Month -> folder of a partitioned version (empty for a single-folder version)."""
    if location and location.startswith("{"):
        return json.loads(location)
    return {}


def folders(location) -> list[str]:
    if isinstance(location, (list, tuple)):
        return list(location)
    if location.startswith("{"):
        return sorted(json.loads(location).values())
    return [location]


class Store:
    """Root folder of one warehouse deployment: staging, warehouse and ledgers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_location(self, layer: str, table: str, cutoff) -> str:
        return f"{self.root}/{layer}/{table}/{label(cutoff)}-{uuid.uuid4().hex[:10]}"

    def write(self, df: DataFrame, layer: str, table: str, cutoff) -> str:
        """Writes a table version or staged batch to a fresh folder and returns it."""
        location = self.new_location(layer, table, cutoff)
        df.write.mode("errorifexists").parquet(location)
        return location

    def write_partitioned(self, df: DataFrame, layer: str, table: str, cutoff, date_column: str) -> dict:
        """Writes rows grouped by the month of ``date_column``; returns month -> folder."""
        location = self.new_location(layer, table, cutoff)
        month = F.trunc(F.col(date_column), "month").cast("string")
        df.withColumn("_month", month).write.mode("errorifexists").partitionBy("_month").parquet(location)
        return {
            name.split("=", 1)[1]: f"{location}/{name}"
            for name in child_names(self.spark, location)
            if name.startswith("_month=")
        }

    def write_batches(self, df: DataFrame, layer: str, table: str, cutoffs) -> dict:
        """Writes rows of several batches in one pass, split by ``load_date``; returns cutoff -> folder."""
        location = self.new_location(layer, table, max(cutoffs))
        batch = F.date_format("load_date", "yyyyMMdd'T'HHmmssSSSSSS")
        df.withColumn("_batch", batch).write.mode("errorifexists").partitionBy("_batch").parquet(location)
        written = set(child_names(self.spark, location))
        return {
            c: f"{location}/_batch={label(c)}" if f"_batch={label(c)}" in written else self.write(df.limit(0), layer, table, c)
            for c in cutoffs
        }

    def read(self, locations, schema: StructType | str | None = None) -> DataFrame:
        """Reads one folder, a list of folders, or a month manifest written by ``write_partitioned``."""
        locations = folders(locations)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if len(locations) != 1:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(*locations)

    def ledger(self, name: str, schema: str) -> "Ledger":
        return Ledger(self, name, schema)


def _encode(value):
    if isinstance(value, (_dt.datetime, _dt.date)):
        return value.isoformat()
    return value


def _decoder(data_type):
    name = data_type.simpleString()
    if name == "timestamp_ntz" or name == "timestamp":
        return lambda v: None if v is None else _dt.datetime.fromisoformat(v)
    if name == "date":
        return lambda v: None if v is None else _dt.date.fromisoformat(v)
    return lambda v: v


class Ledger:
    """A small table kept as numbered full versions; the highest complete one is current.

    A ledger holds one row per table and batch, so each version is one JSON-lines
    file written by the driver through the cluster's file system (a temporary file
    renamed into place, so readers never see a partial version).  One writer is
    assumed; the rows are also kept on the driver after the first read.
    """

    def __init__(self, store: Store, name: str, schema: str):
        self.store = store
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.folder = f"{store.root}/ledger/{name}"
        self._rows: list | None = None
        self._version: int | None = None
        self._make = Row(*[f.name for f in self.schema.fields])
        self._decode = [_decoder(f.dataType) for f in self.schema.fields]

    def _latest_version(self) -> int:
        if self._version is None:
            found = [0]
            for child in child_names(self.store.spark, self.folder):
                if child.startswith("v") and child.endswith(".json") and child[1:-5].isdigit():
                    found.append(int(child[1:-5]))
            self._version = max(found)
        return self._version

    def rows(self) -> list:
        """The ledger's rows on the driver."""
        if self._rows is None:
            v = self._latest_version()
            if v == 0:
                self._rows = []
            else:
                text = read_text(self.store.spark, f"{self.folder}/v{v:08d}.json")
                self._rows = [
                    self._make(*[d(x) for d, x in zip(self._decode, json.loads(line))])
                    for line in text.splitlines() if line.strip()
                ]
        return list(self._rows)

    def read(self) -> DataFrame:
        return self.store.spark.createDataFrame(self.rows(), self.schema)

    def replace(self, df) -> None:
        rows = df.select(*[f.name for f in self.schema.fields]).collect() if isinstance(df, DataFrame) else list(df)
        rows = [self._make(*tuple(r)) for r in rows]
        nxt = self._latest_version() + 1
        text = "".join(json.dumps([_encode(v) for v in r]) + "\n" for r in rows)
        write_text(self.store.spark, f"{self.folder}/v{nxt:08d}.json", text)
        self._version = nxt
        self._rows = rows

    def append(self, rows) -> None:
        if isinstance(rows, DataFrame):
            rows = rows.select(*[f.name for f in self.schema.fields]).collect()
        self.replace(self.rows() + list(rows))
