"""Session helpers: the shared workspace folder and the timestamp literals used everywhere."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Open end of a version's validity in the sources.
OPEN_END = _dt.datetime(9999, 12, 31, 23, 59, 59, 999999)


def shared_folder(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage.  Only a local-mode session
    without the setting gets a private temporary folder (as in unit tests).
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="tidewater-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder.rstrip("/") + "/rdd")
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared folder for one run's tables and ledgers."""
    return f"{shared_folder(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"


def to_datetime(value) -> _dt.datetime:
    """Accepts a datetime, a date or ISO text and returns a naive datetime."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def ts_text(value) -> str:
    return to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")


def ts(value) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(ts_text(value)).cast("timestamp_ntz")


def label(value) -> str:
    """Compact text form of a cutoff for folder names."""
    return to_datetime(value).strftime("%Y%m%dT%H%M%S%f")
