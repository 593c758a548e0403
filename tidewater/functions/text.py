"""Text forms of timestamps and table schema snapshots."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def micros_text(c) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff`` (six digits, always); NULL stays NULL."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, MICROS_FORMAT)


def date_key(c) -> Column:
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def normalize_times(df: DataFrame, timestamps, date_keys: dict | None = None) -> DataFrame:
    """Renders timestamp columns as microsecond text and adds date-key columns."""
    out = df
    for name, source in (date_keys or {}).items():
        out = out.withColumn(name, date_key(source))
    for c in timestamps:
        out = out.withColumn(c, micros_text(c))
    return out


def schema_rows(schema: StructType) -> list[dict]:
    """Name, simple type, nullability and ordinal of every column, names in lower case."""
    return [
        {
            "column_name": f.name.lower(),
            "data_type": f.dataType.simpleString(),
            "is_nullable": "YES" if f.nullable else "NO",
            "ordinal": i + 1,
        }
        for i, f in enumerate(schema.fields)
    ]


def schema_json(schema: StructType) -> str:
    """The column snapshot a ledger row stores."""
    return json.dumps(schema_rows(schema))


SNAPSHOT_TYPE = "array<struct<column_name:string,data_type:string,is_nullable:string,ordinal:int>>"


def snapshot_columns(ledger: DataFrame, snapshot: str = "table_schema") -> DataFrame:
    """One row per recorded column: expands each ledger row's JSON snapshot."""
    parsed = ledger.withColumn("_cols", F.from_json(F.col(snapshot), SNAPSHOT_TYPE))
    others = [c for c in ledger.columns if c != snapshot]
    return parsed.select(*others, F.inline("_cols"))
