"""Gap-free surrogate keys without a single-partition sort.

New rows are range-partitioned on their total order and sorted within partitions;
each row's position inside its partition plus the row count of all earlier
partitions gives its rank.  The partitioned rows are written first (to the
shared folder), so the range boundaries, partition ids and positions
that both the offsets and the numbering read are fixed, also under adaptive
coalescing and task retries.  Only one row per partition is aggregated to compute
offsets; the driver adds these up, and their number is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.store import stored


def in_order(df: DataFrame, order: Sequence[Column | str], name: str = "ranked") -> DataFrame:
    """The rows written in ``order``, with the partition and position of each (``_part``, ``_pos``)."""
    return stored(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()), name)


def sequence_numbers(df: DataFrame, order: Sequence[Column | str], start: int, out: str) -> DataFrame:
    """Adds ``out`` = ``start`` + the row's 1-based rank in ``order`` (which must be total)."""
    return number_in_order(in_order(df, order), start, out)


def number_in_order(ranged: DataFrame, start: int, out: str) -> DataFrame:
    """Adds ``out`` = ``start`` + the 1-based rank of rows from ``in_order``.

    They may be a part of the rows written there if no other rows stand between them."""
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"), F.min("_pos").alias("first")).collect()
    shifts, before = [], start + 1
    for part in sorted(sizes, key=lambda r: r["_part"]):
        shifts.append(f"({part['_part']}, {before - part['first']}L)")
        before += part["rows"]
    if not shifts:
        return ranged.withColumn(out, F.lit(None).cast("bigint")).drop("_part", "_pos")
    offsets = ranged.sparkSession.sql(f"SELECT * FROM VALUES {', '.join(shifts)} AS offsets(_part, _shift)")
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(out, F.col("_pos") + F.col("_shift"))
    return numbered.drop("_part", "_pos", "_shift")


def max_key(df: DataFrame | None, key: str) -> int:
    """The largest key in a table, 0 if it is empty or missing."""
    if df is None:
        return 0
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)
