"""Full histories: what an entity looked like in every period of its life.

A period ``[valid_from, valid_to)`` includes its start only.  At a moment ``t`` an entity has the
values of its version with the greatest ``valid_from <= t`` (ties: the greatest ``valid_to``)
while ``t < valid_to``, and does not exist otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.temporal import latest_per_key

BEGINNING = "0001-01-01 00:00:00"
OPEN_END = "9999-12-31 23:59:59.999999"


def periods(versions: DataFrame, key: str) -> DataFrame:
    """The periods in which each entity exists, one per version that is ever in force.

    Versions are cut where the next one starts; repeated rows and versions without any time of
    their own vanish."""
    started = latest_per_key(versions, [key, "valid_from"], "valid_to")
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return started.withColumn("valid_to", F.least("valid_to", following)).where("valid_from < valid_to")


def with_gaps(existing: DataFrame, key: str) -> DataFrame:
    """Adds periods of NULL attributes before, between and after an entity's own, so that they cover all time."""
    order = Window.partitionBy(key).orderBy("valid_from")
    attributes = [c for c in existing.columns if c not in (key, "valid_from", "valid_to")]
    before = F.coalesce(F.lag("valid_to").over(order), F.lit(BEGINNING).cast("timestamp_ntz"))
    tagged = existing.withColumn("_before", before).withColumn("_last", F.lead("valid_from").over(order).isNull())

    def piece(start, end, present: bool):
        values = [F.col(c) if present else F.lit(None).cast(existing.schema[c].dataType) for c in attributes]
        return F.struct(start.alias("valid_from"), end.alias("valid_to"), *[v.alias(c) for v, c in zip(values, attributes)])

    pieces = F.array(
        piece(F.col("_before"), F.col("valid_from"), False),
        piece(F.col("valid_from"), F.col("valid_to"), True),
        piece(F.col("valid_to"), F.when(F.col("_last"), F.lit(OPEN_END).cast("timestamp_ntz")), False))
    return tagged.select(key, F.inline(pieces)).where("valid_from < valid_to").select(*existing.columns)


def attach(timeline: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Splits each period where the entity that its ``key`` names changes, and adds that entity's attributes.

    ``reference`` holds periods of entities identified by a column of the same name.  Entities that
    do not exist, or not at the time, have NULL attributes."""
    r = with_gaps(reference, key).withColumnsRenamed({key: "_key", "valid_from": "_from", "valid_to": "_to"})
    overlap = (F.col(key) == F.col("_key")) & (F.col("_from") < F.col("valid_to")) & (F.col("_to") > F.col("valid_from"))
    return (
        timeline.join(r, overlap, "left")
        .withColumn("valid_from", F.greatest("valid_from", "_from"))
        .withColumn("valid_to", F.least("valid_to", "_to"))
        .drop("_key", "_from", "_to")
    )


def merge_equal(timeline: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """The longest unbroken periods in which no attribute changes; NULL equals NULL."""
    order = Window.partitionBy(key).orderBy("valid_from")
    values = F.struct(*attributes)
    continues = F.lag("valid_to").over(order).eqNullSafe(F.col("valid_from")) & F.lag(values).over(order).eqNullSafe(values)
    numbered = timeline.withColumn("_starts", (~continues).cast("int")).withColumn("_period", F.sum("_starts").over(order))
    return numbered.groupBy(key, "_period", *attributes).agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
    ).select(key, *attributes, "valid_from", "valid_to")
