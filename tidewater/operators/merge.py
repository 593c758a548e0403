"""Upsert of change sets into dimension and fact tables, with row lineage.

``load_date`` is the batch that last wrote a row and ``last_load_date`` the write
before it (NULL on insert).  Matched rows are overwritten even when no value
differs; rows are never deleted.  The result is a new table version: the caller
writes it to a new location and publishes it only after its checks pass, so a
retried batch recomputes from the same published version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.keys import in_order, max_key, number_in_order
from tidewater.session import ts


@dataclass
class UpsertResult:
    table: DataFrame
    written: DataFrame
    replaced: DataFrame | None = None


def key_match(left: DataFrame, keys: Sequence[str], null_safe: bool, suffix: str) -> Column:
    """Join condition between ``left``'s keys and columns named key + suffix."""
    conds = [
        (left[k].eqNullSafe(F.col(f"{k}{suffix}")) if null_safe else (left[k] == F.col(f"{k}{suffix}")))
        for k in keys
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


def upsert(
    target: DataFrame | None,
    changes: DataFrame,
    key: str,
    natural_keys: Sequence[str],
    cutoff,
    order: Sequence[Column | str] | None = None,
    null_safe: bool = False,
    unknown_member: DataFrame | None = None,
    helpers: Sequence[str] = (),
    carry: Sequence[str] = (),
    last_key: int | None = None,
) -> UpsertResult:
    """Applies a change set at batch ``cutoff``.

    The change set is stored once for its three uses (updates, inserts, untouched rows), new rows
    first and in ``order``, so that their keys follow from their places.

    ``changes`` holds natural keys and attributes.  Existing rows (never the key-0
    unknown member) keep their key; new rows get the previous maximum key plus
    their rank in ``order`` (default: the natural keys).  ``unknown_member`` is
    added when the table is first created.  ``carry`` names target columns whose old
    values of replaced rows are returned as ``replaced`` (``_old_<column>``).  ``last_key`` is the
    highest key given so far, for a ``target`` that is only a part of its table.
    """
    natural_keys = list(natural_keys)
    order = list(order or natural_keys)
    attrs = [c for c in changes.columns if c not in natural_keys]
    n = ts(cutoff)
    if target is not None:
        existing = target.filter(F.col(key) != 0).select(
            *[F.col(k).alias(f"{k}_t") for k in natural_keys], F.col(key), F.col("load_date").alias("_prev"),
            *[F.col(c).alias(f"_old_{c}") for c in carry],
        )
        tagged = changes.join(existing, key_match(changes, natural_keys, null_safe, "_t"), "left").drop(
            *[f"{k}_t" for k in natural_keys]
        )
    else:
        tagged = changes.withColumn(key, F.lit(None).cast("bigint")).withColumn(
            "_prev", F.lit(None).cast("timestamp_ntz")
        )
        for c in carry:
            tagged = tagged.withColumn(f"_old_{c}", F.lit(None).cast(changes.schema[c].dataType))
    tagged = in_order(tagged, [F.col(key).isNotNull(), *order], "changes")

    updated = tagged.filter(F.col(key).isNotNull()).select(
        key, *natural_keys, *attrs, n.alias("load_date"), F.col("_prev").alias("last_load_date")
    )
    new_rows = tagged.filter(F.col(key).isNull()).drop(key, "_prev", *[f"_old_{c}" for c in carry])
    if new_rows.isEmpty():
        numbered = new_rows.withColumn(key, F.lit(None).cast("bigint"))
    else:
        numbered = number_in_order(new_rows, max_key(target, key) if last_key is None else last_key, key)
    inserted = numbered.select(
        key, *natural_keys, *attrs, n.alias("load_date"), F.lit(None).cast("timestamp_ntz").alias("last_load_date")
    )
    updated = updated.drop(*helpers)
    inserted = inserted.drop(*helpers)
    written = updated.unionByName(inserted)
    columns = written.columns
    if target is None:
        table = written
    else:
        probe = tagged.select(*[F.col(k).alias(f"{k}_t") for k in natural_keys])
        untouched = target.join(probe, key_match(target, natural_keys, null_safe, "_t"), "left_anti")
        table = untouched.select(*columns).unionByName(written)
    if unknown_member is not None:
        if target is None:
            member = (
                unknown_member.withColumn("load_date", n)
                .withColumn("last_load_date", F.lit(None).cast("timestamp_ntz"))
                .select(*columns)
            )
            table = member.unionByName(table)
            written = member.unionByName(written)
    replaced = tagged.filter(F.col(key).isNotNull()).select(*[f"_old_{c}" for c in carry]) if carry else None
    return UpsertResult(table=table, written=written, replaced=replaced)
