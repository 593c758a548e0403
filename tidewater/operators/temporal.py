"""Point-in-time and incremental reads over versioned and edit-stamped data.

A version is valid over ``[valid_from, valid_to]``.  "As of t" means, per id, the
version with the greatest ``valid_from <= t`` (ties: the greatest ``valid_to``),
kept only while ``t <= valid_to``; so a version ending exactly at ``t`` loses to a
successor starting at ``t``, and a deleted entity vanishes after its end.

Latest-per-key takes the greatest struct led by the order columns: an aggregate with a map-side partial
step, so a key holding many rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import ts


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str] | str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (exact copies collapse).

    Rows tied on ``order`` are ranked by their remaining columns, so the choice does
    not depend on partitioning or arrival order.
    """
    keys, order = _cols(keys), _cols(order)
    rest = [*order, *[c for c in df.columns if c not in keys and c not in order]]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def in_window(column: str, last_cutoff, cutoff) -> Column:
    """``last_cutoff < column <= cutoff``."""
    return (F.col(column) > ts(last_cutoff)) & (F.col(column) <= ts(cutoff))


def extract_versions(df: DataFrame, last_cutoff, cutoff, valid_from: str = "valid_from") -> DataFrame:
    """Versions that started inside the window ``(L, N]``, current and archived alike."""
    return df.filter(in_window(valid_from, last_cutoff, cutoff))


def extract_edits(df: DataFrame, last_cutoff, cutoff, stamp: str = "last_edited_when") -> DataFrame:
    """Rows edited inside the window ``(L, N]``; every edit is kept."""
    return df.filter(in_window(stamp, last_cutoff, cutoff))


def as_of(
    df: DataFrame,
    keys: Sequence[str] | str,
    instant,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    dedupe: bool = True,
) -> DataFrame:
    """The version of each entity valid at ``instant`` (a literal or a Column).

    ``dedupe=False`` keeps every version whose closed interval contains the instant,
    which is how a plain BETWEEN behaves when one version ends where the next starts.
    """
    t = instant if isinstance(instant, Column) else ts(instant)
    if not dedupe:
        return df.filter((F.col(valid_from) <= t) & (t <= F.col(valid_to))).dropDuplicates()
    started = df.filter(F.col(valid_from) <= t)
    return latest_per_key(started, keys, [valid_from, valid_to]).filter(F.col(valid_to) >= t)


def changed_in_window(
    df: DataFrame, keys: Sequence[str] | str, last_cutoff, cutoff, valid_from: str = "valid_from"
) -> DataFrame:
    """Entities whose version valid at the window end started inside the window.

    A version superseded within the window never shows; an entity deleted before the
    end does not appear.
    """
    return as_of(df, keys, cutoff, valid_from=valid_from).filter(F.col(valid_from) > ts(last_cutoff))


def latest_edit(df: DataFrame, keys: Sequence[str] | str, cutoff, stamp: str = "last_edited_when") -> DataFrame:
    """The latest state of each row id among edits stamped at or before ``cutoff``."""
    return latest_per_key(df.filter(F.col(stamp) <= ts(cutoff)), keys, [stamp])


def batch_scope(df: DataFrame, cutoff, cumulative: bool = False, load_date: str = "load_date") -> DataFrame:
    """Rows last written by batch ``cutoff``, or by any batch up to it."""
    if cumulative:
        return df.filter(F.col(load_date) <= ts(cutoff))
    return df.filter(F.col(load_date) == ts(cutoff))


def as_of_each(
    facts: DataFrame,
    fact_id: Sequence[str] | str,
    entity_column: str,
    instant: Column,
    versions: DataFrame,
    version_key: str,
    columns: Sequence[str],
    prefix: str = "",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Attaches to each fact row the entity version valid at that row's own instant.

    An equi-join on the entity id bounded by ``valid_from <= instant``, then the latest
    start per fact row (ties: the latest end), then the ``instant <= valid_to`` check;
    ``fact_id`` must identify a fact row.  Facts of one entity meet only that entity's
    versions, so the work grows with facts times versions per entity, never with all
    pairs; a hot entity is split by adaptive skew handling of the join.
    """
    fact_id = _cols(fact_id)
    fact_cols = facts.columns
    v = versions.select(
        F.col(version_key).alias("_vid"),
        F.col(valid_from).alias("_vf"),
        F.col(valid_to).alias("_vt"),
        *[F.col(c).alias(f"_v_{c}") for c in columns],
    )
    tagged = facts.withColumn("_at", instant)
    matched = tagged.join(v, (F.col(entity_column) == F.col("_vid")) & (F.col("_vf") <= F.col("_at")), "left")
    best = latest_per_key(matched.drop("_vid"), fact_id, ["_vf", "_vt"])
    keep = F.col("_vt").isNotNull() & (F.col("_vt") >= F.col("_at"))
    out = [F.when(keep, F.col(f"_v_{c}")).alias(f"{prefix}{c}") for c in columns]
    return best.select(*fact_cols, *out)


def union_versions(current: DataFrame, archive: DataFrame, distinct: bool = False) -> DataFrame:
    """Current and archived versions of an entity as one set (by column name); ``distinct``
    collapses rows repeated across the two."""
    out = current.unionByName(archive, allowMissingColumns=True)
    return out.dropDuplicates() if distinct else out
