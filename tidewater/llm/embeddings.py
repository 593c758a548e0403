"""Near-duplicate embeddings by an exact metric range join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.tables import read_table, sampled, saved

#: Most vectors of one side that a task compares at a time.
BLOCK = 4096
#: Room for rounding when single precision picks candidates and when distances are compared.
SLACK = 1e-5


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps squares of very large or small values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, n: int, sample_rows: int = 2000) -> np.ndarray:
    """``n`` unit vectors far from each other, out of about ``sample_rows`` drawn at random."""
    rows = sampled(vectors, sample_rows).select("vector").toPandas()
    unit = _unit(rows["vector"])
    chosen, near = [0], unit @ unit[0]
    while len(chosen) < min(n, len(unit)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, unit @ unit[chosen[-1]])
    return unit[chosen]


def _cells(unit: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, and the earlier cells that may hold a partner of it.

    A partner lies within ``radius`` and is nearest to its own pivot q, so by the triangle
    inequality the vector is at most ``2 * radius`` farther from q than from its own pivot.  The
    plane halfway between two pivots tells more: the vector must lie within ``radius`` of it.
    """
    distance = np.sqrt(np.maximum(2 - 2 * unit @ pivots.T, 0))
    own = distance.argmin(1)
    nearest = distance[np.arange(len(unit)), own][:, None]
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))[own]
    near = (distance - nearest <= 2 * radius + SLACK) & ((distance**2 - nearest**2) / (2 * between) <= radius + SLACK)
    return own, near & (np.arange(len(pivots)) < own[:, None])


def _linked(left: pd.DataFrame, right: pd.DataFrame | None, threshold: float) -> pd.DataFrame:
    """Per vector the number of rows linked to it, and the smallest id that these links reach."""
    same = right is None
    right = left if same else right
    x, y = _unit(left["vector"]), _unit(right["vector"])
    ids = np.unique(np.concatenate([left["id"], right["id"]]))
    xs, ys = np.searchsorted(ids, left["id"]), np.searchsorted(ids, right["id"])
    links, least = np.zeros(len(ids), np.int64), np.arange(len(ids))
    x32, y32 = x.astype(np.float32), y.astype(np.float32)
    pairs = []
    for at in range(0, len(x), 512):
        i, j = np.nonzero(x32[at : at + 512] @ y32.T >= threshold - SLACK)
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 1 << 18):
            a, b = i[part : part + (1 << 18)], j[part : part + (1 << 18)]
            hit = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
            a, b = a[hit], b[hit]
            np.add.at(links, xs[a], right["copies"].to_numpy()[b])
            np.add.at(links, ys[b], left["copies"].to_numpy()[a])
            pairs.append((xs[a].astype(np.int32), ys[b].astype(np.int32)))
    if pairs:
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        while True:
            low = np.minimum(least[a], least[b])
            before = least.copy()
            np.minimum.at(least, a, low)
            np.minimum.at(least, b, low)
            least = least[least]
            if (before == least).all():
                break
    return pd.DataFrame({"id": ids, "links": links, "reach": ids[least]})[links > 0]


def link_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links all pairs of (vec_id, embedding) with a cosine of at least ``threshold``.

    Returns one row per row of ``embeddings``: ``vec_id``, ``n_links`` (other rows linked to it
    directly), ``component_id`` (the smallest vec_id reachable) and ``kept`` (whether that is its
    own).  Vectors that are null, empty or zero or hold null or non-finite components, and rows
    without vec_id, link with nothing.  Vectors of different lengths do not link.

    Equal vectors are compared once and counted as often as they occur.  Each vector belongs to
    the cell of its nearest pivot and is copied to earlier cells within reach of the threshold,
    so every pair meets in exactly one cell.  Cells are compared independently, in blocks of
    bounded size, and a block gives sums and the smallest id in reach rather than its pairs.
    """
    radius = math.sqrt(max(0.0, 2 - 2 * threshold))
    vector = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(vector, lambda v: v != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    distinct = saved(
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    parts = [
        _link_distinct(distinct.where(F.size("vector") == size["n"]), radius, threshold)
        for size in distinct.select(F.size("vector").alias("n")).distinct().collect()
    ]
    if not parts:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = saved(found, "links")
    groups = components(found.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    sums = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = (
        distinct.join(sums, "id", "left").join(groups, distinct["id"] == groups["node"], "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(labels, "vector", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _link_distinct(vectors: DataFrame, radius: float, threshold: float) -> DataFrame:
    """Link counts and smallest ids in reach, by block, for distinct vectors of one length."""
    pivots = choose_pivots(vectors, max(1, round(vectors.count() / BLOCK)))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, near = _cells(_unit(batch["vector"]), pivots, radius)
            yield batch.assign(cell=own, near=[np.flatnonzero(row) for row in near])

    placed = saved(vectors.mapInPandas(assign, f"vector {vectors.schema['vector'].dataType.simpleString()}, id long, copies long, cell int, near array<int>"), "cells")
    blocks = np.ones((2, len(pivots)), np.int64)
    counts = placed.groupBy("cell").count().withColumn("guest", F.lit(0)).unionByName(
        placed.select(F.explode("near").alias("cell")).groupBy("cell").count().withColumn("guest", F.lit(1)))
    for row in counts.collect():
        blocks[row["guest"], row["cell"]] = -(-row["count"] // BLOCK)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Copies each vector to every pair of blocks in which it has to be compared."""
        for batch in batches:
            rows = []
            for n, (number, cell, near) in enumerate(zip(batch["id"], batch["cell"], batch["near"], strict=True)):
                own = hash((number, 1)) % blocks[0, cell]
                rows += [(n, cell, min(own, other), max(own, other), False, bool(other < own)) for other in range(blocks[0, cell])]
                rows += [(n, cell, own, other, True, False) for other in range(blocks[1, cell])]
                for host in near:
                    guest = hash((number, 2)) % blocks[1, host]
                    rows += [(n, host, other, guest, True, True) for other in range(blocks[0, host])]
            at, cell, left, right, guests, second = (np.array(c) for c in zip(*rows, strict=True))
            for part in np.array_split(np.arange(len(at)), len(at) // 10_000 + 1):
                yield batch.iloc[at[part]][["vector", "id", "copies"]].assign(
                    cell=cell[part], left=left[part], right=right[part], guests=guests[part], second=second[part])

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, left, right, guests = key
        first, second = rows[~rows["second"]], rows[rows["second"]]
        if not len(first) or guests and not len(second):
            return pd.DataFrame({"id": [], "links": [], "reach": []}, dtype=np.int64)
        return _linked(first, None if left == right and not guests else second, threshold)

    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = placed.mapInPandas(deal, f"vector {kind}, id long, copies long, cell int, left int, right int, guests boolean, second boolean")
    return dealt.groupBy("cell", "left", "right", "guests").applyInPandas(compare, "id long, links long, reach long")


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, component and verdict for every vector."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))
