"""Whitening of embeddings: leading principal components by Chebyshev-filtered subspace iteration."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, saved

#: Entries are counted in steps of 1 / SCALE and shifted, so that sums over all rows are exact.
SCALE, SHIFT = 64, 1_000_000
#: Larger entries count as this, so that sums over a hundred million rows still fit.
LARGEST = float(1 << 30)
#: Most that one filter may favour the first component over the others before they are separated anew.
GROWTH = 1e7


@dataclass
class Whitening:
    """Centre and components of distinct vectors of one length."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Rows minus the mean; whole numbers are taken off first, so nothing is lost to rounding."""
        return (grid - self.sums // self.n) - (self.sums % self.n) / self.n

    def usable(self) -> np.ndarray:
        return self.values > 1e-12 * max(self.trace, 1e-300)


def _packed(grids: DataFrame) -> DataFrame:
    """Blocks of the vectors in ``grid``, as bytes of 64-bit numbers, with their length and count."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch["grid"].groupby(batch["grid"].map(len)):
                yield pd.DataFrame({"size": [size], "n": [len(part)], "block": [np.stack(part.to_list()).astype("<i8").tobytes()]})

    return grids.mapInPandas(pack, "size int, n long, block binary")


def _summed(blocks: DataFrame, size: int, shape: tuple[int, int], part, kind: str = "double") -> np.ndarray:
    """The sum over all blocks of ``part(block)``, an array of ``shape``; tasks add up their own blocks."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for block in batch["block"]:
                total = total + part(np.frombuffer(block, "<i8").reshape(-1, size))
        if not np.isscalar(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    out = np.zeros(shape[0] * shape[1], np.int64 if kind == "long" else np.float64)
    cells = blocks.select("block").mapInPandas(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    for cell, value in cells.collect():
        out[cell] = value
    return out.reshape(shape)


def _lowest(multiply, size: int, steps: int = 10) -> float:
    """A lower bound of the spectrum, from a few Lanczos steps."""
    basis = [np.random.default_rng(1).standard_normal(size)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        w = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(w @ basis[-1])
        for _ in range(2):
            w -= np.array(basis).T @ (np.array(basis) @ w)
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-10 * abs(diagonal[0]):
            break
        basis.append(w / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def leading_components(multiply, size: int, wanted: int, turns: int = 60) -> tuple[np.ndarray, np.ndarray, float]:
    """Largest eigenvalues of a symmetric operator, unit eigenvectors, and the certified residual.

    ``multiply`` applies the operator to columns, which is a pass over the data.  A Chebyshev
    polynomial of the operator, small between the spectrum's lower end and the smallest value
    that the subspace has found, damps what is not wanted.  Then the subspace is made orthogonal
    and turned to its best eigenvectors.  This ends once the residual of every wanted pair is at
    rounding level, or no longer falls.
    """
    width = min(size, 2 * wanted)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    low = _lowest(multiply, size) if width < size else 0.0
    best, stalled = math.inf, 0
    for _ in range(turns):
        vq = multiply(q)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        top = max(values[0], 1e-300)
        residual = np.linalg.norm(vq - q * values, axis=0)[:wanted].max() / top
        stalled = stalled + 1 if residual > best / 2 else 0
        if residual < best:
            best, found = residual, (np.maximum(values[:wanted], 0), q[:, :wanted])
        if best < 1e-15 or best < 1e-9 and stalled or stalled > 10:
            break
        half = max((values[-1] - low) / 2, 1e-6 * top)
        centre = low + half
        degree = int(min(8, max(1, math.log(GROWTH) / math.acosh(max((top - centre) / half, 1 + 1e-9)))))
        before, now = q, (vq - centre * q) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (multiply(now) - centre * now) / half - before
            weight = np.abs(now).max(0)
            before, now = before / weight, now / weight
        q = np.linalg.qr(now)[0]
    return *found, best


def fit_whitening(blocks: DataFrame, size: int, n: int, wanted: int) -> Whitening:
    """Centre and leading components of the blocks whose vectors have ``size`` entries."""
    blocks = blocks.where(F.col("size") == size)
    sums = _summed(blocks, size, (1, size), lambda x: x.sum(0, keepdims=True), "long")[0]
    model = Whitening(n, sums, 0.0, np.zeros(0), np.zeros((size, 0)), 0.0)
    centred = model.centred
    model.trace = float(_summed(blocks, size, (1, 1), lambda x: np.square(centred(x)).sum(keepdims=True))[0, 0]) / n

    def multiply(columns: np.ndarray) -> np.ndarray:
        def part(grid: np.ndarray) -> np.ndarray:
            x = centred(grid)
            return x.T @ (x @ columns)

        return _summed(blocks, size, columns.shape, part) / n

    if model.trace == 0:
        model.values, model.vectors = np.zeros(min(wanted, size)), np.eye(size)[:, :wanted]
        return model
    model.values, model.vectors, _ = leading_components(multiply, size, min(wanted, size))
    good = model.usable()
    scaled = model.vectors[:, good] / np.sqrt(model.values[good])
    model.identity_error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(good.sum())).max())
    return model


def whiten(embeddings: DataFrame, wanted: int = 16) -> DataFrame:
    """Projects (vec_id, embedding) on the leading principal components, each with unit variance.

    Returns one row per vector and component: ``vec_id``, ``component`` (from 1 by falling
    variance), ``n`` (distinct vectors), ``deviation`` (n² times the squared distance from the
    mean, in squared steps of 1/64), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (largest fault of the whitened covariance, measured by a pass
    over the data).

    Entries are rounded down to steps of 1/64.  Equal vectors count once in the mean and the
    covariance, and every row gets its result.  Vectors that are null, empty or hold null or non-finite
    entries are left out.  Vectors of different lengths are whitened apart.  ``whitened`` is null
    for components without variance, and ``deviation`` where it exceeds a 64-bit number.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    steps = F.transform(vector, lambda v: F.floor(F.greatest(F.least(v, F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE) + SHIFT)
    rows = embeddings.where(usable).select("vec_id", steps.alias("grid"))
    blocks = saved(_packed(rows.select("grid").distinct()), "vector-blocks")
    models = {
        size: fit_whitening(blocks, size, n, wanted)
        for size, n in blocks.groupBy("size").agg(F.sum("n")).collect()
    }

    @F.pandas_udf("n long, deviation long, identity_error double, parts array<struct<whitened: double, explained: double>>")
    def project(grids: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame(index=grids.index, columns=["n", "deviation", "identity_error", "parts"], dtype=object)
        for size, part in grids.groupby(grids.map(len)):
            model, grid = models[size], np.stack(part.to_list())
            off = model.n * grid - model.sums
            fits = np.square(off.astype(np.float64)).sum(1) < 2.0**63
            x, good = model.centred(grid), model.usable()
            scores = np.full((len(x), len(good)), np.nan)
            scores[:, good] = x @ (model.vectors[:, good] / np.sqrt(model.values[good]))
            explained = (model.values / (model.trace or 1)).tolist()
            deviation = np.square(off).sum(1)
            out.loc[part.index, "n"] = model.n
            out.loc[part.index, "identity_error"] = model.identity_error
            out.loc[part.index, "deviation"] = [int(d) if ok else None for d, ok in zip(deviation, fits, strict=True)]
            out.loc[part.index, "parts"] = pd.Series([
                [{"whitened": s if ok else None, "explained": e} for s, ok, e in zip(row, good, explained, strict=True)]
                for row in scores.tolist()], index=part.index)
        return out

    found = rows.select("vec_id", project("grid").alias("found")).select("vec_id", "found.*")
    return found.select("vec_id", "n", "deviation", "identity_error", F.posexplode("parts").alias("at", "part")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their sixteen leading components."""
    return whiten(read_table(spark, sf_dir, "embeddings"))
