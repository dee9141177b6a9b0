"""Whiten embeddings: project them on their principal axes and scale each to variance one.

Entries become whole numbers, so the scatter of all vectors is added up without
any rounding, in whatever order tasks finish. Only that matrix, with one row per
dimension, comes to the driver, where its axes are found exactly (see
`characteristic`). The vectors themselves stay with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.characteristic import principal_axes

#: Steps an entry's unit is divided into.
STEPS = 1024
#: Entries farther from 0 than this many steps count as that far.
FARTHEST = 2**40
_LIMB, _ROWS = 20, 4096  # products of limbs, added up over so many rows, are exact as doubles


def _vectors(batch: pa.RecordBatch, size: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole-number entries of a batch's usable vectors."""
    vectors = batch.column(1)
    vectors = vectors.filter(vectors.is_valid())
    entries = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = np.isfinite(entries).all(1)
    whole = np.clip(np.floor(entries[usable] * STEPS), -FARTHEST, FARTHEST).astype(np.int64)
    return batch.column(0).filter(batch.column(1).is_valid()).filter(pa.array(usable)), whole


def _gram(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    limbs, rest = [], x
    while np.abs(rest).max(initial=0) >> _LIMB:
        limbs.append(rest & (1 << _LIMB) - 1)
        rest = rest >> _LIMB
    limbs = [limb.astype(np.float64) for limb in [*limbs, rest]]
    return sum((a.T @ b).astype(np.int64).astype(object) << _LIMB * (i + j) for i, a in enumerate(limbs) for j, b in enumerate(limbs))


def _scatter(size: int):
    """Sums over a task's vectors, extended by a constant 1, of the products of all pairs of entries."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            _, x = _vectors(batch, size)
            for k in range(0, len(x), _ROWS):
                total = total + _gram(np.pad(x[k : k + _ROWS], ((0, 0), (0, 1)), constant_values=1))
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))],
            ["i", "j", "total"])

    return add_up


def _project(x: np.ndarray, sums: list[int], n: int, values: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Centred vectors on each axis, at variance one; `values` belong to n * n times the covariance."""
    return (x - np.array([s / n for s in sums])) @ axes.T / (np.sqrt(values) / n)


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: `vec_id, component, n, deviation, whitened, explained, identity_error`.

    Vectors that are null, empty, or hold a null, infinite or undefined entry are
    left out, as are those of another length than most (of equally frequent
    lengths, the longest counts). Entries are rounded down to 1/STEPS. Components
    are numbered from 1 by falling variance; there are fewer where the vectors
    vary in fewer directions, and no rows at all if they don't vary or the table
    is empty. `deviation` is n * n times the vector's squared distance from the
    mean, in steps, exact, and null beyond 38 digits. `explained` is the component's
    share of all variance and `identity_error` the largest error in the covariance
    of all whitened vectors. Repeated rows count each time.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    result = (f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    size = lengths.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    if size is None:
        return rows.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == size)

    added = rows.mapInArrow(_scatter(size), "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    total = {(r.i, r.j): int(r.total) for r in added.collect()}  # one row per pair of dimensions
    n, sums = total[size, size], [total[i, size] for i in range(size)]
    scatter = [[n * total[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(size)] for i in range(size)]
    values, axes = principal_axes(scatter, components)
    k = len(values)
    if not k:
        return rows.sparkSession.createDataFrame([], result)
    explained = values / sum(scatter[i][i] for i in range(size))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((k + 1, k + 1))
        for batch in batches:
            w = _project(_vectors(batch, size)[1], sums, n, values, axes)
            w = np.pad(w, ((0, 0), (0, 1)), constant_values=1)
            found += w.T @ w
        i, j = np.indices(found.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(found.ravel())], ["i", "j", "total"])

    found = np.zeros((k + 1, k + 1))
    for r in rows.mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        found[r.i, r.j] = r.total / n
    error = float(np.abs(found[:k, :k] - np.outer(found[k, :k], found[k, :k]) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = _vectors(batch, size)
            farthest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
            kind = np.int64 if size * farthest**2 < 2**63 else object
            deviations = ((x.astype(kind) * n - np.array(sums, kind)) ** 2).sum(1)
            exact = pa.array([Decimal(int(d)) if d < 10**38 else None for d in deviations], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(x)), k))
            rows = len(x) * k
            yield pa.RecordBatch.from_arrays(
                [ids.take(each), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), pa.array(np.full(rows, n)), exact.take(each),
                 pa.array(_project(x, sums, n, values, axes).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(rows, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, result)
