"""Whitening of embeddings: their leading principal components, scaled to variance one.

Spark sums the covariance matrix: every task adds up its own vectors, centred on the mean of all, and the sums
of the tasks are added row by row.  What is left is one small matrix, whose size depends on the length of a
vector and not on their number.  Its leading eigenvectors are found in three steps: Householder reflections make
it tridiagonal, bisection with Sturm counts finds each eigenvalue, and inverse iteration its eigenvector, where
those of close eigenvalues are kept at right angles.  The components then travel to all tasks with the projection.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import new_folder, stored

# Entries become whole numbers, so that sums are exact: this many steps per unit, moved up by OFFSET.
STEPS, OFFSET = 1024, 100000
# Larger entries count as this much, far below where whole numbers of 64 bits end.
MOST = 2.0**40
_ROWS = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and the reflections that bring a symmetric matrix to this form."""
    a, n, reflections = matrix.astype(float).copy(), len(matrix), []
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        q = p - (v @ p) * v
        rest -= 2 * (np.outer(v, q) + np.outer(q, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        a[k, k + 1:] = a[k + 1:, k]
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def smaller_eigenvalues(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues are below each of ``values``: the negative pivots of the shifted matrix (Sturm)."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, found = diagonal[0] - values, np.zeros(len(values), int)
    found += pivot < 0
    for d, e in zip(diagonal[1:], side):
        pivot = d - values - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected until no number lies between its bounds."""
    around = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    width = np.max(np.abs(diagonal) + around) * (1 + 1e-12) + np.finfo(float).tiny
    rank = len(diagonal) - 1 - np.arange(count)
    low, high = np.full(count, -width), np.full(count, width)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= 2e-16 * width)):
            return middle
        below = smaller_eigenvalues(diagonal, side, middle) <= rank
        low, high = np.where(below, middle, low), np.where(below, high, middle)


def _solve(diagonal: np.ndarray, side: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solves a tridiagonal system by elimination with row exchanges; pivots of zero become ``least``."""
    n = len(diagonal)
    main, upper, second = diagonal.copy(), np.append(side, 0.0), np.zeros(n)
    out = right.copy()
    for k in range(n - 1):
        below, beside, after = side[k], main[k + 1], upper[k + 1]
        if abs(below) > abs(main[k]):
            factor = main[k] / below
            main[k], main[k + 1] = below, upper[k] - factor * beside
            second[k], upper[k + 1], upper[k] = after, -factor * after, beside
            out[k], out[k + 1] = out[k + 1], out[k] - factor * out[k + 1]
        else:
            main[k] = main[k] if abs(main[k]) > least else least
            factor = below / main[k]
            main[k + 1] = beside - factor * upper[k]
            out[k + 1] -= factor * out[k]
    main[-1] = main[-1] if abs(main[-1]) > least else least
    for k in range(n - 1, -1, -1):
        for ahead, band in ((1, upper), (2, second)):
            if k + ahead < n:
                out[k] -= band[k] * out[k + ahead]
        out[k] /= main[k]
    return out


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, side, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, side, count)
    # Any axes will do for a matrix of zeros.
    scale = np.max(np.abs(values)) if np.max(np.abs(values)) > 1e-150 else 1.0
    least, near = np.finfo(float).eps * scale, 1e-3 * scale
    vectors, dice = np.zeros((len(diagonal), count)), np.random.default_rng(7)
    for k, value in enumerate(values):
        close = vectors[:, :k][:, np.abs(values[:k] - value) < near]
        v = dice.standard_normal(len(diagonal))
        for _ in range(5):
            v = _solve(diagonal - value, side, v / np.linalg.norm(v), least)
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= close @ (close.T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors


def _steps(batches, column: str, width: int | None = None):
    """Slices of rows whose vectors have only finite entries, with the vectors as whole numbers; those of each
    length on their own, or only those of length ``width``."""
    for batch in batches:
        lists = batch.column(column)
        sizes = pc.fill_null(pc.list_value_length(lists), -1).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes[sizes > 0]) if width is None else [width]:
            rows = np.flatnonzero(sizes == size)
            for start in range(0, len(rows), _ROWS):
                chosen = pa.array(rows[start:start + _ROWS])
                values = lists.take(chosen).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
                good = np.isfinite(values).all(axis=1)
                steps = np.floor(np.clip(values[good] * STEPS, -MOST, MOST)).astype(np.int64) + OFFSET
                yield batch.take(chosen.filter(pa.array(good))), steps


def _moments(vectors: DataFrame, read, width: int) -> np.ndarray:
    """The mean product of every two entries of the centred vectors that ``read`` takes from Arrow batches."""

    def products(batches):
        total, rows = np.zeros((width, width)), 0
        for values in read(batches):
            total, rows = total + values.T @ values, rows + len(values)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(width), width)), pa.array(np.tile(np.arange(width), width)),
                 pa.array(total.ravel()), pa.array(np.full(width * width, rows))], ["i", "j", "product", "n"])

    sums = (vectors.mapInArrow(products, "i long, j long, product double, n long").groupBy("i", "j")
            .agg((F.sum("product") / F.sum("n")).alias("mean")).toPandas())
    out = np.zeros((width, width))
    out[sums["i"], sums["j"]] = sums["mean"]
    return out


def whiten(vectors: DataFrame, components: int = 8, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``component`` (from 1), ``n`` (vectors used), ``deviation`` (squared distance from the mean, times
    ``n`` squared), ``whitened`` (coordinate on the component, of variance one), ``explained`` (the component's share
    of all variance) and ``identity_error`` (how far the covariance of all ``whitened`` is from the identity).

    Vectors that are null or empty, or have a null or non-finite entry, are left out, and so are those of
    another length than most have.  Repeated rows count each time.  Components without variance have no rows:
    an empty table, a single vector or equal vectors give none.  ``deviation`` is null where it does not fit into
    64 bits.  Other columns are ignored.
    """
    vectors = vectors.select("vec_id", F.col(vector).alias("vector"))
    empty = vectors.select(
        "vec_id", F.lit(1).alias("component"), *[F.lit(0).cast("long").alias(c) for c in ("n", "deviation")],
        *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")]).where("false")

    def sums(batches):
        found = {}
        for _, steps in _steps(batches, "vector"):
            n, total = found.get(steps.shape[1], (0, 0))
            found[steps.shape[1]] = n + len(steps), total + steps.sum(axis=0)
        for size, (n, total) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, n)),
                                              pa.array(total)], ["size", "place", "n", "total"])

    found = (vectors.select("vector").mapInArrow(sums, "size long, place long, n long, total long").groupBy("size", "place")
             .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    most = found.where("n > 0 and place = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return empty
    n, width = most["n"], most["size"]
    total = np.array([r.total for r in found.where(F.col("size") == width).orderBy("place").collect()], np.int64)

    def centred(batches):
        for _, steps in _steps(batches, "vector", width):
            yield (steps * n - total) / n

    covariance = _moments(vectors.select("vector"), centred, width)
    values, axes = leading_components(covariance, min(components, width))
    kept = values > 1e-12 * max(np.trace(covariance), 1e-300)
    values, axes = values[kept], axes[:, kept]
    if not len(values):
        return empty
    axes = axes / np.sqrt(values)

    def project(batches):
        for rows, steps in _steps(batches, "vector", width):
            # Products that overflow still leave the right remainder, so the sum is exact wherever it fits.
            apart = steps * n - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 - 2.0**11
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.array((apart * apart).sum(axis=1), mask=~fits),
                 pa.FixedSizeListArray.from_arrays(pa.array(((apart / n) @ axes).ravel()), len(values)).cast(pa.list_(pa.float64()))],
                ["vec_id", "deviation", "coordinates"])

    key = vectors.schema["vec_id"].dataType.simpleString()
    projected = stored(vectors.mapInArrow(project, f"vec_id {key}, deviation long, coordinates array<double>"),
                       new_folder(vectors.sparkSession, "whitened"))

    def coordinates(batches):
        for batch in batches:
            yield batch.column("coordinates").flatten().to_numpy().reshape(-1, len(values))

    error = np.abs(_moments(projected.select("coordinates"), coordinates, len(values)) - np.eye(len(values))).max()
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    return projected.select("vec_id", "deviation", F.posexplode("coordinates").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))
