"""Whitening of embeddings with eigenvectors found by contour integration (FEAST).

Spark sums the covariance; what is left is one small matrix whose size depends
on the vectors' length alone. Its eigenvalues are counted in intervals by the
signs of a factorisation (inertia). For each interval a contour around it is
integrated: solves with the matrix shifted to points on the contour, added up,
project random vectors onto the eigenvectors inside. A Rayleigh-Ritz step takes
the components out of that subspace, and the interval is done when their number
is the counted one and they fit the matrix to the last digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import materialize

#: Points on the upper half of a contour.
NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(12)
#: Most eigenvalues in one contour, unless they lie too close to part.
PER_CONTOUR = 12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of the shifted matrix."""
    left = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * max(np.abs(left).max(), np.finfo(float).tiny)
    positive = 0
    while len(left):
        at = int(np.argmax(np.abs(np.diag(left))))
        order = np.r_[at, np.delete(np.arange(len(left)), at)]
        left = left[np.ix_(order, order)]
        if abs(left[0, 0]) <= least and len(left) > 1 and np.abs(left).max() > least:
            # No usable pivot on the diagonal: the largest entry off it makes a pair, one positive and one negative.
            i, j = np.unravel_index(np.argmax(np.abs(left)), left.shape)
            order = np.r_[i, j, np.delete(np.arange(len(left)), [i, j])]
            left = left[np.ix_(order, order)]
            positive += 1
            left = left[2:, 2:] - left[2:, :2] @ np.linalg.solve(left[:2, :2], left[:2, 2:])
            continue
        positive += left[0, 0] > 0
        pivot = left[0, 0] if abs(left[0, 0]) > least else least
        left = left[1:, 1:] - np.outer(left[1:, 0], left[0, 1:]) / pivot
    return int(positive)


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues in (low, high] and their unit eigenvectors as columns."""
    size = len(matrix)
    block = np.random.default_rng(seed).standard_normal((size, min(size, 2 * count + 4)))
    centre, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi / 2 * (1 - NODES)
    close, before = 1e-12 * np.linalg.norm(matrix), np.inf
    for _ in range(60):
        inside = np.zeros_like(block)
        for angle, weight in zip(angles, NODE_WEIGHTS, strict=True):
            turn = radius * np.exp(1j * angle)
            inside += weight / 2 * np.real(turn * np.linalg.solve((centre + turn) * np.eye(size) - matrix, block.astype(complex)))
        basis, _ = np.linalg.qr(inside)
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mixed
        kept = (values > low) & (values <= high)
        rest = np.linalg.norm(matrix @ block[:, kept] - block[:, kept] * values[kept])
        # Rounding is reached when another round no longer helps.
        if kept.sum() == count and before / 2 <= rest <= close:
            return values[kept], block[:, kept]
        before = rest if kept.sum() == count else np.inf
    raise ArithmeticError(f"{kept.sum()} of {count} eigenvalues settled between {low} and {high}")


def top_components(matrix: np.ndarray, most: int, least: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their eigenvectors; those below ``least`` of the trace count as zero and are left out."""
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    vectors = []
    todo = [(trace * least, trace * 1.01, count_above(matrix, trace * least), 0)]
    found = 0
    while todo and found < most:
        low, high, inner, outer = todo.pop()
        if inner == outer:
            continue
        if high > 4 * low or inner - outer > PER_CONTOUR and high - low > 1e-9 * trace:
            # Intervals halve on a scale of ratios: a contour parts eigenvalues well only where they are of its own size.
            middle = float(np.sqrt(low * high))
            at = count_above(matrix, middle)
            todo += [(low, middle, inner, at), (middle, high, at, outer)]
            continue
        own, their = eigenpairs_between(matrix, low, high, inner - outer)
        vectors.append(their)
        found += len(own)
    # Vectors of different contours are at right angles only up to rounding; one more Ritz step over all makes them so.
    basis, _ = np.linalg.qr(np.concatenate(vectors, axis=1))
    own, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    return own[::-1][:most], (basis @ mixed)[:, ::-1][:, :most]


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """A column of vectors of one length as a matrix."""
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, values) -> np.ndarray:
    """The sum over all vectors of what ``values`` makes of a matrix of them; each task sends one row on."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.ravel(values(_matrix(batch)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.from_numpy_dtype(total.dtype)))], ["total"])

    kind = "long" if np.issubdtype(np.asarray(values(np.zeros((1, 1), np.int64))).dtype, np.integer) else "double"
    rows = vectors.select("x").mapInArrow(add, f"total array<{kind}>").select(F.posexplode("total").alias("at", "part"))
    return np.array([row[1] for row in rows.groupBy("at").agg(F.sum("part")).orderBy("at").collect()])


def grid_vectors(rows: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """vec_id and its vector in whole steps as ``x``.

    Vectors that are null or empty or hold a null, NaN or infinite entry are
    dropped, and so are those of another length than most.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long") + offset)
    kept = rows.select("vec_id", "embedding").where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    usual = kept.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return kept.where(F.size("embedding") == (usual["size"] if usual else 0)).select("vec_id", whole.alias("x"))


def whitened_vectors(rows: DataFrame, most: int = 16) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1), n, deviation, whitened, explained and identity_error.

    Components are the eigenvectors of the covariance of the distinct vectors,
    by falling eigenvalue, at most ``most``; directions without variance are
    none, so equal vectors alone give no row. ``n`` counts the distinct
    vectors, ``deviation`` is n² times the squared distance from their mean,
    ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of the whitened distinct vectors
    is from the identity at most. See :func:`grid_vectors` for dropped rows.
    """
    vectors = grid_vectors(rows)
    fit = materialize(vectors.select("x").distinct())
    n = fit.count()
    # Each task sends on a whole matrix of sums, so no more tasks than the vectors call for.
    fit = fit.coalesce(1 + n // 20_000)
    sums = _summed(fit, lambda x: x.sum(axis=0)).astype(np.int64)
    mean = sums / max(n, 1)
    size = len(sums)

    def squares(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    matrix = _summed(fit, squares).reshape(size, size) / max(n, 1) if size else np.zeros((0, 0))
    values, axes = top_components(matrix, most)
    scaled = axes / np.sqrt(values)

    def whitened_squares(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    error = float(np.abs(_summed(fit, whitened_squares).reshape(len(values), -1) / n - np.eye(len(values))).max()) if len(values) else 0.0
    explained = values / np.trace(matrix) if size else values

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(values):
                continue
            x = _matrix(batch)
            deviation = np.square(n * x - sums).sum(axis=1)
            each, times = np.repeat(np.arange(len(x)), len(values)), len(x)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), times)),
                pa.array(np.full(len(each), n, np.int64)),
                pa.array(deviation[each]),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, times)),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(whiten, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
