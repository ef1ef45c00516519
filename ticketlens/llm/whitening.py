"""Whitening of embeddings by a factorisation that keeps small directions accurate.

Vectors are put on an integer grid, so that counts and sums are exact.  Over the
distinct ones, tasks add up the scatter of the centred vectors, whose size depends on
the dimensions alone.  It is factored by a pivoted Cholesky, and the factor's columns
are rotated against each other until they are orthogonal.  Their squared norms are then
the eigenvalues and their directions the components.  The scatter is never diagonalised
itself, which would lose the smallest eigenvalues in the rounding of the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import written

#: Rounding of a double.
EPSILON = float(np.finfo(float).eps)
LONGEST = (1 << 63) - 1
#: Grid numbers farther out are taken as this far, so that sums fit a long.
FARTHEST = 1 << 40


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``, a column for each independent dimension.

    The dimension with the most scatter left comes next; rows stay in their order.
    It stops where only rounding is left.
    """
    left = np.diag(scatter).astype(float).copy()
    tolerance = len(left) * EPSILON * np.diag(scatter)
    factor = np.zeros((len(left), 0))
    while (left > tolerance).any():
        pivot = int(np.argmax(np.where(left > tolerance, left, -1.0)))
        column = (scatter[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == 0] = 0.0
        factor = np.column_stack([factor, column])
        left = np.maximum(left - column**2, 0.0)
        left[pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal: one-sided Jacobi.

    Each round rotates disjoint pairs of columns at once; a sweep meets all pairs.
    """
    rotated = factor.copy()
    count = rotated.shape[1]
    ring = list(range(count)) + [-1] * (count % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(ring) - 1):
            pairs = [(a, b) for a, b in zip(ring[: len(ring) // 2], reversed(ring)) if a >= 0 and b >= 0]
            ring = [ring[0], ring[-1], *ring[1:-1]]
            if not pairs:
                continue
            a, b = np.array(pairs).T
            x, y = rotated[:, a], rotated[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            angle = np.abs(xy) / np.sqrt(np.maximum(xx * yy, np.finfo(float).tiny))
            worst = max(worst, float(angle.max()))
            turn = angle > EPSILON
            slope = (yy - xx) / (2 * np.where(turn, xy, 1.0))
            tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
            tangent = np.where(turn, tangent, 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            sine = cosine * tangent
            rotated[:, a], rotated[:, b] = cosine * x - sine * y, sine * x + cosine * y
        if worst <= len(factor) * EPSILON:
            break
    return rotated


def components_of(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns, of those above rounding."""
    rotated = orthogonal_columns(pivoted_cholesky(scatter))
    values = (rotated**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], rotated[:, order] / np.sqrt(values[order])


def on_grid(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """The key and ``x``: each entry c of the vector as the whole number floor(scale * c) + offset.

    Rows whose vector is null, empty or holds null, infinite or NaN entries are left out.
    """

    def placed(c: Column) -> Column:
        return F.floor(F.greatest(F.least(c * scale, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))) + F.lit(offset).cast("long")

    entries = F.col(f"`{vector}`").cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(f"`{key}`").alias(key), entries.alias("entries")).where(usable & (F.size(entries) > 0))
    return rows.select(key, F.transform("entries", placed).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, measure, kind: str) -> dict[int, float]:
    """The sum over all rows of the array that ``measure`` makes of a matrix of vectors, by position.

    Each task sends its own sum; Spark adds them up by position before any reaches the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = measure(_matrix(batch.column("x"))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch({"at": pa.array(np.arange(len(total))), "value": pa.array(total)})

    found = rows.select("x").mapInArrow(sums, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return dict(found.toArrow().to_pandas().itertuples(index=False, name=None))


def _array(sums: dict[int, float], kind: type) -> np.ndarray:
    return np.array([sums[k] for k in range(len(sums))], dtype=kind)


class Whitening:
    """Centre, components and eigenvalues learnt from the distinct vectors on the grid."""

    def __init__(self, fitted: DataFrame, components: int):
        """``fitted`` has each vector ``x`` once, all of the same length."""
        sums = _array(_summed(fitted, lambda x: np.append(x.sum(axis=0), len(x)), "long"), np.int64)
        self.count = int(sums[-1])
        self.whole, self.rest = np.divmod(sums[:-1], self.count)  # the mean, as whole number and remainder
        size, centred = len(self.whole), self.centred
        scatter = _array(_summed(fitted, lambda x: centred(x).T @ centred(x), "double"), float).reshape(size, size)
        values, vectors = components_of(scatter)
        self.values, self.vectors = values[:components] / self.count, vectors[:, :components]
        self.explained = values[:components] / max(float(np.trace(scatter)), np.finfo(float).tiny)
        self.identity_error = self._error(fitted) if len(self.values) else 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean, which large entries do not round off."""
        return (x - self.whole) - self.rest / self.count

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)

    def _error(self, fitted: DataFrame) -> float:
        """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
        whitened, count = self.whitened, len(self.values)

        def products(x: np.ndarray) -> np.ndarray:
            own = whitened(x)
            return np.vstack([own.T @ own, own.sum(axis=0)])

        sums = _array(_summed(fitted, products, "double"), float).reshape(count + 1, count) / self.count
        return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(count)).max())

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of squares of count times the distance from the mean; null where it exceeds a long."""
        apart = x - self.whole
        if (float(np.abs(apart).max()) + 1) ** 2 * float(self.count) ** 2 * apart.shape[1] < LONGEST:
            return ((self.count * apart - self.rest) ** 2).sum(axis=1).tolist()
        rest = self.rest.tolist()
        exact = (sum((self.count * v - r) ** 2 for v, r in zip(row, rest)) for row in apart.tolist())
        return [v if v <= LONGEST else None for v in exact]


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Each usable vector along the leading components, scaled to unit variance.

    Returns one row for each row of ``vectors`` and component: the key, ``component`` from
    1, ``n`` (distinct vectors), ``deviation``, ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``.

    Rows without a usable vector (see ``on_grid``) are left out, and so are those whose
    length is not the most common one.  Equal vectors weigh once in the fit, and every row,
    repeated ones too, is returned.  Directions without variance are no components, so
    there may be fewer than asked for; equal vectors alone, or an empty table, give an
    empty result.
    """
    rows = on_grid(vectors, key, vector)
    fitted = written(rows.select("x").distinct(), "grid-vectors")
    length = fitted.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, {schema}"
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    same = F.size("x") == length["length"]
    learnt = Whitening(fitted.where(same), components)
    model = vectors.sparkSession.sparkContext.broadcast(learnt)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = model.value
        count = len(fit.values)
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = _matrix(batch.column("x"))
            each = np.repeat(np.arange(len(x)), count)
            yield pa.record_batch(
                {
                    key: batch.column(key).take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(each), fit.count)),
                    "deviation": pa.array(fit.deviation(x), pa.int64()).take(pa.array(each)),
                    "whitened": pa.array(fit.whitened(x).ravel()),
                    "explained": pa.array(np.tile(fit.explained, len(x))),
                    "identity_error": pa.array(np.full(len(each), fit.identity_error)),
                }
            )

    return rows.where(same).mapInArrow(project, schema)
