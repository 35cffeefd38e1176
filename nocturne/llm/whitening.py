"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of its vectors' scatter matrix
and adds one centred vector at a time as a rank-one update: components that the
vector does not touch, or whose eigenvalues coincide, are set aside (deflation),
and the roots of a secular equation give the new eigenvalues of the others. The
spectra of two tasks are combined in the same way, one eigenvector at a time, in
a tree of small Spark groups. A last pass over all vectors projects them on the
eigenvectors found, decomposes the covariance of the projections and turns the
eigenvectors accordingly (Rayleigh-Ritz), which removes the rounding of the updates.

Components become integers, ``floor(scale * x)``, so that counts and sums are exact.
Repeated vectors count once in the decomposition; every row is whitened.

Vectors that are null, hold a null, NaN or infinite component or have another width
take no part. A component without variance (all vectors equal, or fewer vectors than
components) has a null ``whitened``. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nocturne.llm.vectors import matrix, whole_vectors
from nocturne.session import WorkTables

#: Spectra combined by one task.
FAN_IN = 16
EPS = np.finfo(float).eps
SPECTRUM = "part int, n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - t))``, one above each pole.

    ``poles`` rise and ``weights`` are positive. Returns the roots and the matrix
    ``poles[i] - roots[j]``, which is exact to rounding even where they nearly meet.
    """
    m = len(poles)
    last = np.arange(m) == m - 1
    above = np.append(poles[1:], poles[-1] + weights.sum())
    width = above - poles
    # Measure each root from the nearer end of its interval; the last one from its pole.
    middle = 1 + (weights[:, None] / (poles[:, None] - poles - width / 2)).sum(axis=0)
    from_above = (middle < 0) & ~last
    origin = np.where(from_above, above, poles)
    to_pole = poles[:, None] - origin
    low = np.where(from_above, -width / 2, np.where(middle < 0, width / 2, 0))
    high = np.where(from_above, 0, np.where(middle < 0, width, width / 2))
    root = (low + high) / 2
    upto = np.arange(m)[:, None] <= np.arange(m)
    here = np.arange(m)
    following = np.minimum(here + 1, m - 1)
    with np.errstate(all="ignore"):
        for _ in range(200):
            gap = to_pole - root
            terms = weights[:, None] / gap
            value = 1 + terms.sum(axis=0)
            open_ = np.abs(value) > 4 * EPS * (1 + np.abs(terms).sum(axis=0))
            low, high = np.where(value < 0, root, low), np.where(value > 0, root, high)
            open_ &= high - low > 2 * EPS * np.maximum(np.abs(low), np.abs(high))
            if not open_.any():
                break
            # Replace the function by two simple poles that share its value and slopes.
            slopes = terms / gap
            left = (slopes * upto).sum(axis=0)
            slope = slopes.sum(axis=0)
            d1, d2 = gap[here, here], gap[following, here]
            a = (d1 + d2) * value - d1 * d2 * slope
            b = d1 * d2 * value
            c = value - d1 * left - d2 * (slope - left)
            spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - spread) / (2 * c), 2 * b / (a + spread))
            step = np.where(last, d1 + d1 * d1 * slope / (value - d1 * slope), step)
            tried = root + step
            inside = (tried > low) & (tried < high)
            root = np.where(open_, np.where(inside, tried, (low + high) / 2), root)
    return origin + root, to_pole - root


def add_rank_one(values: np.ndarray, vectors: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(u, u)``."""
    z = vectors.T @ u
    size = np.sqrt(z @ z)
    tolerance = 8 * EPS * max(abs(values[-1]), size * size)
    if not tolerance:
        return values, vectors
    vectors = vectors.copy()
    cuts = np.flatnonzero(np.diff(values) > tolerance) + 1
    if len(cuts) + 1 < len(values):
        # Coinciding eigenvalues: turn their eigenvectors so that only one of them meets u.
        for lo, hi in zip(np.append(0, cuts), np.append(cuts, len(values))):
            length = np.sqrt(z[lo:hi] @ z[lo:hi])
            if hi - lo > 1 and length:
                mirror = z[lo:hi].copy()
                end = np.copysign(length, mirror[-1])
                mirror[-1] += end
                mirror /= np.sqrt(mirror @ mirror)
                vectors[:, lo:hi] -= 2 * np.outer(vectors[:, lo:hi] @ mirror, mirror)
                z[lo:hi] = 0
                z[hi - 1] = -end
    met = np.flatnonzero(np.abs(z) * size > tolerance)
    if len(met):
        poles = values[met]
        roots, gap = secular_roots(poles, z[met] ** 2)
        # Weights for which the roots are exact keep the eigenvectors orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, -1)
        exact = np.copysign(np.sqrt(np.abs(np.prod(gap / between, axis=1))), z[met])
        turn = exact[:, None] / gap
        turn /= np.sqrt((turn * turn).sum(axis=0))
        values = values.copy()
        values[met] = roots
        vectors[:, met] = vectors[:, met] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, exact sums and eigendecomposition of the centred scatter matrix of some vectors."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def _shift(self, n: int, sums: np.ndarray) -> None:
        """Account for the distance between two groups' means and add the counts."""
        if self.n:
            apart = (sums / n - self.sums / self.n) * np.sqrt(self.n * n / (self.n + n))
            self.values, self.vectors = add_rank_one(self.values, self.vectors, apart)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, vector: np.ndarray) -> None:
        self._shift(1, vector)

    def combine(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = add_rank_one(self.values, self.vectors, np.sqrt(value) * vector)
        self._shift(other.n, other.sums)

    def table(self, part: int) -> dict:
        return {
            "part": pa.array([part], pa.int32()),
            "n": [self.n],
            "sums": [self.sums.tolist()],
            "eigenvalues": [self.values.tolist()],
            "eigenvectors": [self.vectors.ravel().tolist()],
        }


def _spectrum(row: dict) -> Spectrum:
    width = len(row["sums"])
    vectors = np.array(row["eigenvectors"]).reshape(width, width)
    return Spectrum(row["n"], np.array(row["sums"], np.int64), np.array(row["eigenvalues"]), vectors)


def _decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own = None
    for batch in batches:
        for vector in matrix(batch["v"]):
            own = own or Spectrum.empty(len(vector))
            own.add(vector)
    if own:
        yield pa.RecordBatch.from_pydict(own.table(TaskContext.get().partitionId()))


def _combine(spectra: pa.Table) -> pa.Table:
    rows = spectra.sort_by("part").to_pylist()
    own = _spectrum(rows[0])
    for row in rows[1:]:
        own.combine(_spectrum(row))
    return pa.Table.from_pydict(own.table(rows[0]["part"] // FAN_IN))


def _products(mean: np.ndarray, axes: np.ndarray) -> callable:
    """Per task, sums of the projections on ``axes`` (first row) and of their products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1] + 1, axes.shape[1]))
        for batch in batches:
            if batch.num_rows:
                y = (matrix(batch["v"]) - mean) @ axes
                total[0] += y.sum(axis=0)
                total[1:] += y.T @ y
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(total.size), pa.int32()), "part": total.ravel()})

    return products


def _covariance(fit: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of the fit vectors' projections on ``axes``."""
    parts = fit.mapInArrow(_products(mean, axes), "cell int, part double")
    cells = parts.groupBy("cell").agg(F.sum("part").alias("total")).orderBy("cell").collect()
    total = np.array([c["total"] for c in cells]).reshape(axes.shape[1] + 1, axes.shape[1]) / n
    return total[1:] - np.outer(total[0], total[0])


def _exact_deviation(v: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of ``(n * v - sums) ** 2`` per row; null where it exceeds a long."""
    size = ((float(n) * v - sums.astype(float)) ** 2).sum(axis=1)
    with np.errstate(over="ignore"):
        total = ((np.int64(n) * v - sums) ** 2).sum(axis=1)  # right modulo 2 ** 64
    return pa.array(total, mask=size > 2.0**63 * (1 - 1e-9))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, width: int = 64) -> DataFrame:
    """One row per usable vector and leading component, numbered from 1 by falling variance.

    ``vectors`` has ``vec_id`` and ``embedding``. ``whitened`` is the centred
    vector's projection over the component's standard deviation, ``explained`` the
    component's share of all variance and ``identity_error`` the largest difference
    between the covariance of all ``whitened`` and the identity. ``n`` counts the
    distinct vectors. ``deviation`` is the exact squared length of ``n * v - sums``,
    null where it exceeds a long.
    """
    spark = vectors.sparkSession
    with WorkTables(spark, "whitening") as work:
        rows = work.table(whole_vectors(vectors, scale, width))
        fit = work.table(rows.select("v").distinct())
        spectra = work.table(fit.mapInArrow(_decompose, SPECTRUM))
        while spectra.count() > 1:
            group = F.floor(F.col("part") / FAN_IN)
            spectra = work.table(spectra.groupBy(group).applyInArrow(_combine, SPECTRUM))
        whole = spectra.first()
        if whole is None:
            return spark.createDataFrame([], RESULT)
        whole = _spectrum(whole.asDict())
        n, sums = whole.n, whole.sums
        mean = sums / n
        axes = np.linalg.qr(whole.vectors)[0]
        variance, turn = np.linalg.eigh(_covariance(fit, n, mean, axes))
        trace = variance.sum()
        top = np.argsort(-variance)[:components]
        variance, axes = variance[top], axes @ turn[:, top]
        varied = variance > width * EPS * max(variance.max(), 0)
        scaled = axes / np.sqrt(np.where(varied, variance, 1))
        error = None
        if varied.any():
            error = float(np.abs(_covariance(fit, n, mean, scaled[:, varied]) - np.eye(varied.sum())).max())

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            k = len(top)
            for batch in batches:
                v = matrix(batch["v"])
                if not len(v):
                    continue
                out = pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(v)), k))),
                    "component": pa.array(np.tile(np.arange(1, k + 1), len(v)), pa.int32()),
                    "n": np.full(len(v) * k, n),
                    "deviation": _exact_deviation(v, n, sums).take(pa.array(np.repeat(np.arange(len(v)), k))),
                    "whitened": pa.array(((v - mean) @ scaled).ravel(), mask=np.tile(~varied, len(v))),
                    "explained": pa.array(np.tile(variance / trace if trace > 0 else np.zeros(k), len(v)), mask=np.full(len(v) * k, trace <= 0)),
                    "identity_error": pa.array([error] * (len(v) * k), pa.float64()),
                })
                yield out

        return work.keep(rows.mapInArrow(project, RESULT))
