"""Whiten embeddings: project them on the main axes of their covariance, each scaled to variance 1.

The covariance is never formed while its axes are sought. Every task keeps the eigenvalues and
eigenvectors of the vectors it has seen and updates them by one centred vector at a time: the new
eigenvalues are the roots of a secular equation, and directions that an update doesn't touch are set
aside first (deflation). The spectra of two tasks combine in the same way, one scaled eigenvector after
another. A last pass over the vectors projects them on these axes and settles the remaining error
(Rayleigh-Ritz), so the result doesn't depend on how the rows were dealt.

Vectors are taken on a fixed grid, as whole numbers, so that equal vectors are equal exactly and their
sums are exact. Vectors that repeat count once in the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.llm.vectors import finite_vectors, lists, matrix
from dumpworks.plans.workspace import stored

STEPS, ORIGIN = 64, 1_000_000
"""The grid: a vector entry ``c`` becomes ``floor(STEPS * c) + ORIGIN``."""

LARGEST = 2.0**40
"""Vectors with an entry beyond this don't fit on the grid and are left out."""

COMPONENTS = 16
BLOCK = 4096
"""Vectors that a task turns into a triangle before it updates its spectrum by the triangle's rows."""

MERGE_GROUPS = 64
"""Groups in which the results of all tasks are merged before the driver merges these few."""

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - root)) = 0`` for ascending poles and positive weights.

    Also returns ``poles[j] - root[i]`` at ``[i, j]``, exact even where a root nearly touches a pole.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(1)
    left = middle > 0
    left[-1] = True
    nearest = np.arange(len(poles)) + ~left  # every root is kept as its distance from the nearer pole
    apart = poles - poles[nearest][:, None]
    low, high = np.where(left, 0, -gaps / 2), np.where(left, gaps / 2, 0)
    high[-1] = gaps[-1]
    for _ in range(60):
        step = (low + high) / 2
        above = 1 + (weights / (apart - step[:, None])).sum(1) > 0
        high, low = np.where(above, step, high), np.where(above, low, step)
    step = (low + high) / 2
    return poles[nearest] + step, apart - step[:, None]


@dataclass
class Spectrum:
    """Count, mean, eigenvalues (ascending) and eigenvectors (columns) of the scatter of some vectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def update(self, vector: np.ndarray) -> None:
        """Add ``vector vector'`` to the scatter."""
        seen = self.axes.T @ vector
        length = np.linalg.norm(seen)
        tolerance = 8 * EPS * max(self.values[-1], length**2)
        # Among equal eigenvalues any axes will do: turn them so that one alone sees the vector.
        for run in np.split(np.arange(len(seen)), np.flatnonzero(np.diff(self.values) > tolerance) + 1):
            if len(run) > 1 and np.any(seen[run[:-1]]):
                mirror = seen[run].copy()
                goal = -np.copysign(np.linalg.norm(mirror), mirror[-1])
                mirror[-1] -= goal
                self.axes[:, run] -= np.outer(self.axes[:, run] @ mirror, mirror * (2 / (mirror @ mirror)))
                seen[run] = 0
                seen[run[-1]] = goal
        moved = np.flatnonzero(np.abs(seen) * length > tolerance)
        if not len(moved):
            return
        poles = self.values[moved]
        roots, apart = secular_roots(poles, seen[moved] ** 2)
        # The vector for which these roots are exact; with it the new axes are orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1)
        fitted = np.copysign(np.sqrt(np.abs(np.prod(-apart / between, 0))), seen[moved])
        turn = fitted / apart
        turn /= np.linalg.norm(turn, axis=1)[:, None]
        self.axes[:, moved] = self.axes[:, moved] @ turn.T
        self.values[moved] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]

    def combine(self, n: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """Take in ``n`` vectors given by their mean and by rows whose squares add up to their scatter."""
        shift = mean - self.mean
        for row in directions:
            self.update(row)
        if self.n:
            self.update(shift * np.sqrt(self.n * n / (self.n + n)))
        self.n += n
        self.mean = self.mean + shift * (n / self.n)

    def add(self, vectors: np.ndarray) -> None:
        for first in range(0, len(vectors), BLOCK):
            block = vectors[first:first + BLOCK]
            mean = block.mean(0)
            self.combine(len(block), mean, np.linalg.qr(block - mean, "r"))

    def merge(self, other: Spectrum) -> None:
        self.combine(other.n, other.mean, (other.axes * np.sqrt(np.maximum(other.values, 0))).T)


@dataclass
class Whitening:
    """Exact count and sums of the grid vectors fitted on, and their main axes."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, in whole numbers."""
        return vectors * self.n - self.sums

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) / self.n @ (self.axes / np.sqrt(self.values))


def grid_vectors(rows: DataFrame, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``vec_id, x array<long>``: usable vectors on the grid."""
    return finite_vectors(rows, column, key, LARGEST).select(
        "vec_id", F.transform("vector", lambda c: F.floor(c * STEPS) + ORIGIN).alias("x"))


def _merged(parts: DataFrame, merge: Callable[[pa.Table], pa.Table]) -> pa.Table:
    """Merge the one row that each task gave, in groups on the executors and then these groups."""
    group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    return merge(parts.groupBy(group).applyInArrow(merge, parts.schema).toArrow())


def _spectrum_table(found: Spectrum, sums: np.ndarray) -> pa.Table:
    return pa.table({"n": [found.n], "sums": lists(sums[None]), "mean": lists(found.mean[None]),
                     "eigenvalues": lists(found.values[None]), "axes": lists(found.axes.reshape(1, -1))})


def _merge_spectra(table: pa.Table) -> pa.Table:
    if not len(table):
        return table
    sums = matrix(table["sums"])
    whole = Spectrum.empty(sums.shape[1])
    for row in zip(table["n"].to_pylist(), *(matrix(table[c]) for c in ("mean", "eigenvalues", "axes")), strict=True):
        whole.merge(Spectrum(*row[:3], row[3].reshape(len(row[1]), -1)))
    return _spectrum_table(whole, sums.sum(0))


def corpus_spectrum(vectors: DataFrame) -> tuple[Spectrum, np.ndarray] | None:
    """Spectrum and exact sums of all grid vectors ``x``; None when there are none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sums = None, 0
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(0))
                found = found or Spectrum.empty(x.shape[1])
                found.add((x - ORIGIN).astype(float))
                sums = sums + x.sum(0)
        if found:
            yield from _spectrum_table(found, sums).to_batches()

    parts = vectors.select("x").mapInArrow(
        run, "n long, sums array<long>, mean array<double>, eigenvalues array<double>, axes array<double>")
    table = _merged(parts, _merge_spectra)
    if not len(table):
        return None
    n, sums, mean, values, axes = (table[c] for c in table.column_names)
    size = len(matrix(sums)[0])
    return Spectrum(n[0].as_py(), matrix(mean)[0], matrix(values)[0], matrix(axes).reshape(size, size)), matrix(sums)[0]


def projected_covariance(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of the grid vectors, centred and projected on the columns of ``basis``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            if len(batch):
                projected = (matrix(batch.column(0)) * n - sums) / n @ basis
                total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([lists(total.reshape(1, -1))], ["products"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"products": lists(matrix(table["products"]).sum(0)[None])})

    total = _merged(vectors.select("x").mapInArrow(run, "products array<double>"), add)
    return matrix(total["products"]).reshape(basis.shape[1], -1) / n


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Main axes of the distinct grid vectors ``x``; None without vectors.

    Axes along which the vectors don't vary can't be scaled to variance 1 and are left out.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    found = corpus_spectrum(distinct)
    if found is None:
        return None
    spectrum, sums = found
    values, turn = np.linalg.eigh(projected_covariance(distinct, spectrum.n, sums, spectrum.axes))
    main = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > 1e-12 * max(values[-1], 1)]
    fitted = Whitening(spectrum.n, sums, values[main], spectrum.axes @ turn[:, main], float(values.sum()))
    if main:
        covariance = projected_covariance(distinct, spectrum.n, sums, fitted.axes / np.sqrt(fitted.values))
        fitted.identity_error = float(np.abs(covariance - np.eye(len(main))).max())
    return fitted


RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whiten(rows: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``deviation`` is the squared distance from the mean times ``n`` squared, in whole numbers (NULL if that
    exceeds 64 bits); ``explained`` is the component's share of all variance. Rows without a usable vector are
    left out, repeated rows give repeated results, and vectors that don't vary at all give no components.
    """
    vectors = grid_vectors(rows, column, key)
    fitted = fit_whitening(vectors, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = len(fitted.values)
            if not len(batch) or not k:
                continue
            x = matrix(batch.column(1))
            away = fitted.centred(x)
            fits = (away.astype(float) ** 2).sum(1) < 2.0**62
            deviation = (np.where(fits[:, None], away, 0) ** 2).sum(1)
            m = len(batch)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(m), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, fitted.n)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)), pa.array(fitted.project(x).ravel()),
                pa.array(np.tile(fitted.values / fitted.trace, m)), pa.array(np.full(m * k, fitted.identity_error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return (vectors if fitted else vectors.limit(0)).mapInArrow(run, RESULT)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``embeddings`` table on its 16 main axes."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
