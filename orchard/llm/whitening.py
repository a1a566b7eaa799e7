"""Whitening of vectors by their leading principal components, found by the Jacobi-Davidson method.

The covariance matrix is never formed: Spark multiplies it with a few columns at a time, in
one pass over the vectors. The search itself works with columns of the vectors' width,
which is small, on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import run_dir
from orchard.sources.sinks import write_table

#: Vectors that are worked on together in a task.
BLOCK = 4096
#: Products that solve a correction equation.
INNER_STEPS = 6
_EPS = np.finfo(float).eps

#: Multiplies a symmetric matrix with some columns.
Product = Callable[[np.ndarray], np.ndarray]


class Fit(NamedTuple):
    """What whitening needs to know of the distinct vectors."""

    count: int
    sums: np.ndarray  # exact integers, by dimension
    variance: float  # over all dimensions
    values: np.ndarray  # the leading eigenvalues, falling
    vectors: np.ndarray  # their unit eigenvectors, as columns
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return (self.sums / self.count).astype(float)


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of batches, with their vectors as the rows of a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, part.column(column).flatten().to_numpy().reshape(part.num_rows, -1)


def _total(vectors: DataFrame, share: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of what ``share`` gives for each block of vectors, flattened."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(share(rows).ravel() for _, rows in _blocks(batches, 0))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = (vectors.select("vector").mapInArrow(add, f"place long, value {kind}")
             .groupBy("place").agg(F.sum("value").alias("value")).collect())
    return np.array([r["value"] for r in sorted(found, key=lambda r: r["place"])])


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve a symmetric system for each column of ``right``, by at most ``steps`` products."""
    out, before, old, older = np.zeros((4, *right.shape))
    norm = np.linalg.norm(right, axis=0)
    now, left = right / norm, norm.copy()
    cos, sin = np.array([[1.0], [1.0]]), np.zeros((2, 1))  # of the last two rotations, the newer one first
    for _ in range(steps):
        image = product(now)
        own = (now * image).sum(0)
        image = image - own * now - norm * before
        following = np.linalg.norm(image, axis=0)
        turned = cos[0] * own - cos[1] * sin[0] * norm
        size = np.maximum(np.hypot(turned, following), np.finfo(float).tiny)
        step = (now - sin[1] * norm * older - (sin[0] * own + cos[0] * cos[1] * norm) * old) / size
        cos, sin = np.array([turned / size, cos[0] + 0 * size]), np.array([following / size, sin[0] + 0 * size])
        out += cos[0] * left * step
        left = -sin[0] * left
        older, old = old, step
        before, now, norm = now, image / np.maximum(following, np.finfo(float).tiny), following
    return out


def _orthogonal(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit columns for what ``columns`` add to an orthonormal basis; none for what it has already."""
    out = basis
    for column in columns.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - out @ (out.T @ column)
        rest = np.linalg.norm(column)
        if rest > 1e-10 * size:
            column = column / rest
            column = column - out @ (out.T @ column)
            out = np.column_stack([out, column / np.linalg.norm(column)])
    return out[:, basis.shape[1]:]


def leading_pairs(product: Product, width: int, wanted: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix, falling, and unit eigenvectors.

    ``scale`` is the matrix's trace. Each turn takes the best vectors of the subspace searched so
    far (Rayleigh-Ritz) and widens it by corrections of those whose residual isn't down to rounding
    errors yet; the others are locked, and only take part in the projections. A subspace as
    wide as the space itself gives all vectors, so the search ends for every spectrum.
    """
    wanted = min(wanted, width)
    widest = max(10 * wanted, 40)
    basis = _orthogonal(np.random.default_rng(7).standard_normal((width, min(width, 2 * wanted))), np.zeros((width, 0)))
    images = product(basis)
    best, stalled = np.inf, 0
    while True:
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        turns = turns[:, ::-1]
        if basis.shape[1] > widest:
            turns = turns[:, :2 * wanted]
        basis, images = basis @ turns, images @ turns
        values, leading = values[::-1][:wanted], basis[:, :wanted]
        residuals = images[:, :wanted] - leading * values
        sizes = np.linalg.norm(residuals, axis=0)
        stalled = 0 if sizes.max() < best / 2 else stalled + 1
        best = min(best, sizes.max())
        loose = sizes > 4 * _EPS * scale
        if not loose.any() or stalled > 5 and best < 1e-12 * scale:  # rounding errors of the products
            return values, leading
        outside = lambda columns: columns - leading @ (leading.T @ columns)
        corrections = minres(lambda columns: outside(product(outside(columns)) - values[loose] * columns),
                             -outside(residuals[:, loose]), INNER_STEPS)
        fresh = _orthogonal(np.column_stack([corrections, residuals[:, loose]]), basis)
        if not fresh.shape[1]:
            fresh = _orthogonal(np.random.default_rng(stalled).standard_normal((width, wanted)), basis)
        if not fresh.shape[1]:  # the basis is the whole space
            return values, leading
        basis, images = np.column_stack([basis, fresh]), np.column_stack([images, product(fresh)])


def fitted(vectors: DataFrame, components: int) -> Fit | None:
    """The leading components of ``vector`` (arrays of long, all of one length); None without any variance.

    Every row counts, so pass distinct vectors to have each count once.
    """
    moments = _total(vectors, lambda x: np.concatenate([[len(x)], x.sum(0)]), "long").tolist()
    if not moments:
        return None
    count, sums = moments[0], np.array(moments[1:], object)  # Python's integers have no bounds
    mean = (sums / count).astype(float)
    variance = float(_total(vectors, lambda x: ((x - mean)**2).sum(keepdims=True), "double")[0]) / count
    if not variance:
        return None

    def product(columns: np.ndarray) -> np.ndarray:
        share = lambda x: (x - mean).T @ ((x - mean) @ columns)
        return _total(vectors, share, "double").reshape(columns.shape) / count

    values, found = leading_pairs(product, len(mean), components, variance)
    real = values > 64 * _EPS * variance
    values, found = values[real], found[:, real]
    covariance = found.T @ product(found) / np.sqrt(np.outer(values, values))
    return Fit(count, sums, variance, values, found, float(np.abs(covariance - np.eye(len(values))).max()))


def deviations(rows: np.ndarray, fit: Fit) -> pa.Array:
    """Sum over dimensions of (count * x - sum)**2, exactly."""
    bound = fit.count * int(np.abs(rows).max(initial=0)) + max(map(abs, fit.sums))
    if bound**2 * len(fit.sums) < 2**63:
        return pa.array(((fit.count * rows - fit.sums.astype(np.int64))**2).sum(1)).cast(pa.decimal128(38))
    exact = ((fit.count * rows.astype(object) - fit.sums)**2).sum(1)
    return pa.array([Decimal(int(d)) for d in exact], pa.decimal128(38))


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every vector's coordinates along the leading components, each with a variance of 1.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long, without nulls); a shorter vector
    counts as filled up with zeros. Mean and components are those of the distinct vectors.
    Returns a row per vector and ``component`` (from 1, by falling variance): ``id``, ``component``,
    ``n`` (distinct vectors), ``deviation`` (sum over dimensions of (n * x - sum)**2), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity). Repeated rows give repeated results.
    Directions without any variance are no components, so equal vectors, like no
    vectors, give no rows.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    vectors = vectors.select("id", F.concat("vector", missing).alias("vector"))
    distinct = write_table(vectors.select("vector").distinct(), f"{run_dir(spark, 'whitening')}/distinct")
    fit = fitted(distinct, components) if width else None
    schema = ("id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if fit is None:
        return spark.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = len(fit.values)
        for part, rows in _blocks(batches, 1):
            each = np.repeat(np.arange(len(rows)), found)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(each), fit.count)), deviations(rows, fit).take(pa.array(each)),
                 pa.array(((rows - fit.mean) @ fit.vectors / np.sqrt(fit.values)).ravel()),
                 pa.array(np.tile(fit.values / fit.variance, len(rows))), pa.array(np.full(len(each), fit.identity_error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
