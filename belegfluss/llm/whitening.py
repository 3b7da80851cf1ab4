"""Whitening of embeddings with a covariance recovered from sums of squares.

Every entry is held as a whole number of ``1 / scale``. The tasks sum the
squares of the centred entries of each dimension, and of the sum of each pair of
dimensions. As (a + b)^2 = a^2 + b^2 + 2ab, the variances of the sums less those
of the dimensions give all covariances. The sums are whole numbers of any size, so
the result depends on neither the order of the rows nor the number of tasks.

What reaches the driver has one number for each pair of dimensions, however many
rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Entries of this many steps or more count as not finite, so that squares stay exact.
LIMIT = 2**26
_WHOLE = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """What ``apply`` needs, and the share of all variance that each component explains."""

    scale: int
    n: int                    # vectors in the fit
    centre: np.ndarray        # mean of each dimension, rounded, in steps
    rest: np.ndarray          # sum of each dimension less n times its centre
    components: np.ndarray    # one column for each component, divided by its standard deviation
    explained: np.ndarray

    @property
    def width(self) -> int:
        return len(self.centre)


def _usable(vector: Column, scale: int, width: int | None = None) -> Column:
    """Is the vector there, of that width and without nulls, NaN and infinite entries?"""
    sound = vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) * scale < LIMIT))
    return F.coalesce(sound & (F.size(vector) > 0 if width is None else F.size(vector) == width), F.lit(False))


def _steps(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) * scale).astype(np.int64)


def _totals(vectors: DataFrame, measure: Callable[[pa.Array], np.ndarray]) -> list[int]:
    """Sums over all rows of the whole numbers that ``measure`` gives for a batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if batch.num_rows:
                more = measure(batch.column(0)).astype(object)
                sums = more if sums is None else sums + more
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(map(Decimal, sums), _WHOLE)], ["at", "total"])

    rows = vectors.mapInArrow(run, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total")).collect()
    return [int(r.total) for r in sorted(rows)]


def _squares(y: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension, then of the sum of each pair of dimensions."""
    pairs = [((y[:, i + 1:] + y[:, i:i + 1])**2).sum(0) for i in range(y.shape[1] - 1)]
    return np.concatenate([(y * y).sum(0), *pairs])


def fit(embeddings: DataFrame, vector: str = "embedding", components: int = 8, scale: int = 1024) -> Whitening:
    """Learn the ``components`` directions of most variance from all usable vectors.

    A vector is not usable if it is null or empty, has a null, NaN, infinite or very large entry
    (``LIMIT``), or is not of the most frequent width (of equally frequent ones, the
    smallest). Repeated rows count as often as they occur. Directions without variance
    are left out, so few or equal vectors give fewer components, and no vectors none.
    Eigenvectors have either sign. Other columns are not read."""
    values = embeddings.select(F.col(vector).cast("array<double>").alias("vector"))
    widths = (values.where(_usable(F.col("vector"), scale)).groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), "width").limit(1).collect())
    if not widths:
        return Whitening(scale, 0, *[np.zeros(0, np.int64)] * 2, np.zeros((0, 0)), np.zeros(0))
    width, n = widths[0]
    values = values.where(_usable(F.col("vector"), scale, width))
    sums = _totals(values, lambda v: _steps(v, width, scale).sum(0))
    centre = np.array([(2 * s + n) // (2 * n) for s in sums])
    rest = [s - n * int(c) for s, c in zip(sums, centre)]

    # Sums of int64 stay below 2^63, if need be over a few rows at once.
    def measure(v: pa.Array) -> np.ndarray:
        y = _steps(v, width, scale) - centre
        size = max(1, 2**62 // max(1, 4 * int(np.abs(y).max())**2))
        return sum(_squares(y[k:k + size]).astype(object) for k in range(0, len(y), size))

    squares = _totals(values, measure)
    own = [n * q - r * r for q, r in zip(squares, rest)]       # n^2 times the variance
    covariance = np.diag([v / n**2 for v in own])
    pairs = iter(squares[width:])
    for i in range(width):
        for j in range(i + 1, width):
            both = n * next(pairs) - (rest[i] + rest[j])**2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    total = sum(own) / n**2
    held = variances > total * width * np.finfo(float).eps
    variances = variances[held]
    return Whitening(scale, n, centre, np.array(rest), directions[:, held] / np.sqrt(variances), variances / (total or 1))


def apply(embeddings: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each usable vector (see ``fit``): the key, ``whitened`` (its place on each
    component, with mean 0 and variance 1 over the fit) and ``deviation``, the exact
    squared distance from the mean in steps, times the squared number of vectors in the fit."""
    n, mean = model.n, model.rest / max(1, model.n)
    high, low = model.rest >> 20, model.rest & (2**20 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _steps(batch.column(1), model.width, model.scale) - model.centre
            places = (y - mean) @ model.components
            # |n y - rest|^2, in numbers that grow beyond 64 bits.
            mixed = (y @ high).astype(object) * 2**20 + (y @ low)
            deviation = (y * y).sum(1).astype(object) * n**2 - mixed * (2 * n) + sum(int(r)**2 for r in model.rest)
            offsets = pa.array(np.arange(len(y) + 1) * places.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(Decimal, deviation), _WHOLE), pa.ListArray.from_arrays(offsets, pa.array(places.ravel()))],
                ["key", "deviation", "whitened"])

    kind = embeddings.schema[key].dataType.simpleString()
    values = embeddings.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    usable = _usable(F.col("vector"), model.scale, model.width) if n else F.lit(False)
    return (values.where(usable).mapInArrow(run, f"key {kind}, deviation decimal(38,0), whitened array<double>")
            .withColumnRenamed("key", key))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of the column ``whitened`` and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return 0.0
    at = lambda k: F.col("whitened")[k]
    found = whitened.agg(*[F.covar_pop(at(i), at(j)).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
