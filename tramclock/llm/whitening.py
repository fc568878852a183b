"""Whitening of vectors along the leading principal directions, found by slicing the spectrum.

Spark adds up counts, sums and centred products over all vectors. What then remains is one square matrix of the vectors'
length. Shifted by a trial value and factored as LDLᵀ, it shows by the signs of D how many eigenvalues lie above that
value (Sylvester's law of inertia). Such counts cut the spectrum into slices with one eigenvalue each, a Rayleigh
quotient iteration closes in on it, and the counts at the slice's ends prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramclock.runtime import ship_package

#: Bound on the growth of pivots in the symmetric factorisation.
GROWTH = (1 + 17**0.5) / 8
#: Eigenvalues below this share of the largest possible one count as no variance.
NO_VARIANCE = 1e-12
#: Slices narrower than this share of the spectrum hold equal eigenvalues.
EQUAL = 1e-13


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive part of D in the shifted LDLᵀ."""
    a = matrix - shift * np.eye(len(matrix))
    above = k = 0

    def swap(i: int, j: int) -> None:
        a[[i, j]] = a[[j, i]]
        a[:, [i, j]] = a[:, [j, i]]

    while k < len(a):
        column = np.abs(a[k + 1 :, k])
        largest = column.max(initial=0.0)
        width = 1
        if largest > 0 and abs(a[k, k]) < GROWTH * largest:
            row = k + 1 + int(column.argmax())
            others = np.abs(a[k:, row])
            others[row - k] = 0
            if abs(a[k, k]) * others.max() < GROWTH * largest**2:
                if abs(a[row, row]) >= GROWTH * others.max():
                    swap(k, row)
                else:
                    swap(k + 1, row)
                    width = 2
        pivot, below = a[k : k + width, k : k + width], a[k + width :, k : k + width]
        if width == 2:
            above += 1  # A pivot of two rows has one eigenvalue of either sign.
            a[k + 2 :, k + 2 :] -= below @ np.linalg.solve(pivot, below.T)
        elif pivot[0, 0] != 0:
            above += int(pivot[0, 0] > 0)
            a[k + 1 :, k + 1 :] -= below @ (below.T / pivot[0, 0])
        k += width
    return above


def rayleigh_iteration(matrix: np.ndarray, start: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its unit vector, at right angles to the columns of ``known``."""
    scale = np.abs(matrix).sum(1).max()
    vector, value = np.random.default_rng(known.shape[1]).standard_normal(len(matrix)), start
    for step in range(40):
        vector -= known @ (known.T @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) < 4e-16 * len(matrix) * scale:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * np.eye(len(matrix)), vector)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues with some variance, falling, and their unit vectors as columns."""
    top = np.abs(matrix).sum(1).max(initial=0.0) * (1 + 1e-9)
    values, vectors = [], np.empty((len(matrix), 0))
    if top == 0:
        return np.empty(0), vectors
    bottom = top * NO_VARIANCE
    slices = [(bottom, top, eigenvalues_above(matrix, bottom), 0)]
    while slices and len(values) < most:
        low, high, above_low, above_high = slices.pop()
        if above_low == above_high:
            continue
        narrow = high - low <= top * EQUAL
        if narrow or above_low - above_high == 1:
            value, vector = rayleigh_iteration(matrix, (low + high) / 2, vectors)
            if narrow or low < value <= high:
                values.append(value)
                vectors = np.column_stack([vectors, vector])
                if above_low - above_high > 1:
                    slices.append((low, high, above_low, above_high + 1))
                continue
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        slices += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return np.array(values), vectors


def task_totals(totals: Callable[[np.ndarray], dict[str, np.ndarray]], length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: add up the arrays that ``totals`` makes of each batch of vectors, one result a task."""

    def add_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = None
        for batch in batches:
            if batch.num_rows:
                found = totals(batch.column("vector").flatten().to_numpy().reshape(-1, length))
                added = found if added is None else {name: added[name] + found[name] for name in found}
        if added is not None:
            places = np.indices(next(iter(added.values())).shape, np.int32)
            columns = {f"at{i}": pa.array(place.ravel()) for i, place in enumerate(places)}
            yield pa.RecordBatch.from_pydict(columns | {name: pa.array(values.ravel()) for name, values in added.items()})

    return add_batches


@dataclass
class Whitening:
    """Means, leading directions and variances of a table of whole-number vectors."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    #: Largest entry by which the covariance of the whitened vectors differs from the identity.
    identity_error: float

    def whitened(self, spark, vector: Column) -> Column:
        """The vector's coordinates along the directions, each with variance 1 over the fitted table."""
        ship_package(spark)
        centre = self.sums // max(self.count, 1)
        rest = (self.sums - centre * self.count) / max(self.count, 1)
        scaled = self.directions / np.sqrt(self.variances)

        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                rows = batch.flatten().to_numpy().reshape(len(batch), len(centre))
                found = ((rows - centre) - rest) @ scaled
                ends = np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

        return F.arrow_udf(project, "array<double>")(vector)


def fitted(vectors: DataFrame, components: int) -> Whitening:
    """Fit a whitening to all rows of ``vectors``, whose column ``vector`` holds as many whole numbers in each row.

    At most ``components`` directions are kept, and none without variance: equal rows, one row or no rows give none.
    Two passes: sums first, then products of the centred vectors, so that a large mean costs no digits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    first = vectors.select(F.size("vector")).first()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), np.empty(0), np.empty((0, 0)), 0.0, 0.0)
    length, vectors = first[0], vectors.select("vector")
    sums = vectors.mapInArrow(task_totals(lambda x: {"n": np.full(length, len(x)), "s": x.sum(0)}, length), "at0 int, n long, s long")
    rows = sums.groupBy("at0").agg(F.sum("n"), F.sum("s")).orderBy("at0").collect()
    count, total = rows[0][1], np.array([r[2] for r in rows])
    centre = total // count
    rest = (total - centre * count) / count

    def products(x: np.ndarray) -> dict[str, np.ndarray]:
        centred = (x - centre).astype(np.float64)
        return {"p": centred.T @ centred}

    cells = vectors.mapInArrow(task_totals(products, length), "at0 int, at1 int, p double").where("at0 <= at1")
    covariance = np.zeros((length, length))
    for i, j, p in cells.groupBy("at0", "at1").agg(F.sum("p")).collect():
        covariance[i, j] = covariance[j, i] = p / count - rest[i] * rest[j]
    variances, directions = leading_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances))).max(initial=0.0)
    return Whitening(count, total, variances, directions, float(np.trace(covariance)), float(error))
