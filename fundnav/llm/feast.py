"""Compute the leading eigenpairs of a covariance matrix by contour integration with FEAST (Polizzi, 2009).

Inertia counts partition the top of the spectrum into intervals and give the number of eigenvalues in each. Integrating
the resolvent around an interval projects onto its eigenvectors, and Rayleigh-Ritz extracts them from that subspace. An
interval has converged once the expected number is found. Intervals are independent, so each runs as one Spark task.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_EIGENVALUES_PER_INTERVAL = 32

# With _NODES quadrature nodes on a half circle, each projection damps components _REACH radii from the centre by a
# factor of over 2,000.
_NODES, _REACH = 16, 1.3
_MAX_PROJECTIONS = 20

_EPSILON = np.finfo(float).eps


def eigenvalue_tolerance(size: int) -> float:
    """Return the smallest eigenvalue safe to divide by, given rounding error in a unit-norm matrix of this size."""
    return 64 * max(size, 64) * _EPSILON


class SpectralInterval(NamedTuple):
    """An interval containing ``count`` eigenvalues.

    ``in_reach`` is the subspace dimension: the number of eigenvalues within ``_REACH`` radii of the centre.
    """

    centre: float
    radius: float
    count: int
    in_reach: int


class EigenvalueCounter:
    """Counts eigenvalues by the signs of the pivots of a shifted LDL factorization (Sylvester's law of inertia).

    Householder reflections first make the matrix tridiagonal, after which each count takes linear time.
    """

    def __init__(self, matrix: np.ndarray):
        self._diagonal = []
        self._beside = [0.0]
        submatrix = matrix.copy()
        while len(submatrix):
            self._diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._beside.append(np.linalg.norm(reflector))
            if self._beside[-1] > _EPSILON**2:
                reflector[0] += math.copysign(self._beside[-1], reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = 2 * (submatrix @ reflector)
                update -= (reflector @ update) * reflector
                submatrix -= np.column_stack([reflector, update]) @ np.stack(
                    [update, reflector]
                )

    def count_above(self, shifts: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for diagonal, off_diagonal in zip(self._diagonal, self._beside):
            pivots = diagonal - shifts - off_diagonal**2 / pivots
            pivots[np.abs(pivots) < _EPSILON**4] = -(_EPSILON**4)
            counts += pivots > 0
        return counts


def partition_spectrum(matrix: np.ndarray, k: int) -> Iterator[SpectralInterval]:
    """Yield intervals, highest first, covering the ``k`` largest eigenvalues of a matrix with a norm of at most 1.

    Each range ``[upper / 2, upper]`` is divided into more cells than there are eigenvalues, and interval boundaries are
    placed at the midpoints of empty cells. This keeps eigenvalues away from the boundaries and ensures that repeated
    eigenvalues fall in the same interval.
    """
    counter = EigenvalueCounter(matrix)
    upper = 1.5
    num_found = 0
    while num_found < k and upper > eigenvalue_tolerance(len(matrix)):
        grid = np.geomspace(upper, upper / 2, 2 * len(matrix) + 2)
        counts_above = counter.count_above(grid)
        empty_cells = np.flatnonzero(counts_above[:-1] == counts_above[1:])
        bounds = np.append(upper, (grid[empty_cells] + grid[empty_cells + 1]) / 2)
        counts = np.append(0, counts_above[empty_cells] - num_found)
        split_index = min(
            np.searchsorted(counts, min(k - num_found, _EIGENVALUES_PER_INTERVAL)),
            len(bounds) - 1,
        )
        if counts[split_index]:
            radius = (bounds[counts == 0][-1] - bounds[split_index]) / 2
            centre = bounds[split_index] + radius
            num_above_upper, num_above_lower = counter.count_above(
                centre + _REACH * radius * np.array([1, -1])
            )
            yield SpectralInterval(
                centre,
                radius,
                int(counts[split_index]),
                int(num_above_lower - num_above_upper),
            )
        upper = bounds[split_index]
        num_found = num_found + counts[split_index]


def find_eigenpairs_in_interval(
    matrix: np.ndarray, interval: SpectralInterval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in the interval and their unit eigenvectors as columns."""
    size = len(matrix)
    # The matrix is real, so the lower half of the contour only contributes the conjugates of the upper half.
    nodes = interval.radius * np.exp(1j * np.pi * (np.arange(_NODES) + 0.5) / _NODES)
    shifted = interval.centre * np.eye(size) - matrix
    identity = np.eye(size)
    basis, previously_converged = (
        np.random.default_rng(0).standard_normal((size, interval.in_reach)),
        False,
    )
    for _ in range(_MAX_PROJECTIONS):
        projected = (
            sum(
                (node * np.linalg.solve(shifted + node * identity, basis)).real
                for node in nodes
            )
            / _NODES
        )
        basis = np.linalg.qr(projected).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        residuals = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        converged = (np.abs(values - interval.centre) < interval.radius) & (
            residuals < 8 * _EPSILON * math.sqrt(size)
        )
        # Small eigenvalues pass the residual test early, so run one more projection to refine their eigenvectors.
        if previously_converged and converged.sum() == interval.count:
            return values[converged], basis[:, converged]
        previously_converged |= converged.sum() == interval.count
    raise ArithmeticError(f"Found {converged.sum()} of the eigenvalues in {interval}.")


def find_leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest non-negligible eigenvalues in descending order, and their unit eigenvectors as columns.

    The largest-magnitude entry of each vector is positive. Repeated eigenvalues get an arbitrary orthonormal basis of
    their eigenspace.
    """
    norm = np.linalg.norm(covariance)
    if not (norm and k):
        return np.empty(0), np.empty((len(covariance), 0))
    matrix = covariance / norm
    intervals = list(partition_spectrum(matrix, k))

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            values, vectors = find_eigenpairs_in_interval(matrix, intervals[index])
            yield pa.record_batch({"value": values, "vector": list(vectors.T)})

    tasks_df = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = (
        tasks_df.mapInArrow(solve_intervals, "value double, vector array<double>")
        .toArrow()
        .sort_by([("value", "descending")])
    )
    vectors = np.stack(eigenpairs["vector"][:k].to_numpy(), axis=1)
    signs = np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
        )
    )
    return eigenpairs["value"][:k].to_numpy() * norm, vectors * signs
