"""PCA whitening for embeddings: centre them, project onto the principal components and scale to unit variance.

Fitting makes two passes, one for the mean and one for the centred cross-products, so a large common offset causes no
loss of precision. Each task emits one matrix of partial sums. Nothing else is shuffled or collected, regardless of the
row count.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.llm.arrays import lengths_to_offsets
from fundnav.llm.feast import find_leading_eigenpairs
from fundnav.llm.frames import named, rebatch, with_batch_results

_BATCH_ENTRIES = 1 << 20


class WhiteningModel(NamedTuple):
    """Whitening parameters fitted on ``count`` vectors.

    ``components`` has one unit-norm column per entry of ``variances``, in descending order of variance.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_finite(vector: Column | str) -> Column:
    """Return whether every element is a finite number, or null for a null vector."""
    return F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )


def _filter_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors of length ``dimensions``, and a matrix with those vectors as rows."""
    is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == (
        dimensions or -1
    )
    values = (
        vectors.filter(is_valid)
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )
    matrix = values.reshape(is_valid.sum(), dimensions)
    is_valid[is_valid] = finite_mask = np.isfinite(matrix).all(axis=1)
    return is_valid, matrix[finite_mask]


def _compute_mean(vectors: DataFrame) -> np.ndarray:
    """Return the mean of the finite vectors of the most common length, breaking ties by the greatest length."""
    exploded = vectors.filter(is_finite("vector")).select(
        F.size("vector").alias("length"), F.posexplode("vector")
    )
    means = exploded.groupBy("length", "pos").agg(
        F.count("*").alias("count"), F.avg("col").alias("mean")
    )
    mean_vector = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
        "mean"
    )
    most_common = (
        means.groupBy("length", "count")
        .agg(mean_vector)
        .orderBy(F.desc("count"), F.desc("length"))
        .first()
    )
    return np.array(most_common.mean if most_common else [], float)


def _compute_moments(
    vectors: DataFrame, centre: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance of the valid vectors, using cross-products about an approximate mean.

    A 1 is prepended to each centred vector, so the same sums also yield the count and the residual mean.
    """
    size = len(centre) + 1

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in rebatch(batches, "vector", _BATCH_ENTRIES):
            centred = np.insert(
                _filter_valid_vectors(batch["vector"], len(centre))[1] - centre,
                0,
                1.0,
                axis=1,
            )
            products += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            {"cell": flat_indices, "product": products.flat[flat_indices]}
        )

    partial_sums = vectors.mapInArrow(sum_cross_products, "cell long, product double")
    sums = partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    upper = np.zeros((size, size))
    upper.flat[sums["cell"].to_numpy()] = sums["product"].to_numpy()
    moments = (upper + np.triu(upper, 1).T) / max(upper[0, 0], 1)
    residual_mean = moments[0, 1:]
    return (
        int(upper[0, 0]),
        centre + residual_mean,
        moments[1:, 1:] - np.outer(residual_mean, residual_mean),
    )


def fit_whitening(
    df: DataFrame, components: int | None = None, vector_column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``components`` principal components (default: all), using the population covariance.

    Only valid vectors are used: those with the most common length and only finite, non-null elements. Rows are not
    deduplicated. Zero-variance directions cannot be whitened and are dropped, so the model may have fewer components
    than requested, and has none if the input is empty or all vectors are equal.
    """
    vectors = df.select(named(vector_column).alias("vector"))
    count, mean, covariance = _compute_moments(vectors, _compute_mean(vectors))
    if not np.isfinite(np.linalg.norm(covariance)):
        raise OverflowError(
            "The vectors are too large for their covariance to be held in doubles; scale them down."
        )
    # Treat variance within the floating-point rounding error of the mean as zero.
    has_variance = np.trace(covariance) > np.sum(np.spacing(mean) ** 2)
    num_components = len(mean) if components is None else components
    variances, eigenvectors = find_leading_eigenpairs(
        df.sparkSession, covariance, num_components if has_variance else 0
    )
    return WhiteningModel(
        count, mean, eigenvectors, variances, float(np.trace(covariance))
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with one element per model component, or null for an invalid vector.

    Rows, including duplicates, are transformed independently and without a shuffle. Empty input gives empty output.
    """
    projection = model.components / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> list[pa.Array]:
        is_valid, matrix = _filter_valid_vectors(vectors, len(model.mean))
        offsets = lengths_to_offsets(is_valid * len(model.variances))
        values = (matrix - model.mean) @ projection
        return [
            pa.ListArray.from_arrays(offsets, values.ravel(), mask=pa.array(~is_valid))
        ]

    return with_batch_results(
        df, vector_column, project, "whitened array<double>", _BATCH_ENTRIES
    )


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the covariance of all ``whitened`` rows and the identity."""
    size = len(model.variances)
    _, _, covariance = _compute_moments(
        whitened.select(F.col("whitened").alias("vector")), np.zeros(size)
    )
    return float(np.abs(covariance - np.eye(size)).max(initial=0))
