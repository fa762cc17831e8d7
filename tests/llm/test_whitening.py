import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundnav.llm.feast import (
    EigenvalueCounter,
    partition_spectrum,
    find_eigenpairs_in_interval,
    eigenvalue_tolerance,
)
from fundnav.llm.jobs import whitened_vectors, build_whitening_report
from fundnav.llm.whitening import fit_whitening, identity_error, whiten

# Mix arbitrary variances with edge cases: equal, nearly equal, tiny and zero.
SPECTRA = st.lists(
    st.sampled_from([1.0, 1 + 1e-13, 0.5, 1e-7, 0.0]) | st.floats(1e-3, 1),
    min_size=1,
    max_size=50,
)


def matrix_with_eigenvalues(eigenvalues: list[float], seed: int) -> np.ndarray:
    """Return a symmetric matrix with the given eigenvalues. Seed 0 produces a diagonal matrix."""
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    ).Q
    matrix = rotation * eigenvalues @ rotation.T if seed else np.diag(eigenvalues)
    return (matrix + matrix.T) / 2


def table(spark, vectors, element_type=pa.float64()):
    columns = [
        pa.array(range(len(vectors)), pa.int64()),
        pa.array(vectors, pa.list_(element_type)),
    ]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def collect_whitened_vectors(df, model) -> list:
    return whiten(df, model).toArrow().sort_by("vec_id")["whitened"].to_pylist()


@settings(max_examples=200, deadline=None, database=None)
@given(spectrum=SPECTRA.filter(any), seed=st.integers(0, 5), wanted=st.integers(1, 60))
def test_spectrum_intervals_cover_all_leading_eigenpairs(spectrum, seed, wanted):
    spectrum = np.sort(spectrum)[::-1] / np.linalg.norm(spectrum)
    matrix = matrix_with_eigenvalues(spectrum, seed)
    pairs = [
        find_eigenpairs_in_interval(matrix, interval)
        for interval in partition_spectrum(matrix, wanted)
    ]
    eigenvalues = np.concatenate([pair[0] for pair in pairs])
    eigenvectors = np.hstack([pair[1] for pair in pairs])
    assert len(eigenvalues) >= min(
        wanted, np.sum(spectrum > eigenvalue_tolerance(len(spectrum)))
    )
    assert np.sort(eigenvalues)[::-1] == pytest.approx(
        spectrum[: len(eigenvalues)], abs=1e-14
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-13
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-7


def test_eigenvalue_counter_handles_zero_pivot():
    counter = EigenvalueCounter(np.array([[2.0, 1, 0], [1, 2, 0], [0, 0, 5]]))
    assert counter.count_above(np.array([0.0, 2, 4, 6])).tolist() == [3, 2, 1, 0]


def test_missed_eigenvalue_raises_arithmetic_error():
    matrix = matrix_with_eigenvalues([0.6, 0.55, 0.1], seed=1)
    [interval] = partition_spectrum(matrix, 2)
    with pytest.raises(ArithmeticError):
        find_eigenpairs_in_interval(matrix, interval._replace(in_reach=1))


def test_whitening_matches_dense_solver_for_vectors_with_large_mean(spark):
    rng = np.random.default_rng(3)
    vectors = (
        rng.standard_normal((900, 80))
        @ matrix_with_eigenvalues(np.geomspace(1, 0.01, 80), seed=2)
        + 1e7
    )
    df = table(spark, vectors.tolist()).repartition(5)
    model = fit_whitening(df)
    centred = (vectors - 1e7) - (vectors - 1e7).mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, ::-1]
    actual = np.array(collect_whitened_vectors(df, model))
    assert model.explained == pytest.approx(
        eigenvalues[::-1] / eigenvalues.sum(), rel=1e-9
    )
    assert (
        np.abs(actual - expected * np.sign(np.sum(actual * expected, axis=0))).max()
        < 1e-6
    )
    assert (
        identity_error(whiten(df, model), model)
        < 1e-9
        < identity_error(whiten(df.limit(9), model), model)
    )


def test_all_components_are_whitened_despite_extreme_outlier(spark):
    vectors = np.random.default_rng(4).standard_normal((300, 16))
    vectors[0] *= 1e6
    df = table(spark, vectors.tolist())
    model = fit_whitening(df, components=8)
    assert len(model.variances) == 8 and identity_error(whiten(df, model), model) < 1e-4


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    valid_vectors = [[0.0, 0.0], [4.0, 0.0], [0.0, 2.0], [4.0, 2.0]] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = table(spark, valid_vectors + invalid_vectors)
    model = fit_whitening(df)
    assert (model.count, model.explained.tolist()) == (8, pytest.approx([0.8, 0.2]))
    expected_corners = [
        pytest.approx(corner) for corner in ([-1, -1], [1, -1], [-1, 1], [1, 1])
    ]
    assert collect_whitened_vectors(df, model) == expected_corners * 2 + [None] * len(
        invalid_vectors
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[1.0, 2, 3], [2.0, 4, 6], [0.0] * 3], 1),
    ],
)
def test_zero_variance_components_are_dropped(spark, vectors, components):
    assert (
        len(fit_whitening(table(spark, vectors), components=8).variances) == components
    )


def test_deviation_is_exact_or_null_on_overflow(spark):
    def collect_deviations(vectors):
        return [
            row.deviation
            for row in build_whitening_report(
                table(spark, vectors, pa.int64()), 1
            ).collect()
        ]

    assert (
        collect_deviations([[10**15, 1], [10**15 + 999_999_999, 3], None, [None, 1]])
        == [999_999_999**2 + 4] * 2
    )
    assert collect_deviations([[0], [2**40]]) == [None, None]
    assert collect_deviations([]) == []


def test_whitened_vectors_job_output_has_identity_covariance(spark, small_dir):
    whitened = np.array(
        whitened_vectors(spark, small_dir, components=20)
        .toArrow()["whitened"]
        .to_pylist()
    )
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(20)).max() < 1e-10
