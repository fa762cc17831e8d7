import math
from collections import Counter

import numpy as np
import pytest

from fundnav.llm.embedding_dedup import mark_near_vectors
from fundnav.llm.jobs import near_vectors
from fundnav.llm.subspaces import SubspaceGrid, find_close_pairs, normalize_and_rotate
from tests.compare import values
from tests.llm.corpus import read_sample_table, connected_component_ids


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def generate_clusters(
    rng: np.random.Generator, sizes: list[int], dim: int
) -> np.ndarray:
    """Generate vector clusters with pairwise cosine similarities both above and below the 0.98 threshold."""
    centroids = np.repeat(rng.normal(size=(len(sizes), dim)), sizes, axis=0)
    return (centroids + 0.15 * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (len(centroids), 1)
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = connected_component_ids(ids.tolist(), zip(*np.nonzero(adjacency)))
    return sorted(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids,
            (ids == component_ids).tolist(),
        )
    )


@pytest.mark.parametrize(
    "length, cuts", [(3, 5), (20, 0), (64, 3), (64, 30), (200, 12)]
)
def test_grid_candidates_include_all_similar_pairs(length, cuts):
    vectors = generate_clusters(
        np.random.default_rng(length), [300, 10, 4, 2, 1, 1], length
    )
    vector_indices, cells, codes = SubspaceGrid(0.98, cuts).place(
        normalize_and_rotate(vectors)
    )
    is_candidate = np.zeros((len(vectors), len(vectors)), bool)
    for cell in np.unique(cells):
        members = vector_indices[cells == cell]
        cell_codes = codes[cells == cell]
        for left, right in find_close_pairs(cell_codes, cell_codes, 0.98):
            is_candidate[members[left], members[right]] = True
    assert (
        is_candidate[cosine_similarity_matrix(vectors) >= 0.98].all()
        and not is_candidate[cosine_similarity_matrix(vectors) < 0.5].any()
    )


def test_pair_in_multiple_groups_is_counted_once(spark):
    vectors = generate_clusters(np.random.default_rng(14), [12] * 40 + [3] * 40, 96)
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result = mark_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )
    assert values(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force_dedup(rows)


def test_skewed_cells_and_transitive_chains_match_brute_force(spark):
    rng = np.random.default_rng(12)
    chain = np.zeros((20, 16))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(20) * 0.19), np.sin(
        np.arange(20) * 0.19
    )
    vectors = np.concatenate(
        [
            generate_clusters(rng, [150, 30, 2, 2] + [1] * 60, 16),
            chain,
            np.repeat(chain[:1], 100, axis=0),
        ]
    )
    rows = list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            vectors.tolist(),
            [1] * 20 + [0] * len(vectors),
        )
    )
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    result = mark_near_vectors(df, slice_rows=40)
    assert values(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force_dedup(rows)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    expected = {
        (vec_id, 0, vec_id): (vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    }
    expected |= {
        (1, 3, 1): ([1.0, 0.0], 1),
        (2, 3, 1): ([1.0, -0.0], 1),
        (3, 3, 1): ([1e300, 1e299], 1),
        (None, 3, 1): ([1e-310, 0.0], 1),
        (4, 0, 4): ([1.0, 0.0, 0.0], 1),
        (5, 0, 5): ([-1.0, 0.0], 1),
        (6, 0, 6): ([1.0, 0.0], None),
        (7, 0, 7): ([1.0, 0.0], None),
        (8, 1, 8): ([1.0, 0.0], 2),
        (9, 1, 8): ([0.9800001, math.sqrt(1 - 0.9800001**2)], 2),
        (10, 0, 10): ([0.9799999, -math.sqrt(1 - 0.9799999**2)], 2),
        (10, 1, 10): ([5.0], 2),
        (11, 1, 10): ([7.0], 2),
    }
    rows = [(vec_id, *value) for (vec_id, _, _), value in expected.items()]
    result = mark_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )
    assert Counter(values(result, "vec_id", "n_links", "component_id")) == Counter(
        list(expected)
    )


def test_job_finds_near_duplicates_injected_into_sample_data(
    spark, small_dir, tmp_path
):
    rng = np.random.default_rng(13)
    rows = [tuple(row.values()) for row in read_sample_table(small_dir, "embeddings")]
    rows += [
        (-vec_id - 1, np.float32(v + rng.normal(0, 0.025, len(v))).tolist(), label)
        for vec_id, v, label in rows[:100]
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = sorted(near_vectors(spark, str(tmp_path)).collect())
    assert (
        actual == brute_force_dedup(rows)
        and 20 < sum(not row.kept for row in actual) < 100
    )
