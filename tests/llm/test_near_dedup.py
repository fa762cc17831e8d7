import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundnav.crosscheck import build_crosscheck_sql
from fundnav.llm import near_dedup
from fundnav.llm.jobs import near_copies
from fundnav.llm.minhash import MinMaxHash, Shingles
from fundnav.llm.near_dedup import mark_near_copies, remove_near_duplicates
from tests.compare import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    connected_component_ids,
    split_words,
)


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_dedup(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> Counter:
    ids = [row[0] for row in rows]
    shingle_sets = [shingle_set(row[1], shingle_size) for row in rows]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    labeled_docs = zip(ids, shingle_sets, connected_component_ids(ids, edges))
    return Counter(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in labeled_docs
    )


def marked(spark, rows, shingle_size, threshold_pct, **options) -> Counter:
    marked_df = mark_near_copies(
        documents(spark, rows), shingle_size, threshold_pct / 100, **options
    )
    return Counter(
        map(
            tuple,
            marked_df.select("doc_id", "n_shingles", "component_id", "kept").collect(),
        )
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


@pytest.fixture
def compared_rows(monkeypatch):
    """Record the row count of the tiles passed to each comparison pass."""
    counts, original = [], near_dedup._confirmed_links

    def spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return original(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", spy)
    return counts


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHash(1, Fraction(4, 5), band_rows=6, miss_rate=1e-6)
    word_lists = [[f"{pair}-{word}" for word in range(100)] for pair in range(500)]
    texts = pa.array(
        [" ".join(part) for words in word_lists for part in (words[:90], words[10:])]
    )
    signatures = hasher.signatures(Shingles(texts, 1))
    min_estimate, max_estimate = (
        (signatures[:, ::2] == signatures[:, 1::2]).reshape(2, -1).mean(axis=1)
    )
    assert min_estimate == pytest.approx(
        0.8, abs=0.01
    ) and max_estimate == pytest.approx(0.8, abs=0.01)
    bands = hasher.sketch(texts)[1].to_pylist()
    assert all(set(left) & set(right) for left, right in zip(bands[::2], bands[1::2]))


def test_edge_cases_and_pairs_at_threshold_match_brute_force(spark):
    rng = random.Random(4)
    long_text = random_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += ["same " * 3, "same " * 10_000, "same same"]
    for name, lengths in {"at": (22, 19), "below": (21, 18)}.items():
        texts += [
            " ".join(f"{name}{word}" for word in range(length)) for length in lengths
        ]
    texts += [
        " ".join(f"chain{word}" for word in range(start, start + 60))
        for start in range(0, 120, 3)
    ]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    rows += [
        rows[-1],
        (rows[-2][0], "one two"),
        (None, "one two"),
        (None, "alone here"),
        (None, None),
    ]
    expected = brute_force_dedup(rows, 3, 85)
    assert marked(spark, rows, 3, 85) == expected
    deduped_rows = remove_near_duplicates(documents(spark, rows), 3, 0.85).collect()
    expected_deduped = Counter(
        (doc_id, n_shingles)
        for doc_id, n_shingles, _, is_kept in expected.elements()
        if is_kept
    )
    assert (
        Counter((row.doc_id, len(shingle_set(row.text, 3))) for row in deduped_rows)
        == expected_deduped
    )


def test_finds_pairs_across_slices_of_a_cell(spark, compared_rows):
    rng = random.Random(5)
    base = random_text(rng, 200)
    originals = [f"{base} {random_text(rng, 28)}" for _ in range(12)]
    # Each pair's similarity comes mostly from the prefix shared by all, so the pair only collides in hot buckets.
    texts = [
        *originals,
        *(
            f"{original[: len(base) + 60]} {random_text(rng, 19)}"
            for original in originals
        ),
    ]
    other_base = random_text(rng, 100)
    texts += [
        other_base,
        *(apply_random_edits(rng, other_base, rng.randint(1, 3)) for _ in range(25)),
    ]
    rows = list(enumerate(texts))
    assert marked(spark, rows, 5, 80, slice_bytes=12_000) == brute_force_dedup(
        rows, 5, 80
    )
    assert len(compared_rows) == 2


def test_finds_pairs_sharing_only_one_hot_bucket(spark, monkeypatch):
    def assign_to_single_cell(nodes_df):
        min_node = nodes_df.agg(F.min("node")).first()[0]
        return nodes_df.filter(F.col("node") > min_node).select(
            F.lit(min_node).cast("long").alias("cell"), "node", "weight"
        )

    monkeypatch.setattr(near_dedup, "_cell_members", assign_to_single_cell)
    rng = random.Random(15)
    bases = [random_text(rng, 100) for _ in range(12)]
    rows = list(
        enumerate(
            apply_random_edits(rng, base, rng.randint(0, 2))
            for base in bases * 3 + bases[:1] * 10
        )
    )
    assert marked(spark, rows, 5, 80, slice_bytes=30_000) == brute_force_dedup(
        rows, 5, 80
    )


def test_large_clusters_and_shared_boilerplate_scale_linearly(spark, compared_rows):
    rng = random.Random(6)
    base = random_text(rng, 300)
    boilerplate = random_text(rng, 70)
    pages = [f"{boilerplate} {random_text(rng, 30)}" for _ in range(1_000)]
    texts = [apply_random_edits(rng, base, 1) for _ in range(1_000)] + pages
    near_duplicates = [f"{page} again" for page in pages[:300]]
    actual = marked(
        spark,
        enumerate(texts + ["one and the same"] * 1_000 + near_duplicates),
        5,
        80,
        slice_bytes=200_000,
    )
    assert sorted(doc_id for doc_id, _, _, is_kept in actual if is_kept) == [
        0,
        *range(1_000, 2_001),
    ]
    assert len(compared_rows) == 1 and compared_rows[0] < 10 * len(texts)


def test_job_matches_crosscheck_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(build_crosscheck_sql("near_copies")).to_arrow_table()
    assert_same_table(near_copies(spark, medium_dir).toArrow(), expected)
