import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from fundnav.crosscheck import build_crosscheck_sql
from fundnav.llm import bloom
from fundnav.llm.exact_dedup import mark_exact_copies
from fundnav.llm.jobs import exact_copies
from tests.compare import assert_same_table, values
from tests.llm.corpus import documents, read_sample_table

LONG_TEXT = "long text " * 100_000

# Each case is an input row followed by its expected keep_id, group_size and kept values.
CASES = [
    ((5, "a b"), 9, 4, False),
    ((9, " a\tb\n"), 9, 4, True),
    ((11, "a\v\f\rb"), 9, 4, False),
    ((None, "a   b"), 9, 4, False),
    ((12, "A b"), 12, 1, True),
    ((13, "a b"), 13, 1, True),
    ((20, None), 22, 3, False),
    ((21, ""), 22, 3, False),
    ((22, " "), 22, 3, True),
    ((30, "twice"), 30, 2, True),
    ((30, "twice"), 30, 2, False),
    ((30, "other"), 30, 1, True),
    ((40, LONG_TEXT), 40, 2, True),
    ((41, LONG_TEXT), 40, 2, False),
    ((42, LONG_TEXT + "!"), 42, 1, True),
    ((None, "no id"), None, 1, True),
]


@pytest.mark.parametrize(
    "options",
    [{}, {"content_hash": lambda text: F.length(text) % 2}],
    ids=["md5", "colliding"],
)
def test_keeps_one_row_per_text_regardless_of_hash_collisions(spark, options):
    result = mark_exact_copies(documents(spark, [row for row, *_ in CASES]), **options)
    expected = [(row[0], *expected_values) for row, *expected_values in CASES]
    assert sorted(
        values(result, "doc_id", "keep_id", "group_size", "kept"), key=repr
    ) == sorted(expected, key=repr)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(100_000)
    keys = spark.range(0, 100_000, 10)
    candidates, non_matches = (
        set(values(split, "id"))
        for split in bloom.split_by_bloom_filter(df, keys, "id")
    )
    assert (
        candidates >= set(range(0, 100_000, 10))
        and len(candidates) < 10_050
        and non_matches == set(range(100_000)) - candidates
    )
    monkeypatch.setattr(bloom, "_MAX_KEYS", 9_999)
    assert [split.count() for split in bloom.split_by_bloom_filter(df, keys, "id")] == [
        100_000,
        0,
    ]


def test_job_matches_brute_force(spark, medium_dir):
    groups = defaultdict(list)
    for row in read_sample_table(medium_dir, "documents"):
        groups[b"".join(row["text"].encode().split())].append(
            (-len(row["text"]), row["doc_id"])
        )
    expected = [
        (
            doc_id,
            min(members)[1],
            len(members),
            doc_id == min(members)[1],
            hashlib.sha256(content).hexdigest(),
        )
        for content, members in groups.items()
        for _, doc_id in members
    ]
    assert sorted(exact_copies(spark, medium_dir).collect()) == sorted(
        expected
    ) and len(groups) < len(expected)


def test_job_matches_crosscheck_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(build_crosscheck_sql("exact_copies")).to_arrow_table()
    assert_same_table(exact_copies(spark, medium_dir).toArrow(), expected)
