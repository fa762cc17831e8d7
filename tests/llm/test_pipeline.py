import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, keep_known_languages, run
from fundnav.session import materialize
from tests.compare import values
from tests.llm.corpus import documents, random_text, split_words


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(14)
    valid_rows = [
        (doc_id, random_text(rng, 80, lang), lang, "abc"[doc_id % 3])
        for doc_id, lang in enumerate(["aa", "bb"] * 15)
    ]
    valid_rows.append((30, random_text(rng, 80), None, "a"))
    invalid_rows = [
        (40, None, "aa", "a"),
        (41, "12 34 !", "bb", "a"),
        (None, None, None, None),
    ]
    exact_duplicates = [
        valid_rows[0],
        (50, valid_rows[1][1].replace(" ", "\n"), "bb", "c"),
    ]
    near_duplicates = [
        (60, valid_rows[2][1] + " kalo", "aa", "b"),
        (61, valid_rows[2][1].upper(), "aa", None),
    ]
    docs_df = documents(
        spark, [*valid_rows, *invalid_rows, *exact_duplicates, *near_duplicates]
    )
    results = []
    for _, stage in STAGES:
        conflicting_columns_df = docs_df.withColumns(
            dict.fromkeys(["kept", "score", "taken", "token_ids"], F.lit("mine"))
        )
        results.append(
            docs_df := materialize(stage(spark, conflicting_columns_df, "unused"))
        )
    language_filtered_df, exact_deduped_df, near_deduped_df, mixed_df, tokens_df = (
        results
    )

    assert all(result.columns == DOCUMENT_COLUMNS for result in results[:-1])
    assert values(language_filtered_df, "doc_id") == [0, *range(31), 50, 60, 61]
    assert values(exact_deduped_df, "doc_id") == [*range(31), 60, 61]
    assert values(near_deduped_df, "doc_id", "text", "lang", "source") == valid_rows
    word_counts = Counter()
    for row in mixed_df.collect():
        assert row.n_chars == len(row.text)
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"a": 1_550, "b": 620, "c": 310}
    assert values(tokens_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in values(mixed_df, "doc_id")
    ]


@pytest.fixture
def on_odd_rows(spark):
    """Return a function that runs one stage on edge cases: a duplicate row, a tie, a very long text, empty texts and nulls."""
    rng = random.Random(15)
    short_text, other_text, long_text = (
        random_text(rng, n_words) for n_words in (40, 40, 30_000)
    )
    rows = [(1, short_text, "aa", "a")] * 2 + [
        (2, short_text),
        (3, long_text, "aa", "a"),
        (None, other_text, "aa", "a"),
    ]
    docs_df = documents(spark, [*rows, (4, "", "aa", "a"), (5, None), (None, None)])
    return lambda stage: dict(STAGES)[stage](spark, docs_df, "unused")


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("language_id", [None, 1, 1, 2, 3]),
        ("exact_dedup", [None, 1, 3, 4]),
        ("near_dedup", [None, None, 1, 1, 3, 4, 5]),
    ],
)
def test_filter_stage_keeps_expected_edge_case_rows(on_odd_rows, stage, kept):
    assert values(on_odd_rows(stage), "doc_id") == kept


def test_mix_includes_null_source_and_drops_empty_texts(on_odd_rows):
    mixed_rows = on_odd_rows("mix_sources").collect()
    assert [row.doc_id for row in mixed_rows if row.source is None] == [2, 2, 2]
    assert (
        all(row.text for row in mixed_rows)
        and sum(len(split_words(row.text)) for row in mixed_rows) == 30_160
    )


def test_tokenizes_all_edge_case_rows(on_odd_rows):
    tokens_df = on_odd_rows("tokenize")
    assert values(tokens_df, "round_trip") == [True] * 8
    assert values(tokens_df.filter("n_tokens = 0"), "doc_id") == [None, 4, 5]


def test_language_filter_does_not_drop_unlabeled_corpus(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "123"), (3, None)])
    assert values(keep_known_languages(spark, docs_df, "unused"), "doc_id") == [1]


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_runs_end_to_end(spark, small_dir, tmp_path, is_empty):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    rows = run(spark, str(tmp_path) if is_empty else small_dir).collect()
    assert bool(rows) != is_empty and all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in rows
    )
