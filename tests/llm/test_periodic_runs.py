import random
import time
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundnav.llm.jobs import looping_passages
from fundnav.llm.periodic_runs import find_periodic_runs, compute_periodic_runs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_sample_table
from tests.llm.plain_runs import (
    collapse_run_words,
    reference_report,
    reference_find_runs,
)

# Repeat sequences recursively to generate runs that nest, overlap and share start positions.
REPETITIVE_SEQUENCES = st.recursive(
    st.lists(st.sampled_from("abA"), max_size=4),
    lambda children: st.builds(
        lambda items, repeats: sum(items, [])[:40] * repeats,
        st.lists(children),
        st.integers(1, 5),
    ),
    max_leaves=8,
)


def find_and_collapse_runs(texts: list[str], min_words: int = 12) -> list[tuple]:
    runs, collapsed = (
        column.to_pylist()
        for column in compute_periodic_runs(pa.array(texts, pa.string()), min_words)
    )
    return [
        ([tuple(run.values()) for run in doc_runs], text.split())
        for doc_runs, text in zip(runs, collapsed)
    ]


def fibonacci_words(count: int) -> list[str]:
    previous, current = ["a"], ["a", "b"]
    while len(current) < count:
        previous, current = current, current + previous
    return current[:count]


@pytest.mark.parametrize("step_words", [1, 256])
@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        REPETITIVE_SEQUENCES | st.lists(st.sampled_from("ab"), max_size=60), max_size=4
    ),
    min_words=st.integers(1, 20),
)
def test_batch_runs_match_brute_force(step_words, texts, min_words):
    runs = [reference_find_runs(words, min_words) for words in texts]
    expected = [
        (doc_runs, collapse_run_words(words, doc_runs))
        for words, doc_runs in zip(texts, runs)
    ]
    with patch("fundnav.llm.periodic_runs._STEP_WORDS", step_words):
        assert (
            find_and_collapse_runs([" ".join(words) for words in texts], min_words)
            == expected
        )


@pytest.mark.parametrize(
    "words",
    [
        fibonacci_words(700),
        [*"ab" * 150, *"aab", *"ab" * 200],
        [*"a" * 300, *"ba" * 300],
    ],
)
def test_finds_all_runs_in_highly_repetitive_texts(words):
    assert find_and_collapse_runs([" ".join(words)])[0][0] == reference_find_runs(words)


@pytest.mark.parametrize("missing", [0, 1, 150])
def test_long_period_must_repeat_in_full(missing):
    period = [f"w{number}" for number in range(700)]
    words = [*period, *period[: len(period) - missing], "end"]
    assert (
        find_and_collapse_runs([" ".join(words)])[0][0]
        == reference_find_runs(words)
        == ([] if missing else [(0, 1400, 700)])
    )


def test_run_requires_twelve_words_and_two_periods_within_one_text():
    seven_words = "a b c d e f g "
    texts = [
        "x " * 11,
        "x " * 12,
        seven_words + seven_words[:-2],
        seven_words * 2,
        "x " * 6,
        "x " * 6,
        "x X " * 6,
    ]
    assert [runs for runs, _ in find_and_collapse_runs(texts)] == [
        [],
        [(0, 12, 1)],
        [],
        [(0, 14, 7)],
        [],
        [],
        [(0, 12, 2)],
    ]


def test_long_texts_take_subquadratic_time():
    passage = random_text(random.Random(1), 100_000)
    start_time = time.process_time()
    repeated_word, repeated_phrase, repeated_passage = find_and_collapse_runs(
        [
            "ha " * 300_000,
            "stop " + "one two three " * 100_000,
            f"{passage} {passage} end",
        ]
    )
    assert time.process_time() - start_time < 30
    assert repeated_word == ([(0, 300_000, 1)], ["ha"])
    assert repeated_phrase == ([(1, 300_000, 3)], ["stop", "one", "two", "three"])
    assert repeated_passage == ([(0, 200_000, 100_000)], [*passage.split(), "end"])


def test_interrupted_runs_take_subquadratic_time():
    start_time = time.process_time()
    interrupted, phase_shifted = find_and_collapse_runs(
        ["ha " * 300_000 + "ho " + "ha " * 300_000, ("a b " * 50_000 + "a ") * 2]
    )
    assert time.process_time() - start_time < 30
    assert interrupted == ([(0, 300_000, 1), (300_001, 300_000, 1)], ["ha", "ho", "ha"])
    runs_spanning_shift = [
        (100_001 - period, 2 * period, period) for period in range(7, 100_002, 2)
    ]
    assert sorted(phase_shifted[0]) == sorted(
        [(0, 100_001, 2), (100_001, 100_001, 2), *runs_spanning_shift]
    )


def test_collapsing_preserves_whitespace_and_edge_case_texts(spark):
    texts = ["Title\n\n" + "buy it now\n" * 5 + "\tThe end.\n", *EDGE_CASE_TEXTS]
    table = (
        find_periodic_runs(documents(spark, enumerate(texts)))
        .toArrow()
        .sort_by("doc_id")
    )
    assert table["runs"].to_pylist() == [[{"start": 1, "length": 15, "period": 3}]] + [
        []
    ] * len(EDGE_CASE_TEXTS)
    assert table["collapsed"].to_pylist() == [
        "Title\n\nbuy it now\n\tThe end.\n",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]


def test_job_matches_brute_force(spark, small_dir):
    expected = [
        reference_report(row["doc_id"], row["text"])
        for row in read_sample_table(small_dir, "documents")
    ]
    assert sorted(looping_passages(spark, small_dir).collect()) == sorted(expected)
