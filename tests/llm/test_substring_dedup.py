import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundnav.llm.arrays import gather_bytes
from fundnav.llm.jobs import repeated_passages
from fundnav.llm.substring_dedup import (
    _compute_anchors,
    _find_hot_anchors,
    remove_repeated_passages,
)
from fundnav.llm.suffix_array import common_prefix_lengths, sort_suffixes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_sample_table
from tests.measure import recorded_stages

BYTE_RUNS = st.lists(
    st.tuples(st.sampled_from(b"\0\1ab\xff"), st.integers(1, 30)),
    min_size=1,
    max_size=20,
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Deduplicate substrings by brute force and return (doc_id, kept bytes, removed spans) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_substring.setdefault(text[start : start + length], doc_id)
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[text[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                kept_bytes,
                tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, length, **options):
    deduped_rows = remove_repeated_passages(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, bytes(row.kept_bytes), tuple(map(tuple, row.removed_spans)))
        for row in deduped_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))


@settings(max_examples=300, deadline=None, database=None)
@given(
    BYTE_RUNS, st.integers(1, 4), st.integers(1, 60), st.randoms(use_true_random=True)
)
def test_two_stage_suffix_sort_matches_naive_sort(runs, copies, depth, rng):
    text = b"".join(bytes([byte]) * count for byte, count in runs) * copies
    sample_fraction = rng.choice([0.1, 0.7, 1])
    starts = [
        start
        for start in range(len(text) - depth + 1)
        if rng.random() < sample_fraction
    ]
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, np.array(starts, np.int64), depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == starts and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert common_prefix_lengths(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("lengths", [[], [0, 0], [12, 40, 1], [13, 0, 60, 13]])
def test_gather_bytes_matches_slicing_for_overlapping_ranges(lengths):
    text = bytes(range(100))
    starts = [87, 5, 40, 41][: len(lengths)]
    gathered = gather_bytes(
        np.frombuffer(text, np.uint8),
        np.array(starts, np.int64),
        np.array(lengths, np.int32),
    )
    assert gathered.tobytes() == b"".join(
        text[start : start + length] for start, length in zip(starts, lengths)
    )


def test_removes_substrings_seen_in_earlier_documents(spark):
    rows = enumerate(
        ["abcdef", "xxabcdeyy", "cdeyy-xxab", "ef", "efxx", "qrstqrst", "abcdqrst"], 1
    )
    deduped = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), length=4).collect()
    }
    assert [deduped[doc_id].kept_bytes for doc_id in range(1, 8)] == [
        b"abcdef",
        b"xxyy",
        b"-",
        b"ef",
        b"efxx",
        b"qrstqrst",
        b"",
    ]
    assert deduped[7].removed_spans == [(0, 8)]


@pytest.mark.parametrize(
    "options",
    [{}, {"task_bytes": 9_000, "fan_out": 6}],
    ids=["direct", "relayed in loads"],
)
def test_dedup_matches_brute_force_on_edge_cases_and_hot_passages(spark, options):
    rng = random.Random(1)
    line = random_text(rng, 15)
    long_text = random_text(rng, 9_000)
    texts = [
        f"{random_text(rng, rng.randint(0, 9))}\n{line}\n{random_text(rng, rng.randint(0, 9))}"
        for _ in range(300)
    ]
    texts += [
        long_text,
        long_text[19_000:45_000],
        "a" * 30_000,
        "a" * 49,
        "a" * 50,
        "word " * 6_000,
        "word " * 11,
        "é" * 40,
    ]
    texts += ["è" + "é" * 25, line[:49], line[:50], *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (None, line),
        (None, line),
        (-(2**63), long_text[:70]),
        (2**63 - 1, line),
        rows[0],
        (rows[1][0], long_text[100:900]),
    ]
    assert_matches_brute_force(spark, rows, 50, **options)


def test_repeated_passages_job_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_table(small_dir, "documents")
    ]
    sizes = [len((text or "").encode()) for _, text in rows]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (doc_id, kept_bytes, spans) in zip(sizes, brute_force_dedup(rows, 50))
    ]
    assert sorted(repeated_passages(spark, small_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("tasks", [50, 200])
def test_hot_anchor_detection_is_exact_and_shuffles_few_records(spark, tasks):
    # Synthetic random bytes around one shared passage. The sample covers the entire input.
    rng = random.Random(2)
    passage = rng.randbytes(120)
    texts = [rng.randbytes(500) + passage + rng.randbytes(500) for _ in range(1_000)]
    total_bytes = sum(map(len, texts))
    anchor_counts = Counter(
        anchor
        for text in texts
        for anchor in _compute_anchors(np.frombuffer(text, np.uint8), 50).tolist()
    )
    expected = sorted(
        anchor
        for anchor, count in anchor_counts.items()
        if count >= total_bytes / tasks / 8
    )
    rows = [(doc_id, 0, 0, text) for doc_id, text in enumerate(texts)]
    chunks_df = spark.createDataFrame(
        rows, "doc long, variant long, start int, piece binary"
    ).coalesce(4)
    with recorded_stages(spark) as stages:
        hot_anchors = _find_hot_anchors(chunks_df, 50, total_bytes, tasks)
    assert expected and sorted(hot_anchors.tolist()) == expected
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
