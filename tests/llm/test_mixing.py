import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce
from itertools import cycle, islice

import pytest
from xxhash import xxh64_intdigest

from fundnav.llm.jobs import source_mix
from fundnav.llm.mixing import plan_mix, apply_mix_plan
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_text,
    read_sample_table,
    split_words,
)


def compute_exact_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped.values())
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if words_per_weight * uncapped[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in uncapped.items()
            }
        targets |= capped


def assert_meets_targets(plan: list) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        assert all(row.taken <= 3 * row.size for row in rows)
        epochs = [row.taken / row.size for row in rows if row.size] or [0]
        assert (
            max(epochs) - min(epochs) <= 1
            and sum(epoch % 1 > 0 for epoch in epochs) <= 1
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    sources = (
        ["hot"] * 300 + ["b", "B", "é", "～", "🙂", "", "1:", None] * 12 + ["tiny", "a"]
    )
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 40)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS]
    return [
        *rows,
        rows[0],
        rows[0],
        (-1, None, None, "empty"),
        (-2, random_text(rng, 30_000), None, "long"),
    ]


def test_edge_case_sources_meet_targets_regardless_of_partitioning(
    spark, settings, rows
):
    plan = plan_mix(documents(spark, rows), (5, 2, 1)).collect()
    assert len(plan) == len(rows) and all(
        row.size == len(split_words(row.text)) for row in plan
    )
    assert_meets_targets(plan)
    settings({"spark.sql.shuffle.partitions": "19"})
    assert Counter(
        plan_mix(documents(spark, reversed(rows)), (5, 2, 1)).collect()
    ) == Counter(plan)


def test_mix_word_counts_match_plan(spark, rows):
    plan_df = plan_mix(
        documents(spark, rows),
        {"hot": 2, "long": 1.5, "tiny": 1, "absent": 9},
        share=0.8,
    )
    text_by_id = {doc_id: text for doc_id, text, *_ in rows}
    word_counts = Counter()
    for row in apply_mix_plan(plan_df).collect():
        assert text_by_id[row.doc_id].startswith(row.text) and row.epoch < 3
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {
        source: round(target)
        for source, target in values(plan_df, "source", "target")
        if target
    }
    assert set(word_counts) == {"hot", "long", "tiny"}


def test_job_matches_cycling_through_each_source_up_to_its_budget(spark, medium_dir):
    def hash_row(row: dict) -> int:
        """Reproduce Spark's xxhash64 of the seed, ID and text, where each field's hash seeds the next."""
        fields = [
            bytes(4),
            row["doc_id"].to_bytes(8, "little", signed=True),
            row["text"].encode(),
        ]
        return reduce(lambda seed, field: xxh64_intdigest(field, seed), fields, 42)

    doc_ids_by_source = defaultdict(list)
    expected_counts = Counter()
    for row in sorted(read_sample_table(medium_dir, "documents"), key=hash_row):
        doc_ids_by_source[row["source"]] += [row["doc_id"]] * len(
            split_words(row["text"])
        )
    for source, target in compute_exact_targets(
        {source: len(doc_ids) for source, doc_ids in doc_ids_by_source.items()}
    ).items():
        expected_counts.update(
            islice(cycle(doc_ids_by_source[source]), int(target + Fraction(1, 2)))
        )
    assert (
        Counter(dict(values(source_mix(spark, medium_dir), "doc_id", "taken")))
        == expected_counts
    )


def test_job_meets_targets_without_shuffling_text_column(spark, medium_dir):
    plan_df = source_mix(spark, medium_dir)
    assert set(
        re.findall(
            r"row#\d+\.(\w+)", get_physical_plan(plan_df).partition("Exchange")[2]
        )
    ) == {"doc_id", "source"}
    assert_meets_targets(plan_df.collect())
