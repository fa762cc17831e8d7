"""Tests that compare the generic operators with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from fundnav.operators.graph import assign_components, trace_to_roots
from fundnav.operators.naive_bayes import classify
from fundnav.operators.sets import find_best_matches, count_shared_items
from fundnav.operators.skew import aggregate_by_key
from fundnav.operators.timeline import forward_fill, latest_as_of, nearest, total_as_of
from fundnav.operators.versions import (
    flag_top_ranked,
    rank_by_highest,
    deduplicate_by_rank,
    rank_by_lowest,
)
from tests.compare import assert_same_rows, values


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def create_membership_df(spark, sets: dict[int, set[int]]):
    return spark.createDataFrame(
        [(owner, item) for owner in sets for item in sets[owner]], "owner int, item int"
    )


@pytest.mark.parametrize(
    "hot_rows", [1, 200, 50_000], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_flags_exactly_one_top_ranked_row_per_key(spark, hot_rows):
    rng = random.Random(0)
    choices = [[None] * 20 + [*range(40)], [None, -1, 2], [None, "a", "b"]]
    rows = [tuple(map(rng.choice, choices)) for _ in range(900)]
    df = spark.createDataFrame(rows, "key int, version int, name string")
    ranking = rank_by_highest("version") + rank_by_lowest("name")
    worst_first = sorted(
        rows,
        key=lambda row: (row[1] is None, -(row[1] or 0), row[2] is None, row[2]),
        reverse=True,
    )
    expected = Counter({row[0]: row for row in worst_first}.values())

    flagged = values(
        flag_top_ranked(df, ["key"], ranking, "is_best", hot_rows=hot_rows),
        *df.columns,
        "is_best",
    )
    assert Counter(row[:3] for row in flagged) == Counter(rows)
    assert Counter(row[:3] for row in flagged if row[3]) == expected
    assert (
        Counter(values(deduplicate_by_rank(df, ["key"], ranking), *df.columns))
        == expected
    )


@pytest.mark.parametrize(
    "hot_rows", [1, 200, 50_000], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_aggregate_by_key_is_independent_of_hot_key_threshold(spark, hot_rows):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id % 40) AS key", "id % 7 AS value"
    )

    def count_distinct_values(subset_df):
        return subset_df.distinct().groupBy("key").count()

    assert_same_rows(
        aggregate_by_key(df, ["key"], count_distinct_values, hot_rows),
        count_distinct_values(df),
    )


def test_timeline_lookups_match_range_joins(spark):
    rng = random.Random(0)
    events = [
        (key, day(offset), offset)
        for key in range(3)
        for offset in sorted(rng.sample(range(60), 9))
    ]
    points = [(key, day(offset)) for key in range(4) for offset in range(60)]
    points_df = spark.createDataFrame(points, "key int, day date")
    events_df = spark.createDataFrame(events, "key int, day date, n int")
    offsets = {
        (key, as_of): [
            ((event_date - as_of).days, n) for k, event_date, n in events if k == key
        ]
        for key, as_of in points
    }
    preceding = {
        point: [n for days, n in offsets[point] if days <= 0] for point in points
    }
    nearby = {
        point: [(abs(days), n) for days, n in offsets[point] if abs(days) <= 3]
        for point in points
    }

    def run_lookup(operator, *args):
        return values(
            operator(points_df, events_df, ["key"], "day", *args), "key", "day", "n"
        )

    assert run_lookup(total_as_of, "n") == [
        (*point, sum(preceding[point])) for point in points
    ]
    assert run_lookup(latest_as_of) == [
        (*point, max(preceding[point], default=None)) for point in points
    ]
    assert run_lookup(nearest, 3) == [
        (*point, min(nearby[point])[1]) for point in points if nearby[point]
    ]


def test_forward_fill_respects_mid_period_bounds(spark):
    rows = [
        ("a", date(2023, 5, 5)),
        ("a", date(2024, 2, 10)),
        ("a", date(2024, 2, 29)),
        ("b", date(2024, 4, 2)),
    ]
    series_df = spark.createDataFrame(rows, "key string, day date")
    filled_df = forward_fill(
        series_df,
        ["key"],
        "day",
        date(2024, 1, 15),
        date(2024, 4, 29),
        "month",
        "month_end",
    )
    assert values(filled_df, "month_end", "day") == [
        (date(2024, 1, 31), date(2023, 5, 5)),
        (date(2024, 2, 29), date(2024, 2, 29)),
        (date(2024, 3, 31), date(2024, 2, 29)),
    ]


def test_connected_components_handle_long_chain_hub_and_isolated_nodes(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000), 300)
    edges = [
        (member, f"step {position + offset}")
        for position, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "hub") for member in range(1000, 1500)] * 2
    edges += [(2000, None), (2001, None), (2002, "alone")]
    components_df = assign_components(
        spark.createDataFrame(edges, "member int, shared string"), "member", "shared"
    )
    members_by_component = defaultdict(set)
    for component, member in values(components_df, "component", "member"):
        members_by_component[component].add(member)
    assert list(members_by_component.values()) == [
        set(chain),
        set(range(1000, 1500)),
        {2000},
        {2001},
        {2002},
    ]


def test_trace_to_roots_returns_root_and_depth(spark):
    edges = [(node, node - 1) for node in range(1, 40)] + [(100, 5), (201, 200)]
    roots_df = trace_to_roots(spark.createDataFrame(edges, "node int, parent int"))
    assert values(roots_df, "node", "root", "steps") == [
        (n, 0, n) for n in range(1, 40)
    ] + [(100, 0, 6), (201, 200, 1)]


@pytest.mark.parametrize("tile_size", [3, 256])
def test_counts_shared_items_for_every_overlapping_pair(spark, tile_size):
    rng = random.Random(0)
    sets = {
        owner: set(rng.sample(range(60), 5)) | ({100, 101} if owner % 2 else set())
        for owner in range(40)
    }
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
    ]
    counts_df = count_shared_items(create_membership_df(spark, sets), tile_size)
    assert values(counts_df, *counts_df.columns) == [pair for pair in pairs if pair[2]]


def test_find_best_matches_agrees_with_all_pairs_comparison(spark):
    rng = random.Random(0)

    def generate_random_sets(owners: range) -> dict[int, set[int]]:
        return {
            owner: {int(rng.paretovariate(0.5)) for _ in range(rng.randint(1, 12))}
            for owner in owners
        }

    queries = generate_random_sets(range(300))
    candidates = generate_random_sets(range(200, 500))
    expected = []
    for owner, items in queries.items():
        similar = [
            (-len(items & s), match)
            for match, s in candidates.items()
            if 2 * len(items & s) >= len(items | s)
        ]
        expected += [
            (owner, match, -neg_overlap) for neg_overlap, match in sorted(similar)[:1]
        ]
    assert 50 < len(expected) < 300
    matches_df = find_best_matches(
        create_membership_df(spark, queries), create_membership_df(spark, candidates)
    )
    assert values(matches_df, "owner", "match", "shared") == expected


def test_sparse_naive_bayes_matches_dense_scoring(spark):
    rng = random.Random(0)
    labels = {row_id: rng.choice("aaaabbc") for row_id in range(70)}
    training_rows = [
        (row_id, feature, labels[row_id])
        for row_id in labels
        for feature in rng.sample(range(50), 3)
    ]
    unlabeled = {row_id: rng.sample(range(80), 3) for row_id in range(100, 200)}
    priors = {
        label: count / len(labels) for label, count in Counter(labels.values()).items()
    }
    counts = Counter(row[1:] for row in training_rows)
    totals = Counter(row[1] for row in training_rows)

    def score(label: str, features: list[int]) -> float:
        prior = priors[label]
        return prior * math.prod(
            (counts[f, label] + prior) / (totals[f] + 1) / prior for f in features
        )

    predictions_df = classify(
        spark.createDataFrame(training_rows, "id int, feature int, label string"),
        create_membership_df(spark, unlabeled).toDF("id", "feature"),
        smoothing=1,
    )
    expected = [
        (row_id, max(priors, key=lambda label: score(label, unlabeled[row_id])))
        for row_id in unlabeled
    ]
    assert values(predictions_df, "id", "label") == expected
