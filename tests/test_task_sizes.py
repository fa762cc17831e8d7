"""Tests that the partition count scales with the row count, keeping per-task memory bounded."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundnav.quality import restatements
from fundnav.session import materialize
from tests.compare import values


def generate_versions(
    spark, row_count: int, company_id_expr: str, index_expr: str
) -> DataFrame:
    df = spark.range(row_count).selectExpr(
        *[
            f"'any' AS {name}"
            for name in ("source_table", "fund_name", "transaction_type")
        ],
        f"{company_id_expr} AS company_id",
        "date'2021-03-31' AS transaction_date",
        f"cast({index_expr} AS decimal(10, 6)) AS transaction_index",
        "cast(id AS decimal(18, 4)) AS transaction_amount",
    )
    return materialize(df)


def assert_balanced_partitions(df: DataFrame, expected_count: int) -> None:
    partition_sizes = Counter(
        values(df.select(F.spark_partition_id().alias("task")), "task")
    )
    assert (
        partition_sizes.total() == expected_count
        and max(partition_sizes.values()) < 2_000
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("fundnav.operators.skew.ROWS_PER_TASK", 2_000)


@pytest.mark.parametrize("figures", [10_000, 40_000])
def test_find_index_anomalies_bounds_partition_size(spark, figures):
    assert_balanced_partitions(
        restatements.find_index_anomalies(
            generate_versions(spark, 2 * figures, "id div 2", "id % 2 + 2")
        ),
        figures,
    )


def test_find_ties_bounds_partition_size(spark):
    assert_balanced_partitions(
        restatements.find_ties(generate_versions(spark, 80_000, "id div 2", "1")),
        40_000,
    )


def test_find_ties_is_consistent_for_hot_and_regular_keys(spark):
    ties_df = restatements.find_ties(
        generate_versions(spark, 100_004, "if(id < 4, 1, NULL)", "id % 2 + 1")
    )
    actual = values(
        ties_df, "company_id", "transaction_index", "row_count", "affects_current"
    )
    expected = [
        (1, 1, 2, False),
        (1, 2, 2, True),
        (None, 1, 50_000, False),
        (None, 2, 50_000, True),
    ]
    assert Counter(actual) == Counter(expected)


def test_measure_restatements_bounds_partition_size(spark):
    assert_balanced_partitions(
        restatements.measure_restatements(
            generate_versions(spark, 80_000, "id div 2", "id % 2 + 1")
        ),
        40_000,
    )
