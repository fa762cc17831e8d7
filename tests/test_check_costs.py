"""Tests for the shuffle and compute costs of the data quality checks."""

import re

from fundnav.functions.keys import surrogate_key
from fundnav.quality.checks import (
    find_offenders,
    relationships,
    run_checks,
    unique,
    unique_combination,
)
from fundnav.session import materialize
from tests.compare import values
from tests.measure import recorded_stages


def test_parent_table_is_shuffled_once_for_all_foreign_key_checks(spark, large_tables):
    def make_df(*columns: str):
        return spark.range(1_000, numPartitions=1).selectExpr(*columns)

    tables = {
        "parent": make_df("id"),
        "left": make_df("id + 1 AS first", "if(id < 2, -1, nullif(id, 7)) AS second"),
        "right": make_df("id AS first"),
    }
    foreign_keys = [("left", "first"), ("left", "second"), ("right", "first")]
    with recorded_stages(spark) as stages:
        results_df = run_checks(
            tables,
            [
                relationships(*foreign_key, "parent", "id")
                for foreign_key in foreign_keys
            ],
        )
    failures = values(results_df, "table_name", "column_name", "failures")
    assert failures == [
        ("left", "first", 1),
        ("left", "second", 2),
        ("right", "first", 0),
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 4_100


def test_uniqueness_checks_format_each_date_once_per_pass(
    spark, settings, monkeypatch, capsys
):
    def count_date_format_calls(df) -> int:
        df.explain("codegen")
        return len(re.findall(r"DateFormatter.*\.format\(", capsys.readouterr().out))

    def spy_materialize(df):
        calls_per_pass.append(count_date_format_calls(df))
        return materialize(df)

    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr("fundnav.quality.checks.materialize", spy_materialize)
    dates_df = spark.range(3).selectExpr("date_from_unix_date(int(id % 2)) AS day")
    calls_per_pass = []
    tables = {"fact": materialize(dates_df.withColumn("key", surrogate_key("day")))}
    offenders_df = find_offenders(
        tables, [unique("fact", "key"), unique_combination("fact", ["day"])]
    )
    assert [*calls_per_pass, count_date_format_calls(offenders_df)] == [1, 1]
    assert sorted(values(offenders_df, "check_name")) == [
        "unique",
        "unique_combination",
    ]
