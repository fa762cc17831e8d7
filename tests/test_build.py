"""Tests for the full build, the data quality check suite and gated publication."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fundnav.defaults import SNAPSHOT_DATE
from fundnav.plans import publication
from fundnav.plans.audits import quarantine_invalid_rows
from fundnav.plans.build import (
    CHECK_OFFENDERS,
    CHECK_RESULTS,
    data_test_run,
    warehouse_build,
)
from fundnav.plans.layers import MODEL_TABLES, read_models, stored_name
from fundnav.plans.publication import get_candidate_warehouse, gated_publication
from fundnav.quality import checks
from fundnav.quality.rows import find_invalid_dates
from fundnav.quality.suite import all_checks
from fundnav.sources.tables import read_table
from fundnav.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, values
from tests.rows import Q1, add_rows, at, company_row, extract_rows, fund_row, to_micros
from tests.stops import stopping_after


def test_suite_has_93_distinct_checks(spark):
    suite = all_checks()
    assert len({(check.table, check.name, check.column) for check in suite}) == 93
    assert Counter(check.name for check in suite) == {
        "not_null": 60,
        "unique": 11,
        "unique_combination": 4,
        "accepted_values": 3,
        "relationships": 13,
        "duplicate_companies": 1,
        "transaction_date_valid": 1,
    }


def test_each_check_type_reports_failing_rows(spark):
    rows = [(1, "a"), (1, "b"), (None, None), (None, None), (7, "a")]
    tables = {
        "child": spark.createDataFrame(rows, "id long, kind string"),
        "parent": spark.range(2),
    }
    suite = [
        checks.accepted_values("child", "kind", ["a"]),
        checks.equal_row_count("child", "parent"),
        checks.not_null("child", "id"),
        checks.relationships("child", "id", "parent", "id"),
        checks.unique("child", "id"),
        checks.unique_combination("child", ["id", "kind"]),
        checks.unique("parent", "id"),
    ]
    actual = values(checks.find_offenders(tables, suite), "check_name", "offender")
    assert [(name, json.loads(offender)) for name, offender in actual] == [
        ("accepted_values", {"id": 1, "kind": "b"}),
        ("equal_row_count", {"child": 5, "parent": 2}),
        ("not_null", {"id": None, "kind": None}),
        ("not_null", {"id": None, "kind": None}),
        ("relationships", {"id": 7, "kind": "a"}),
        ("unique", {"id": 1, "row_count": 2}),
        ("unique_combination", {"id": None, "kind": None, "row_count": 2}),
    ]


def test_hash_collision_is_not_reported_as_duplicate(spark):
    # Spark's hash function skips nulls, so these two rows collide.
    df = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    assert checks.find_offenders(
        {"table": df}, [checks.unique_combination("table", ["a", "b"])]
    ).isEmpty()


def test_date_validation_defaults_to_current_date(spark, tables):
    today = spark.range(1).select(F.current_date()).first()[0]
    dates = [
        None,
        date(1989, 12, 31),
        date(1990, 1, 1),
        today + timedelta(1),
        today + timedelta(3),
    ]
    data_dir = tables(fund_data=[fund_row("Call", day, 1) for day in dates])
    invalid_df = find_invalid_dates(
        read_table(spark, data_dir, "fund_data"),
        read_table(spark, data_dir, "company_data"),
    )
    assert values(invalid_df, "transaction_date") == [None, dates[1], dates[4]]


def test_rebuild_overwrites_all_models_and_data_test_run_leaves_them_unchanged(
    spark, small_dir, messy_dir, warehouse_dir
):
    warehouse_build(spark, small_dir, warehouse_dir)
    warehouse_build(spark, messy_dir, warehouse_dir)
    built_models = read_models(Warehouse(spark, warehouse_dir))
    for table, df in built_models.items():
        assert_matches_sql(df, table, messy_dir)

    with pytest.raises(checks.ChecksFailed):
        data_test_run(
            spark,
            "no raw tables are needed",
            warehouse_dir,
            SNAPSHOT_DATE,
            raise_on_failure=True,
        )
    warehouse = Warehouse(spark, warehouse_dir)
    results_df = warehouse.read(CHECK_RESULTS)
    assert_matches_sql(results_df, "data_test_run", messy_dir)
    for table, df in read_models(warehouse).items():
        assert set(df.inputFiles()) == set(built_models[table].inputFiles())
    failure_counts = {
        row[:3]: row[3]
        for row in values(results_df, *checks.CHECK_IDENTITY, "failures")
        if row[3]
    }
    assert (
        Counter(values(warehouse.read(CHECK_OFFENDERS), *checks.CHECK_IDENTITY))
        == failure_counts
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, messy_dir, warehouse_dir
):
    quarantine_invalid_rows(spark, messy_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for table in ("fund_data", "company_data"):
        combined_df = warehouse.read(f"accepted/{table}").union(
            warehouse.read(f"quarantine/{table}").drop("reasons")
        )
        assert_same_rows(combined_df, read_table(spark, messy_dir, table))


def test_publication_serves_latest_passing_extract(spark, tables, warehouse_dir):
    funds = [fund_row("Commitment", Q1, 100), fund_row("Valuation", Q1, 5)]
    # This row is future-dated for extracts up to March, so any of those that contain it fail validation.
    april_call = fund_row("Call", date(2022, 4, 2), 1)
    company_a = company_row(2, Q1, 50)
    company_b = company_row(3, Q1, 60)
    data_dir = tables(
        fund_extracts=extract_rows(at(2), *funds)
        + extract_rows(at(3), *funds, april_call),
        company_extracts=extract_rows(at(1), company_a)
        + extract_rows(at(2), company_a)
        + extract_rows(at(3), company_a, company_b),
    )

    def run_publication() -> list[tuple]:
        runs_df = gated_publication(spark, data_dir, warehouse_dir)
        return values(runs_df, *runs_df.columns)

    def get_published_company_ids() -> list[int]:
        return values(
            Warehouse(spark, warehouse_dir).read(stored_name("fct_company_nav")),
            "company_id",
        )

    initial_runs = [
        (at(1), 1, False, None, None),
        (at(2), 0, True, at(2), 1),
        (at(3), 1, False, at(2), 1),
    ]
    assert run_publication() == initial_runs
    published_warehouse = Warehouse(spark, warehouse_dir)
    assert set(published_warehouse) == {
        *map(stored_name, MODEL_TABLES),
        publication.PUBLICATION_RUNS,
    }
    offenders_df = get_candidate_warehouse(published_warehouse, to_micros(at(3))).read(
        CHECK_OFFENDERS
    )
    assert values(offenders_df, "check_name") == ["transaction_date_valid"]

    add_rows(data_dir, "fund_extracts", extract_rows(at(4), *funds, april_call))
    add_rows(data_dir, "company_extracts", extract_rows(at(4), company_a, company_b))
    with stopping_after(Warehouse, "adopt"):
        run_publication()
    assert get_published_company_ids() == [2]
    assert run_publication() == [*initial_runs, (at(4), 0, True, at(4), 2)]
    assert get_published_company_ids() == [2, 3]
