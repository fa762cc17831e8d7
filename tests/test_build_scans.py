"""Tests for the number of table scans in builds and data checks. All rows are synthetic, with deliberate errors."""

import pytest

from fundnav.defaults import SNAPSHOT_DATE
from fundnav.plans import build
from fundnav.quality.checks import (
    accepted_values,
    find_offenders,
    not_null,
    relationships,
    run_checks,
)
from fundnav.session import materialize
from tests.compare import assert_matches_sql, values
from tests.measure import recorded_scans


def test_build_does_not_rescan_fact_tables_for_row_counts(
    spark, messy_dir, warehouse_dir, monkeypatch
):
    scanned_tables = []
    original_row_counts = build.row_counts

    def spy_row_counts(tables, name):
        scanned_tables.extend(tables)
        return original_row_counts(tables, name)

    monkeypatch.setattr(build, "row_counts", spy_row_counts)
    report_df = build.warehouse_build(spark, messy_dir, warehouse_dir, SNAPSHOT_DATE)
    assert_matches_sql(report_df, "warehouse_build", messy_dir)
    assert scanned_tables == [
        "stg_fund_data",
        "stg_company_data",
        "dim_fund",
        "dim_company",
        "dim_date",
    ]


def test_foreign_key_check_row_counts_include_null_duplicate_and_orphan_keys(spark):
    tables = {
        "parent": spark.createDataFrame([(1,), (1,), (None,)], "id long"),
        "mixed": spark.createDataFrame(
            [(1,), (1,), (None,), (None,), (7,), (7,), (8,)], "id long"
        ),
        "nulls": spark.range(2).selectExpr("bigint(NULL) AS id"),
        "empty": spark.range(0),
    }
    suite = [
        relationships("mixed", "id", "parent", "id"),
        relationships("nulls", "id", "empty", "id"),
        relationships("empty", "id", "parent", "id"),
        not_null("parent", "id"),
    ]
    actual = values(
        run_checks(tables, suite, with_row_count=True),
        "table_name",
        "failures",
        "row_count",
    )
    assert actual == [
        ("empty", 0, 0),
        ("mixed", 3, 7),
        ("nulls", 0, 2),
        ("parent", 1, None),
    ]
    assert values(run_checks(tables, suite[-1:], with_row_count=True), "row_count") == [
        None
    ]


@pytest.mark.parametrize(
    ("broadcast_limit", "few_key_bytes", "passes"),
    [("10m", 1 << 20, 2), ("10m", 0, 2), ("-1", 0, 3)],
    ids=["few missing keys", "behind a filter", "too many to broadcast"],
)
def test_foreign_key_and_row_level_checks_share_a_scan(
    spark, settings, monkeypatch, broadcast_limit, few_key_bytes, passes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr("fundnav.operators.membership.FEW_KEY_BYTES", few_key_bytes)
    rows = [(7, "b"), (7, "b"), (None, "a"), (None, None), (8, "a"), *[(1, "a")] * 995]
    fact_df = materialize(
        spark.createDataFrame(rows, "id long, kind string").coalesce(1)
    )
    tables = {
        "fact": fact_df,
        "parent": spark.createDataFrame([(1,), (1,), (None,)], "id long"),
        "empty": spark.range(0),
    }
    suite = [
        not_null("fact", "id"),
        not_null("parent", "id"),
        not_null("empty", "id"),
        accepted_values("fact", "kind", ["a"]),
        relationships("fact", "id", "parent", "id"),
        relationships("empty", "id", "parent", "id"),
    ]
    with recorded_scans(spark) as scans:
        actual = values(
            find_offenders(tables, suite), "table_name", "check_name", "offender"
        )
    assert actual == [
        *[("fact", "accepted_values", '{"id":7,"kind":"b"}')] * 2,
        ("fact", "not_null", '{"id":null,"kind":"a"}'),
        ("fact", "not_null", '{"id":null,"kind":null}'),
        *[("fact", "relationships", '{"id":7,"kind":"b"}')] * 2,
        ("fact", "relationships", '{"id":8,"kind":"a"}'),
        ("parent", "not_null", '{"id":null}'),
    ]
    assert sum(scan.rows for scan in scans) // len(rows) == passes
