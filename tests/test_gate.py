"""Tests that tables published by the gate cannot be overwritten by other jobs or modified by quality checks."""

import inspect
import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from fundnav.cli import main
from fundnav.crosscheck import build_crosscheck_sql
from fundnav.jobs import get_all_jobs
from fundnav.plans import published_checks
from fundnav.plans.build import CHECK_OFFENDERS, CHECK_RESULTS, data_test_run
from fundnav.plans.layers import MODEL_TABLES, stored_name
from fundnav.plans.publication import gated_publication
from fundnav.plans.published_checks import (
    check_published_marts,
    get_check_warehouse,
    check_served_version,
)
from fundnav.plans.served import GATE_OWNER
from fundnav.quality.checks import CHECK_IDENTITY, ChecksFailed
from fundnav.reports.exposure import company_exposure
from fundnav.sources.warehouse import TableOwnershipError, Warehouse
from tests.compare import assert_same_table, connect_duckdb, values
from tests.rows import (
    Q1,
    Q2,
    add_rows,
    at,
    company_row,
    extract_rows,
    fund_row,
    write_tables,
)

FUND_ROWS = [
    fund_row("Commitment", Q1, 100),
    fund_row("Valuation", Q1, 5),
    fund_row("Valuation", Q2, 7),
]
COMPANY_ROWS = [company_row(2, Q1, 50), company_row(2, Q2, 70)]

# The January extract passes the quality checks; the February extract and the snapshots fail them.
INPUT_TABLES = {
    "fund_extracts": extract_rows(at(1), *FUND_ROWS),
    "company_extracts": extract_rows(at(1), *COMPANY_ROWS)
    + extract_rows(at(2), company_row(None, Q1, 1)),
    "fund_data": [fund_row("Unknown type", None, 1)],
    "company_data": [company_row(None, Q1, 1)],
}

WAREHOUSE_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if {"data_dir", "warehouse_dir"} <= {*inspect.signature(job).parameters}
}
BUILD_JOBS = {
    *MODEL_TABLES,
    "warehouse_build",
    "catalog_build",
    "selective_rebuild",
    "refresh_model",
}
BUILD_JOBS |= {"files_to_company_nav", "row_count_audit"}


def get_published_file_mtimes(spark, warehouse_dir: str) -> dict[Path, int]:
    warehouse = Warehouse(spark, warehouse_dir)
    table_dirs = [
        Path(warehouse.folder(stored_name(table)).removeprefix("file:"))
        for table in MODEL_TABLES
    ]
    return {
        file: file.stat().st_mtime_ns
        for table_dir in table_dirs
        for file in table_dir.iterdir()
    }


@pytest.fixture(scope="module")
def gated(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the data and gated warehouse directories shared by tests that leave the served version unchanged."""
    dirs = write_tables(tmp_path_factory.mktemp("tables"), **INPUT_TABLES), str(
        tmp_path_factory.mktemp("gated")
    )
    gated_publication(spark, *dirs)
    return dirs


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_job_preserves_served_tables_or_fails_before_writing(spark, gated, name):
    data_dir, warehouse_dir = gated
    mtimes_before = get_published_file_mtimes(spark, warehouse_dir)
    paths_before = set(Path(warehouse_dir).rglob("*"))
    if name in BUILD_JOBS:
        with pytest.raises(TableOwnershipError, match="publication gate"):
            WAREHOUSE_JOBS[name](spark, data_dir, warehouse_dir=warehouse_dir)
        assert set(Path(warehouse_dir).rglob("*")) == paths_before
    else:
        WAREHOUSE_JOBS[name](spark, data_dir, warehouse_dir=warehouse_dir)
    assert get_published_file_mtimes(spark, warehouse_dir) == mtimes_before


def test_check_jobs_validate_served_extract_instead_of_snapshot(spark, gated):
    data_dir, warehouse_dir = gated
    assert (
        values(data_test_run(spark, "unused", warehouse_dir), "status") == ["pass"] * 93
    )
    assert set(
        values(
            WAREHOUSE_JOBS["check_advisories"](spark, data_dir, warehouse_dir), "status"
        )
    ) == {"pass"}


def test_failed_served_version_check_commits_nothing_to_gated_warehouse(spark, gated):
    _, warehouse_dir = gated
    manifests_before = set(Path(warehouse_dir).glob("**/_manifests/*.json"))
    assert (
        main(
            [
                "check_served_version",
                warehouse_dir,
                "--show",
                "0",
                "--run-date",
                "2021-04-01",
            ]
        )
        == 1
    )
    new_manifests = (
        set(Path(warehouse_dir).glob("**/_manifests/*.json")) - manifests_before
    )
    assert [path.parts[-3] for path in new_manifests] == ["served_checks"]
    check_warehouse = get_check_warehouse(Warehouse(spark, warehouse_dir))
    failed = values(
        check_warehouse.read(CHECK_RESULTS).filter("status = 'fail'"),
        *CHECK_IDENTITY,
        "extracted_at",
        "failures",
    )
    assert failed == [
        ("stg_fund_data", "transaction_date_valid", "transaction_date", at(1), 2)
    ]
    assert Counter(
        values(check_warehouse.read(CHECK_OFFENDERS), *CHECK_IDENTITY, "extracted_at")
    ) == {failed[0][:4]: 2}


def test_served_version_checks_match_sql_on_sample_data(
    spark, small_dir, warehouse_dir
):
    results_df = check_published_marts(
        spark, small_dir, warehouse_dir, date(2020, 6, 30)
    )
    [extracted_at] = set(values(results_df, "extracted_at"))
    with connect_duckdb(small_dir) as connection:
        for entity in ("fund", "company"):
            connection.sql(
                f"FROM {entity}_extracts WHERE extracted_at = '{extracted_at}'"
            ).create_view(f"{entity}_data")
        checks_sql = build_crosscheck_sql("data_test_run").replace(
            "2025-04-01", "2020-07-01"
        )
        expected = connection.sql(
            f"""SELECT table_name, check_name, column_name, row_count AS table_rows, failures, checks.status
            FROM ({checks_sql}) AS checks JOIN ({build_crosscheck_sql("warehouse_build")}) USING (table_name)"""
        ).to_arrow_table()
    assert "fail" in expected["status"].to_pylist()
    assert_same_table(results_df.drop("extracted_at").toArrow(), expected)


def test_detects_corrupted_version_during_concurrent_publication(
    spark, tables, warehouse_dir, monkeypatch
):
    data_dir = tables(**INPUT_TABLES)
    table_name = stored_name("dim_company")
    gated_publication(spark, data_dir, warehouse_dir)
    published = Warehouse(spark, warehouse_dir)
    published.read(table_name).write.mode("append").parquet(
        published.folder(table_name)
    )
    add_rows(data_dir, "fund_extracts", extract_rows(at(3), *FUND_ROWS))
    original_read_models = published_checks.read_models

    def publish_then_read(warehouse):
        gated_publication(spark, data_dir, warehouse_dir)
        return original_read_models(warehouse)

    monkeypatch.setattr(published_checks, "read_models", publish_then_read)
    with pytest.raises(ChecksFailed, match="2 checks failed"):
        check_served_version(spark, warehouse_dir, raise_on_failure=True)
    failed_df = (
        get_check_warehouse(published).read(CHECK_RESULTS).filter("status = 'fail'")
    )
    assert (
        values(failed_df, "check_name", "extracted_at", "table_rows")
        == [("unique", at(1), 2)] * 2
    )
    offenders = values(get_check_warehouse(published).read(CHECK_OFFENDERS), "offender")
    assert json.loads(offenders[0]) == {"company_id": 2, "row_count": 2}
    assert set(
        values(check_served_version(spark, warehouse_dir), "extracted_at", "status")
    ) == {(at(3), "pass")}


def test_reports_reject_overwritten_table_until_gate_restores_it(spark, gated):
    data_dir, warehouse_dir = gated
    mtimes_before = get_published_file_mtimes(spark, warehouse_dir)
    table_name = stored_name("fct_company_nav")
    with Warehouse(spark, warehouse_dir).transaction(GATE_OWNER) as published:
        published.replace(table_name, published.read(table_name).limit(0))
    with pytest.raises(ValueError, match="without passing the gate"):
        company_exposure(spark, data_dir, warehouse_dir=warehouse_dir)
    gated_publication(spark, data_dir, warehouse_dir)
    assert get_published_file_mtimes(spark, warehouse_dir) == mtimes_before
    assert values(
        company_exposure(spark, data_dir, warehouse_dir=warehouse_dir), "exposure"
    ) == [5, 7]


def test_nothing_is_checked_or_built_without_published_version(
    spark, empty_dir, warehouse_dir
):
    with pytest.raises(ValueError, match="never run"):
        check_served_version(spark, warehouse_dir)
    assert check_published_marts(spark, empty_dir, warehouse_dir).isEmpty()
    with pytest.raises(ChecksFailed, match="No extract has passed"):
        data_test_run(spark, empty_dir, warehouse_dir)
    assert list(Warehouse(spark, warehouse_dir)) == []


def test_table_ownership_blocks_other_writers_and_is_rechecked_on_commit(
    spark, warehouse_dir
):
    with Warehouse(spark, warehouse_dir).transaction("owner") as warehouse:
        warehouse.claim("layer/a", "layer/b")
        df = warehouse.replace("layer/a", spark.range(1))
    mutations = [
        lambda: warehouse.replace("layer/b", df),
        lambda: warehouse.replace_all({"layer/free": df, "layer/a": df}),
        lambda: warehouse.append("layer/a", df),
        lambda: warehouse.upsert("layer/a", df, ["id"]),
        lambda: warehouse.compact("layer/a"),
        lambda: warehouse.adopt(warehouse, "layer/a"),
        lambda: warehouse.withdraw("layer/a"),
        lambda: warehouse.claim("layer/a"),
        lambda: warehouse._tables.clear(),
    ]
    paths_before = set(Path(warehouse_dir).rglob("*"))
    for job, mutation in (
        (job, mutation) for job in (None, "rival") for mutation in mutations
    ):
        with pytest.raises(
            TableOwnershipError, match="Only owner"
        ), warehouse.transaction(job):
            mutation()
    assert set(Path(warehouse_dir).rglob("*")) == paths_before
