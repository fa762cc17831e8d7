"""Tests for build consistency: reports reject tables with mixed lineage, and catalog views switch atomically."""

from pathlib import Path

import pytest

from fundnav.plans import views
from fundnav.plans.build import data_test_run, refresh_model, selective_rebuild
from fundnav.plans.landing import files_to_company_nav
from fundnav.plans.layers import MODEL_TABLES, read_models, stored_name
from fundnav.plans.lineage import InconsistentLineageError
from fundnav.plans.tables import dim_fund, fct_fund_nav
from fundnav.reports.methods import report_method_comparison
from fundnav.reports.reconciliation import reconcile_nav
from fundnav.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, values
from tests.rows import Q1, Q2, add_rows, company_row, fund_row

FUND_ROWS = [fund_row("Commitment", Q1, 100), fund_row("Valuation", Q1, 6)]
COMPANY_ROWS = [company_row(2, Q1, 50), company_row(2, Q2, 70)]
COMPANY_TABLES = {"stg_company_data", "dim_company", "fct_company_valuations"}


def run_refresh(spark, data_dir: str, warehouse_dir: str) -> set[str]:
    return set(
        values(
            refresh_model(spark, data_dir, warehouse_dir).filter("rebuilt"),
            "table_name",
        )
    )


def test_reports_reject_marts_with_inconsistent_lineage_until_refreshed(
    spark, tables, warehouse_dir
):
    data_dir = tables(fund_data=FUND_ROWS, company_data=COMPANY_ROWS)
    assert run_refresh(spark, data_dir, warehouse_dir) == set(MODEL_TABLES)
    files_to_company_nav(spark, data_dir, warehouse_dir)
    with pytest.raises(
        InconsistentLineageError,
        match="fct_fund_nav, fct_company_nav_implied from files",
    ):
        report_method_comparison(spark, data_dir, warehouse_dir)
    overwritten_tables = {
        "stg_fund_data",
        "stg_company_data",
        "fct_fund_nav",
        "fct_company_nav_implied",
    }
    assert run_refresh(spark, data_dir, warehouse_dir) == overwritten_tables

    fct_fund_nav(spark, data_dir, warehouse_dir)
    selective_rebuild(spark, "unused", warehouse_dir, table="dim_fund")
    assert_matches_sql(
        report_method_comparison(spark, "unused", warehouse_dir),
        "report_method_comparison",
        data_dir,
    )

    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        warehouse.replace(
            stored_name("dim_company"),
            warehouse.read(stored_name("dim_company")).limit(0),
        )
    with pytest.raises(InconsistentLineageError, match="dim_company from unknown"):
        reconcile_nav(spark, data_dir, warehouse_dir)
    assert run_refresh(spark, data_dir, warehouse_dir) == {"dim_company"}


def test_new_snapshot_rebuilds_only_stale_tables(spark, tables, warehouse_dir):
    data_dir = tables(fund_data=FUND_ROWS, company_data=COMPANY_ROWS)
    refresh_model(spark, data_dir, warehouse_dir)
    add_rows(data_dir, "fund_data", [fund_row("Valuation", Q2, 9)])
    dim_fund(spark, data_dir, warehouse_dir)
    with pytest.raises(InconsistentLineageError, match="mixes versions of fund_data"):
        reconcile_nav(spark, data_dir, warehouse_dir)
    assert run_refresh(spark, data_dir, warehouse_dir) == set(
        MODEL_TABLES
    ) - COMPANY_TABLES - {"dim_fund"}
    for name, df in read_models(Warehouse(spark, warehouse_dir)).items():
        assert_matches_sql(df, name, data_dir)
    stored_paths = set(Path(warehouse_dir).rglob("*"))
    assert (
        run_refresh(spark, data_dir, warehouse_dir) == set()
        and set(Path(warehouse_dir).rglob("*")) == stored_paths
    )


def test_data_test_run_builds_only_missing_tables(spark, tables, warehouse_dir):
    initial_files = dim_fund(spark, tables(), warehouse_dir).inputFiles()
    results_df = data_test_run(spark, tables(fund_data=FUND_ROWS), warehouse_dir)
    assert (
        Warehouse(spark, warehouse_dir).read(stored_name("dim_fund")).inputFiles()
        == initial_files
    )
    assert set(
        values(results_df.filter("status = 'fail'"), "check_name", "column_name")
    ) == {("relationships", "fund_key")}


def test_view_switch_is_atomic_at_every_failure_point(
    spark, warehouse_dir, monkeypatch
):
    view_names = [
        "presentation.dim_fund",
        "presentation.dim_date",
        "preparation.stg_fund_data",
    ]
    original_define = views._define

    def register_version(version: int, fail_after: int | None = None) -> None:
        """Write a version and register its views, injecting a catalog failure after `fail_after` statements."""
        remaining_calls = iter(range(100 if fail_after is None else fail_after))

        def define_or_fail(*args) -> None:
            if next(remaining_calls, None) is None:
                raise RuntimeError("stopped by the test")
            original_define(*args)

        with Warehouse(spark, warehouse_dir).transaction() as warehouse:
            warehouse.replace_all(
                {
                    name.replace(".", "/"): spark.range(version, version + 1)
                    for name in view_names
                }
            )
        monkeypatch.setattr(views, "_define", define_or_fail)
        views.register_in_catalog(warehouse, "switched_")

    def read_visible_versions() -> list[int]:
        return values(
            spark.sql(
                " UNION ALL ".join(f"TABLE switched_{name}" for name in view_names)
            ),
            "id",
        )

    register_version(0)
    register_version(1)
    for fail_after, expected_version in enumerate([1, 1, 1, 1, 6, 7, 8]):
        with pytest.raises(RuntimeError, match="stopped by the test"):
            register_version(2 + fail_after, fail_after)
        assert read_visible_versions() == [expected_version] * 3
    register_version(9)
    assert read_visible_versions() == [9] * 3
    assert not any(
        "UNION" in views._get_view_definition(spark, f"switched_{name}")
        for name in view_names
    )
