"""Tests for jobs that use the persisted model: reports, selective rebuilds, the catalog and scheduled quality runs."""

from datetime import date, timedelta

import pytest

from fundnav.cli import main
from fundnav.model.recipes import get_table_and_downstream
from fundnav.plans.audits import check_advisories
from fundnav.plans.build import ensure_model_warehouse, selective_rebuild
from fundnav.plans.catalog import catalog_build
from fundnav.plans.layers import read_models, stored_name
from fundnav.plans.publication import gated_publication
from fundnav.plans.schedule import (
    OUTCOME_HISTORY,
    RESIDUAL_HISTORY,
    quality_backfill,
    get_run_warehouse,
    scheduled_quality_run,
)
from fundnav.plans.tables import dim_date
from fundnav.plans.views import create_catalog_view
from fundnav.quality.checks import ChecksFailed
from fundnav.reports.exposure import (
    company_exposure,
    exposure_rollup,
    plug_exposure,
    top_exposures,
)
from fundnav.reports.methods import method_comparison_summary, report_method_comparison
from fundnav.reports.published import EXPOSURE_REPORT, published_reports
from fundnav.reports.reconciliation import break_episodes, reconcile_nav, residual_trend
from fundnav.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, values
from tests.rows import Q1, Q2, Q3, add_rows, at, company_row, extract_rows, fund_row
from tests.stops import stopping_after

UNUSED_DATA_DIR = "no raw tables are needed"

# A 10% ownership stake. Q1 reconciles and Q2 has a residual of 2.
FUND_ROWS = [
    fund_row("Commitment", Q1, 100),
    fund_row("Valuation", Q1, 6),
    fund_row("Valuation", Q2, 9),
]
COMPANY_ROWS = [
    company_row(2, Q1, 50),
    company_row(1, Q1, 10, company_name="Other Assets"),
    company_row(2, Q2, 70),
]


@pytest.fixture(scope="module")
def messy_model(spark, messy_dir, tmp_path_factory) -> str:
    return ensure_model_warehouse(
        spark, messy_dir, str(tmp_path_factory.mktemp("model")), rebuild=True
    ).root


@pytest.mark.parametrize(
    "job",
    [
        report_method_comparison,
        method_comparison_summary,
        reconcile_nav,
        residual_trend,
        break_episodes,
        company_exposure,
        top_exposures,
        exposure_rollup,
        plug_exposure,
    ],
)
def test_report_from_marts_matches_report_from_raw_tables(
    spark, messy_dir, messy_model, job
):
    assert_matches_sql(
        job(spark, UNUSED_DATA_DIR, messy_model), job.__name__, messy_dir
    )


def test_published_reports_use_only_the_served_version(spark, tables, warehouse_dir):
    data_dir = tables(
        fund_extracts=extract_rows(at(1), *FUND_ROWS),
        company_extracts=extract_rows(at(1), *COMPANY_ROWS),
    )
    add_rows(
        data_dir, "company_extracts", extract_rows(at(2), company_row(None, Q3, 1))
    )

    def collect_summary(source_dir: str) -> list[tuple]:
        df = published_reports(spark, source_dir, warehouse_dir)
        return values(df, *df.columns)

    assert collect_summary(data_dir) == [
        (Q1, at(1), 2, 0, 1, 0, 0, 1, 5),
        (Q2, at(1), 1, 1, 0, 1, 2, 1, 7),
    ]
    assert (
        values(Warehouse(spark, warehouse_dir).read(EXPOSURE_REPORT), "extracted_at")
        == [at(1)] * 2
    )

    add_rows(data_dir, "fund_extracts", extract_rows(at(3), *FUND_ROWS[:2]))
    gated_publication(spark, data_dir, warehouse_dir)
    assert collect_summary(UNUSED_DATA_DIR) == [(Q1, at(3), 0, 0, 0, 0, None, 0, None)]

    with pytest.raises(ValueError, match="gate"):
        dim_date(spark, data_dir, warehouse_dir)


def test_downstream_tables_are_in_topological_order():
    assert get_table_and_downstream("dim_company") == ["dim_company"]
    assert get_table_and_downstream("fct_fund_transaction")[1:] == [
        "fct_fund_nav",
        "fct_company_nav",
        "fct_company_nav_implied",
    ]
    with pytest.raises(ValueError, match="none of the model's tables"):
        get_table_and_downstream("fund_data")


def test_selective_rebuild_matches_full_rebuild_and_skips_unaffected_tables(
    spark, tables, warehouse_dir
):
    def list_files_by_table() -> dict[str, set[str]]:
        return {
            name: set(df.inputFiles())
            for name, df in read_models(Warehouse(spark, warehouse_dir)).items()
        }

    ensure_model_warehouse(
        spark,
        tables(fund_data=FUND_ROWS[:2], company_data=COMPANY_ROWS),
        warehouse_dir,
        rebuild=True,
    )
    files_before = list_files_by_table()
    funds_only_dir = tables(fund_data=FUND_ROWS)
    with stopping_after(Warehouse, "replace", stored_name("fct_company_nav")):
        selective_rebuild(spark, funds_only_dir, warehouse_dir)
    assert list_files_by_table() == files_before

    report = {
        name: rest
        for name, *rest in selective_rebuild(
            spark, funds_only_dir, warehouse_dir
        ).collect()
    }
    unchanged_tables = {
        name
        for name, files in list_files_by_table().items()
        if files == files_before[name]
    }
    assert unchanged_tables == {
        "stg_company_data",
        "dim_company",
        "fct_company_valuations",
    }
    assert unchanged_tables == {
        name for name, (rebuilt, *_) in report.items() if not rebuilt
    }
    assert report["fct_company_nav_implied"] == [True, 2, 3]

    selective_rebuild(spark, UNUSED_DATA_DIR, warehouse_dir, table="fct_fund_nav")
    full_data_dir = tables(fund_data=FUND_ROWS, company_data=COMPANY_ROWS)
    for name, df in read_models(Warehouse(spark, warehouse_dir)).items():
        assert_matches_sql(df, name, full_data_dir)


def test_catalog_rebuild_points_views_at_new_data(spark, tables, warehouse_dir):
    query = "SELECT nav FROM presentation.fct_fund_nav"
    assert values(
        catalog_build(
            spark, tables(fund_data=FUND_ROWS), warehouse_dir, statement=query
        ),
        "nav",
    ) == [6, 9]
    spark.table("raw.fund_data").filter(
        "transaction_amount != 6"
    ).createOrReplaceTempView("own_funds")
    rebuilt_df = catalog_build(
        spark, UNUSED_DATA_DIR, warehouse_dir, "own_funds", "raw.company_data", query
    )
    assert (
        values(rebuilt_df, "nav") == [9]
        and spark.table("preparation.stg_fund_data").count() == 2
    )


def test_unpublished_extract_is_hidden_from_views_and_reports(
    spark, tables, warehouse_dir
):
    data_dir = tables(
        fund_extracts=extract_rows(at(1), *FUND_ROWS),
        company_extracts=extract_rows(at(1), *COMPANY_ROWS),
    )
    gated_publication(spark, data_dir, warehouse_dir, register_views=True)
    assert values(spark.table("presentation.fct_fund_nav"), "nav") == [6, 9]

    create_catalog_view(
        spark, "preparation", "stg_fund_data", f"{data_dir}/fund_data.parquet"
    )
    add_rows(
        data_dir, "fund_extracts", extract_rows(at(1), fund_row("Unknown type", Q1, 1))
    )
    assert values(
        gated_publication(spark, data_dir, warehouse_dir, register_views=True),
        "published",
    ) == [False]
    assert not spark.catalog.tableExists("presentation.fct_fund_nav")
    assert spark.catalog.tableExists("preparation.stg_fund_data")
    with pytest.raises(ChecksFailed, match="No extract has passed"):
        company_exposure(spark, data_dir, warehouse_dir=warehouse_dir)


def test_row_count_check_detects_missing_staging_rows(spark, tables, warehouse_dir):
    data_dir = tables(fund_data=FUND_ROWS, company_data=COMPANY_ROWS)
    staging_table = stored_name("stg_company_data")

    def get_failed_checks() -> list[tuple]:
        results_df = check_advisories(spark, data_dir, warehouse_dir)
        return values(
            results_df.filter("status = 'fail'"), "table_name", "check_name", "failures"
        )

    assert get_failed_checks() == [("reconciliation", "nav_reconciles", 1)]
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        warehouse.replace(
            staging_table, warehouse.read(staging_table).filter("company_id = 2")
        )
    assert get_failed_checks() == [
        ("reconciliation", "nav_reconciles", 1),
        ("stg_company_data", "equal_row_count", 1),
    ]


def test_quality_runs_fail_or_warn_and_persist_history(spark, tables, warehouse_dir):
    data_dir = tables(
        fund_extracts=extract_rows(at(1), *FUND_ROWS),
        company_extracts=extract_rows(at(1), *COMPANY_ROWS),
    )
    fresh_date, stale_date = (at(1).date() + timedelta(days) for days in (92, 93))

    def read_findings() -> list[tuple]:
        history_df = Warehouse(spark, warehouse_dir).read(OUTCOME_HISTORY)
        return values(
            history_df.filter("findings > 0"),
            "run_date",
            "test_name",
            "findings",
            "status",
        )

    def run_cli(*options: str) -> int:
        return main(
            [
                "scheduled_quality_run",
                data_dir,
                "--warehouse-dir",
                warehouse_dir,
                "--show",
                "0",
                *options,
            ]
        )

    runs_df = quality_backfill(spark, data_dir, warehouse_dir, [fresh_date, stale_date])
    assert values(runs_df, "extracted_at", "exit_code") == [(at(1), 0)] * 12
    first_finding = (fresh_date, "reconcile_nav", 1, "warn")
    assert read_findings() == [
        first_finding,
        (stale_date, "freshness", 1, "warn"),
        (stale_date, "reconcile_nav", 1, "warn"),
    ]

    add_rows(
        data_dir,
        "fund_extracts",
        extract_rows(
            at(stale_date.month, stale_date.day),
            *FUND_ROWS[:2],
            fund_row("Call", Q1, -1),
        ),
    )
    assert run_cli("--run-date", str(stale_date)) == 1
    assert read_findings() == [
        first_finding,
        (stale_date, "sign_convention_check", 1, "fail"),
    ]
    warehouse = Warehouse(spark, warehouse_dir)
    residuals = values(
        warehouse.read(RESIDUAL_HISTORY), "run_date", "report_date", "residual"
    )
    assert residuals == [
        (fresh_date, Q1, 0),
        (fresh_date, Q2, 2),
        (stale_date, Q1, None),
    ]
    assert values(
        get_run_warehouse(warehouse, stale_date).read("audit/wrong_signs"),
        "transaction_amount",
    ) == [-1]

    assert (
        run_cli("--test-name", "freshness"),
        run_cli("--test-name", "sign_convention_check"),
    ) == (0, 1)
    assert read_findings()[-1][0] >= date.today() - timedelta(1)


def test_empty_input_warns_only_on_freshness_and_yields_no_reports(spark, empty_dir):
    outcomes_df = scheduled_quality_run(spark, empty_dir)
    assert values(outcomes_df, "extracted_at", "status", "exit_code") == [
        (None, "pass", 0)
    ] * 5 + [(None, "warn", 0)]
    assert published_reports(spark, empty_dir).isEmpty()
