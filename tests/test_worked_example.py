"""End-to-end tests against the expected results of the three-fund worked example."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundnav.plans.adhoc import adhoc_sql_over_views
from fundnav.plans.build import warehouse_build
from fundnav.plans.layers import read_models
from fundnav.plans.views import register_in_catalog
from fundnav.quality.gaps import mistyped_year_candidates
from fundnav.reports.methods import (
    METHOD_1_ONLY,
    ownership_by_method,
    report_method_comparison,
)
from fundnav.reports.nav import report_company_nav_implied, report_fund_nav
from fundnav.reports.reconciliation import reconcile_nav
from fundnav.sources.warehouse import Warehouse
from tests.compare import values
from tests.rows import write_tables
from tests.worked_example import COMPANY_ROWS, EXPECTED_FUND_NAVS, FUND_ROWS

YEAR_END = date(2020, 12, 31)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        fund_data=FUND_ROWS,
        company_data=COMPANY_ROWS,
    )


@pytest.fixture(scope="module")
def build_report(spark, data_dir):
    return warehouse_build(spark, data_dir, f"{data_dir}/warehouse")


@pytest.fixture(scope="module")
def model(spark, data_dir, build_report):
    return read_models(Warehouse(spark, f"{data_dir}/warehouse"))


def test_build_passes_all_93_checks(build_report):
    assert values(build_report, "table_name", "row_count", "checks", "status") == [
        ("dim_company", 10, 6, "pass"),
        ("dim_date", 731, 8, "pass"),
        ("dim_fund", 3, 6, "pass"),
        ("fct_company_nav", 61, 16, "pass"),
        ("fct_company_nav_implied", 59, 13, "pass"),
        ("fct_company_valuations", 61, 11, "pass"),
        ("fct_fund_nav", 16, 11, "pass"),
        ("fct_fund_transaction", 22, 12, "pass"),
        ("stg_company_data", 61, 3, "pass"),
        ("stg_fund_data", 22, 7, "pass"),
    ]


def test_ownership(model):
    expected = [("Ironbrook", 1.0), ("Palisade", 0.01), ("Summitvale", 0.05)]
    assert values(model["dim_fund"], "fund_name", "ownership_pct") == expected


def test_fund_nav(model):
    assert (
        values(model["fct_fund_nav"], "fund_name", "report_date", "nav")
        == EXPECTED_FUND_NAVS
    )


def test_fund_nav_report_is_sorted_and_has_display_headers(spark, data_dir):
    report_df = report_fund_nav(spark, data_dir, display_headers=True)
    assert report_df.columns == ["Fund Name", "Date", "NAV"]
    assert [tuple(row) for row in report_df.collect()] == EXPECTED_FUND_NAVS


def test_company_nav_by_commitments(model):
    nav_df = model["fct_company_nav"]
    brightridge_df = nav_df.filter(
        (F.col("company_name") == "Brightridge") & (F.col("report_date") == YEAR_END)
    )
    assert values(brightridge_df, "investor_company_nav") == [1_500_000]
    flagged = values(
        nav_df.filter("is_pre_commitment_valuation"),
        "fund_name",
        "report_date",
        "investor_company_nav",
    )
    assert flagged == [("Ironbrook", date(2020, 6, 30), 0)] * 2


def test_implied_ownership(spark, data_dir):
    summitvale_df = ownership_by_method(spark, data_dir).filter(
        "fund_name = 'Summitvale'"
    )
    percentages = [
        percent
        for _, percent in values(summitvale_df, "report_date", "method_2_ownership_pct")
    ]
    assert percentages == [Decimal("5.2083"), Decimal("4.9107"), 5, 5, 5]


def test_company_nav_report_is_sorted_and_has_display_headers(spark, data_dir):
    report_df = report_company_nav_implied(spark, data_dir, display_headers=True)
    assert ", ".join(report_df.columns) == (
        "Fund Name, Company Name, Date, Fund NAV, Sum Company Valuations, Ownership, Company Valuation, Company NAV"
    )
    sort_keys = [
        (row["Fund Name"], row["Date"], row["Company Name"])
        for row in report_df.collect()
    ]
    assert len(sort_keys) == 59 and sort_keys == sorted(sort_keys)


def test_method_comparison_lists_exceptions_first(spark, data_dir):
    rows = report_method_comparison(spark, data_dir).collect()
    assert [row.comparison for row in rows] == [METHOD_1_ONLY] * 2 + ["differs"] * 8 + [
        "agrees"
    ] * 51
    assert [
        (row.company_name, row.method_1_nav, round(row.method_2_nav))
        for row in rows[2:6]
    ] == [
        ("Axentis", 750_000, 781_250),
        ("Other Assets", 250_000, 260_417),
        ("Stellarion", 850_000, 885_417),
        ("Zephiron", 7_750_000, 8_072_917),
    ]


def test_ten_of_twelve_dates_reconcile(spark, data_dir):
    result_df = reconcile_nav(spark, data_dir)
    assert Counter(values(result_df, "status")) == {
        "agrees": 10,
        "differs": 2,
        "fund only": 4,
        "companies only": 1,
    }
    breaks = values(
        result_df.filter("status = 'differs'"), "fund_name", "report_date", "residual"
    )
    assert breaks == [
        ("Summitvale", YEAR_END, 400_000),
        ("Summitvale", date(2021, 3, 31), -200_000),
    ]


def test_detects_mistyped_year(spark, data_dir):
    actual = values(
        mistyped_year_candidates(spark, data_dir),
        "fund_name",
        "filed_date",
        "likely_date",
        "scaled_total",
    )
    assert actual == [("Ironbrook", date(2020, 6, 30), date(2021, 6, 30), 70_000_000)]


def test_adhoc_sql_queries_warehouse_tables(spark, data_dir, build_report):
    query = """
        SELECT sum(investor_company_nav) AS exposure
        FROM fct_company_nav JOIN dim_date ON date_key = report_date_key
        WHERE company_id = 916 AND calendar_quarter_label = '2020-Q4'
    """
    assert values(
        adhoc_sql_over_views(spark, data_dir, query, f"{data_dir}/warehouse"),
        "exposure",
    ) == [9_750_000]


def test_catalog_views_expose_warehouse_tables(spark, data_dir, build_report):
    register_in_catalog(Warehouse(spark, f"{data_dir}/warehouse"), prefix="example_")
    assert (
        values(
            spark.table("example_presentation.fct_fund_nav"),
            "fund_name",
            "report_date",
            "nav",
        )
        == EXPECTED_FUND_NAVS
    )
    assert spark.table("example_preparation.stg_fund_data").count() == 22
