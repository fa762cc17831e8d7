"""Unit tests for the business rules of the dimensional model, with one minimal case per rule."""

from datetime import date
from decimal import Decimal

import pytest

from fundnav.model.company_nav import allocate_fund_nav, scale_by_commitments
from fundnav.model.dimensions import company_dimension, date_dimension, fund_dimension
from fundnav.model.fund_nav import roll_forward
from fundnav.model.snapshot import Snapshot
from fundnav.model.staging import stage_companies, stage_funds
from fundnav.model.transactions import current_transactions
from fundnav.reports.methods import (
    compare_methods,
    report_method_comparison,
    build_ownership_terms,
)
from fundnav.reports.nav import report_company_nav_implied
from tests.compare import assert_same_rows, values
from tests.rows import Q1, Q2, Q3, company_row, fund_row

V = "Valuation"
C = "Call"
D = "Distribution"
K = "Commitment"

# Each case is a separate fund: input rows as (type, date, amount, index), then the expected (date, NAV) pairs.
NAV_CASES = {
    "indexes compare as numbers": ([(V, Q1, 100, 9), (V, Q1, 90, 10)], [(Q1, 90)]),
    "a fractional index is a version": (
        [(V, Q1, 100, 1), (V, Q1, 90, 1.000021)],
        [(Q1, 90)],
    ),
    "ties go to the highest amount": (
        [(V, Q1, 100, 1), (V, Q1, 110, 1), (V, Q1, 120, None)],
        [(Q1, 110)],
    ),
    "cashflows are restated too": (
        [(V, Q1, 100, 1), (C, Q2, 10, 1), (C, Q2, 20, 2), (D, Q2, -5, 1)],
        [(Q1, 100), (Q2, 115)],
    ),
    "commitments never count": ([(V, Q1, 100, 1), (K, Q2, 500, 1)], [(Q1, 100)]),
    "a valuation discards earlier cashflows": (
        [(V, Q1, 100, 1), (C, Q2, 10, 1), (V, Q3, 105, 1)],
        [(Q1, 100), (Q2, 110), (Q3, 105)],
    ),
    "a cashflow on the valuation day is added": (
        [(V, Q1, 100, 1), (C, Q1, 10, 1)],
        [(Q1, 110)],
    ),
    "early cashflows are dropped": ([(C, Q1, 10, 1), (V, Q2, 100, 1)], [(Q2, 100)]),
    "a null valuation keeps the anchor": (
        [(V, Q1, 100, 1), (V, Q2, None, 1)],
        [(Q1, 100), (Q2, 100)],
    ),
    "a missing date comes last": (
        [(V, Q1, 100, 1), (C, None, 10, 1)],
        [(None, 110), (Q1, 100)],
    ),
    "no valuation gives no NAV": ([(C, Q1, 10, 1)], []),
}


@pytest.fixture
def snapshot(spark, tables):
    return lambda funds=(), companies=(): Snapshot(
        spark, tables(fund_data=funds, company_data=companies)
    )


def method_1(snapshot):
    return scale_by_commitments(
        snapshot.holdings, snapshot.transactions, snapshot.funds
    )


def test_fund_nav_rules(snapshot):
    rows = [
        fund_row(*row, fund_name=case)
        for case, (input_rows, _) in NAV_CASES.items()
        for row in input_rows
    ]
    actual = values(snapshot(rows).fund_nav, "fund_name", "report_date", "nav")
    for case, (_, expected) in NAV_CASES.items():
        assert [row[1:] for row in actual if row[0] == case] == expected, case


def test_staging_casts_string_columns(spark):
    rows = [
        fund_row(V, Q1, "100.005", 9),
        fund_row(V, Q1, "90.005", 10),
        company_row("916.0", Q1, "10.5"),
    ]
    string_rows = [{name: str(value) for name, value in row.items()} for row in rows]
    funds_df = spark.createDataFrame(string_rows[:2])
    companies_df = spark.createDataFrame(string_rows[2:])
    assert values(roll_forward(current_transactions(stage_funds(funds_df))), "nav") == [
        Decimal("90.01")
    ]
    staged_df = stage_companies(companies_df)
    assert values(
        staged_df, "company_id", "transaction_date_key", "transaction_amount"
    ) == [(916, 20210331, 11)]


def test_staging_cleans_fund_and_company_tables_differently(snapshot):
    countries = list(enumerate([" usa ", "USA", " ", "N/A", "\tPeru "]))
    model = snapshot(
        [fund_row(V, Q1, 1, index, country=country) for index, country in countries],
        [
            company_row(2, Q1, -10.5, index, country=country, sector=country)
            for index, country in countries
        ],
    )

    def collect_column(df, column_name):
        return [value for _, value in values(df, "transaction_index", column_name)]

    assert collect_column(model.staged_funds, "country") == [
        "United States",
        "United States",
        "",
        "N/A",
        "\tPeru",
    ]
    assert collect_column(model.staged_companies, "country") == [
        "usa",
        "United States",
        None,
        None,
        "\tPeru",
    ]
    assert collect_column(model.staged_companies, "sector") == [
        "usa",
        "USA",
        "",
        None,
        "\tPeru",
    ]
    assert collect_column(model.staged_companies, "transaction_amount") == [-11] * 5

    corrected_df = stage_companies(model.company_data, corrected=True)
    assert collect_column(corrected_df, "country") == [
        "United States",
        "United States",
        None,
        None,
        "\tPeru",
    ]
    assert collect_column(corrected_df, "sector") == [
        "usa",
        "USA",
        None,
        None,
        "\tPeru",
    ]
    assert collect_column(corrected_df, "transaction_amount") == [-10.5] * 5
    assert_same_rows(stage_companies(corrected_df, corrected=True), corrected_df)


def test_ownership_uses_cumulative_commitments_as_of_report_date(snapshot):
    model = snapshot(
        [fund_row(K, Q2, 100), fund_row(K, Q3, 50)],
        [company_row(2, day, 200) for day in (Q1, Q2, Q3)],
    )
    actual = values(
        method_1(model),
        "report_date",
        "investor_company_nav",
        "is_pre_commitment_valuation",
    )
    assert actual == [(Q1, 0, True), (Q2, 20, False), (Q3, 30, False)]


def test_commitments_that_net_to_zero_are_flagged(snapshot):
    model = snapshot(
        [fund_row(K, Q1, 100), fund_row(K, Q2, -100)], [company_row(2, Q3, 200)]
    )
    assert values(
        method_1(model), "investor_company_nav", "is_pre_commitment_valuation"
    ) == [(0, True)]


def test_restated_commitment_is_double_counted_only_in_fund_dimension(snapshot):
    model = snapshot(
        [fund_row(K, Q1, 100, 1), fund_row(K, Q1, 120, 2)], [company_row(2, Q1, 200)]
    )
    assert values(fund_dimension(model.staged_funds), "commitment_amount") == [220]
    assert values(method_1(model), "cumulative_commitment_amount") == [120]


def test_conflicting_fund_sizes_fan_out_holdings(snapshot):
    model = snapshot(
        [fund_row(K, Q1, 100), fund_row(V, Q1, 5, fund_size=2000)],
        [company_row(2, Q1, 200)],
    )
    assert values(fund_dimension(model.staged_funds), "fund_size") == [1000, 2000]
    assert values(method_1(model), "investor_company_nav") == [10, 20]


def test_zero_total_valuation_yields_null_implied_nav_and_sorts_last(spark, tables):
    funds = [fund_row(K, Q1, 100), fund_row(V, Q1, 7), fund_row(V, Q2, 7)]
    companies = [
        company_row(2, Q1, 50),
        company_row(3, Q1, -50),
        company_row(2, Q2, 50),
    ]
    rows = report_method_comparison(
        spark, tables(fund_data=funds, company_data=companies)
    ).collect()
    actual = [(row.report_date, row.method_2_nav, row.comparison) for row in rows]
    assert actual == [(Q2, 7, "differs"), (Q1, None, "differs"), (Q1, None, "differs")]


def test_tolerance_is_inclusive_and_applied_before_rounding(spark, tables):
    funds = [fund_row(K, Q1, 1), fund_row(V, Q1, 1), fund_row(V, Q2, 1)]
    companies = [company_row(2, Q1, 1005), company_row(2, Q2, 1006)]
    report_df = report_method_comparison(
        spark, tables(fund_data=funds, company_data=companies)
    )
    actual = values(report_df, "report_date", "method_1_ownership_pct", "comparison")
    assert actual == [(Q1, Decimal("0.1"), "agrees"), (Q2, Decimal("0.1"), "differs")]


def test_fund_missing_from_dimension_appears_only_in_method_2(snapshot):
    model = snapshot([fund_row(V, Q1, 7)], [company_row(2, Q1, 50)])
    terms_df = build_ownership_terms(
        model.holdings, model.transactions, model.funds.limit(0), model.fund_nav
    )
    assert values(
        compare_methods(model.holdings, terms_df), "comparison", "method_2_nav"
    ) == [("method 2 only", 7)]


def test_allocation_does_not_redistribute_rounding_remainder(snapshot):
    model = snapshot(
        [fund_row(V, Q1, 2)],
        [company_row(company_id, Q1, 5) for company_id in (2, 3, None)],
    )
    assert (
        values(
            allocate_fund_nav(model.holdings, model.fund_nav), "investor_company_nav"
        )
        == [Decimal("0.666667")] * 3
    )


def test_raw_report_preserves_precision_and_rounds_once(spark, tables):
    companies = [company_row(2, Q1, "0.0001"), company_row(3, Q1, "0.0002")]
    report_df = report_company_nav_implied(
        spark, tables(fund_data=[fund_row(V, Q1, "0.0005")], company_data=companies)
    )
    assert values(report_df, "company_nav") == [
        Decimal("0.000167"),
        Decimal("0.000333"),
    ]


def test_other_assets_is_identified_by_company_name(snapshot):
    names = {1: "Cash", 7: "Other Assets", 8: None}
    model = snapshot(
        companies=[
            company_row(company_id, Q1, 1, company_name=name)
            for company_id, name in names.items()
        ]
    )
    actual = values(
        company_dimension(model.staged_companies), "company_id", "is_other_assets"
    )
    assert actual == [(1, False), (7, True), (8, False)]


def test_date_dimension_covers_full_years_for_any_date_range(snapshot):
    model = snapshot(
        [fund_row(V, date(2020, 2, 29), 1)], [company_row(2, date(1900, 7, 1), 1)]
    )
    assert date_dimension(model.fund_data).count() == 366
    assert (
        date_dimension(model.fund_data, model.company_data).count()
        == (date(2021, 1, 1) - date(1900, 1, 1)).days
    )
