"""Tests of checks and reports against hand-calculated results, covering nulls, ties and boundary values."""

import json
from datetime import date
from decimal import Decimal

from fundnav.history.dimensions import company_nav_historic_size
from fundnav.history.reported_nav import published_nav_revisions
from fundnav.plans.audits import row_count_audit
from fundnav.plans.build import failed_check_offenders
from fundnav.quality import entities, gaps, restatements
from fundnav.quality.rows import sign_convention_check
from fundnav.reports.cashflows import quarterly_cashflows
from fundnav.reports.exposure import company_exposure, plug_exposure
from fundnav.reports.methods import METHOD_1_ONLY, method_comparison_summary
from fundnav.reports.nav import quarter_end_portfolio_nav, same_day_cashflow_impact
from fundnav.reports.ownership import fund_commitments_corrected
from tests.compare import values
from tests.rows import Q1, Q2, Q3, Q4, at, company_row, extract_rows, fund_row

PLUG_ATTRIBUTES = {"company_name": "Other Assets"}


def collect_rows(df) -> list[tuple]:
    return values(df, *df.columns)


def assign_fund(fund_name: str | None, *rows: dict, **overrides) -> list[dict]:
    return [row | {"fund_name": fund_name} | overrides for row in rows]


def test_exposure_is_scaled_per_fund_before_summing(spark, tables):
    funds = [
        *assign_fund("Tenth", fund_row("Commitment", Q1, 100)),
        *assign_fund("Half", fund_row("Commitment", Q1, 500)),
        *assign_fund("Late", fund_row("Commitment", Q2, 500)),
        *assign_fund("No size", fund_row("Commitment", Q1, 500), fund_size=None),
        *assign_fund(
            "Two sizes",
            fund_row("Commitment", Q1, 500),
            fund_row("Call", Q1, 1, fund_size=9),
        ),
    ]
    companies = [
        *assign_fund(
            "Tenth",
            company_row(2, Q1, 40),
            company_row(2, Q1, 50, company_name="b"),
            company_row(None, Q1, 9),
        ),
        *assign_fund(
            "Half",
            company_row(2, Q1, 999),
            company_row(2, Q1, 20, 2, company_name="B"),
            company_row(7, Q1, 9),
        ),
        *assign_fund("Late", company_row(2, Q1, 999), company_name="c"),
        *assign_fund(
            "No size",
            company_row(2, Q1, 999),
            company_row(2, Q2, 999),
            company_name=None,
        ),
        *assign_fund(
            "Two sizes",
            company_row(2, Q1, 999, company_name="A"),
            company_row(7, None, 9, **PLUG_ATTRIBUTES),
        ),
    ]
    exposure_df = company_exposure(
        spark, tables(fund_data=funds, company_data=companies)
    )
    assert collect_rows(exposure_df) == [
        (2, Q1, "B", 15, 4, 1, 1),
        (2, Q2, None, None, 1, 1, 0),
    ]


def test_company_name_comparison_is_case_and_whitespace_sensitive(spark, tables):
    names = {2: ["a", "A", "a", "a ", None], 3: ["same", "same", None], None: ["", "x"]}
    rows = [
        company_row(company_id, Q1, 1, company_name=name)
        for company_id in names
        for name in names[company_id]
    ]
    duplicates_df = entities.assert_duplicate_companies(
        spark, tables(company_data=rows)
    )
    assert collect_rows(duplicates_df) == [
        (None, 2, ("", "x")),
        (2, 3, ("A", "a", "a ")),
    ]


def test_null_attribute_conflicts_but_standardised_spelling_does_not(spark, tables):
    funds = [
        fund_row("Call", Q1, 1, country=country)
        for country in ("usa", "United States", None)
    ]
    companies = [
        company_row(2, Q1, 1, sector=sector)
        for sector in ("N/A", None, "Energy", "energy")
    ]
    conflicts_df = entities.dimension_key_conflicts(
        spark, tables(fund_data=funds, company_data=companies)
    )
    assert collect_rows(conflicts_df) == [
        ("dim_company", None, 2, "sector", 3, 4, 2),
        ("dim_fund", "Fund", None, "country", 2, 3, 1),
    ]


def test_orphan_holdings_suggest_first_matching_fund_name_in_sort_order(spark, tables):
    funds = [fund_row("Call", Q1, 1, fund_name=name) for name in ("Fund", "FUND", None)]
    misspelt_rows = assign_fund(
        " fund",
        company_row(2, Q1, 1),
        company_row(2, Q3, 1),
        company_row(None, None, 1),
    )
    companies = [
        company_row(2, Q1, 1),
        *misspelt_rows,
        *assign_fund(None, company_row(3, None, 1)),
    ]
    orphans_df = entities.orphan_holdings(
        spark, tables(fund_data=funds, company_data=companies)
    )
    assert collect_rows(orphans_df) == [
        (None, 1, 1, None, None, None),
        (" fund", 3, 1, Q1, Q3, "FUND"),
    ]


def test_implausible_ownership_reports_first_failed_rule(spark, tables):
    funds = [
        *[
            fund_row("Commitment", Q1, 50, fund_size=size)
            for size in (None, "0.4", 50, 51)
        ],
        *assign_fund(
            "Withdrawn",
            fund_row("Commitment", Q1, 50),
            fund_row("Commitment", Q1, None, index=2),
        ),
    ]
    assert collect_rows(
        entities.implausible_ownership(spark, tables(fund_data=funds))
    ) == [
        ("Fund", None, 50, "missing_size"),
        ("Fund", 0, 50, "zero_or_negative_size"),
        ("Fund", 50, 50, "whole_fund_or_more"),
        ("Withdrawn", 1000, 0, "no_commitment"),
    ]


def test_sign_convention_is_checked_on_every_row_after_rounding(spark, tables):
    valid_rows = [
        fund_row("Call", Q1, "0.005", 2),
        fund_row("Call", Q2, None),
        fund_row("Valuation", Q1, -5),
    ]
    invalid_rows = [
        fund_row("Call", Q1, "0.004"),
        *[fund_row("Distribution", None, 3, None, fund_name=None)] * 2,
    ]
    assert collect_rows(
        sign_convention_check(spark, tables(fund_data=valid_rows + invalid_rows))
    ) == [
        *[(None, "Distribution", None, None, 3, "negative")] * 2,
        ("Fund", "Call", Q1, 1, 0, "positive"),
    ]


def test_restatement_checks_report_version_ties_changes_and_gaps(spark, tables):
    versions = [(9, None), (9, None), (-10, 1), (None, 1), (7, "1.5"), (5, 4), (4, 4)]
    data_dir = tables(
        fund_data=[fund_row("Call", Q1, *version) for version in versions],
        company_data=[company_row(None, None, 0), company_row(None, None, 3, index=2)],
    )
    business_key = ("fund_data", "Fund", None, "Call", Q1)
    assert collect_rows(restatements.grain_violations(spark, data_dir)) == [
        (*business_key, None, 2, 9, 9, False, False),
        (*business_key, 1, 2, -10, -10, True, False),
        (*business_key, 4, 2, 4, 5, True, True),
    ]
    assert collect_rows(restatements.restatement_impact(spark, data_dir)) == [
        ("company_data", "Fund", None, "Valuation", None, 2, 0, 3, 3, None),
        (*business_key, 3, -10, 5, 15, 1.5),
    ]
    assert collect_rows(restatements.restatement_index_anomalies(spark, data_dir)) == [
        (*business_key, 4, 1, 2)
    ]


def test_cashflows_before_and_on_valuation_date(spark, tables):
    funds = [
        fund_row("Valuation", Q1, None),
        fund_row("Distribution", Q1, -4),
        fund_row("Valuation", Q2, 100),
        fund_row("Call", Q2, 10),
        fund_row("Distribution", Q2, -3),
        fund_row("Call", Q3, 1),
        *assign_fund(
            "Netted",
            fund_row("Valuation", Q1, 9),
            fund_row("Call", Q1, 2),
            fund_row("Distribution", Q1, -2),
        ),
        *assign_fund(
            "Unvalued",
            fund_row("Call", Q1, 8),
            fund_row("Call", Q1, 6, index=2),
            fund_row("Call", None, 1),
        ),
    ]
    data_dir = tables(fund_data=funds)
    assert collect_rows(gaps.unanchored_cashflows(spark, data_dir)) == [
        ("Fund", "Distribution", Q1, -4, Q2, 91),
        ("Unvalued", "Call", Q1, 6, None, None),
    ]
    impact_df = same_day_cashflow_impact(spark, data_dir)
    assert collect_rows(impact_df) == [
        ("Fund", Q2, Q2, 7, 107, 100),
        ("Fund", Q3, Q2, 7, 108, 101),
    ]


def test_fund_with_two_strategies_is_counted_once_per_quarter(spark, tables):
    funds = [
        fund_row("Valuation", Q1, 100, sector="Venture Capital"),
        fund_row("Commitment", Q1, 500),
        fund_row("Call", Q2, 10),
        fund_row("Call", Q2, 30),
        fund_row("Distribution", Q3, -5),
        fund_row("Call", date(2022, 1, 1), 1),
        *assign_fund(
            "Other",
            fund_row("Valuation", date(2021, 4, 1), 7),
            fund_row("Call", Q2, None),
            sector=None,
        ),
    ]
    data_dir = tables(fund_data=funds)
    assert collect_rows(quarterly_cashflows(spark, data_dir)) == [
        ("Private Equity", "2021-Q1", 1, 500, 0, 0, 0, 0),
        ("Private Equity", "2021-Q2", 1, 0, 30, 0, 30, 30),
        ("Private Equity", "2021-Q3", 1, 0, 0, -5, -5, 25),
        ("Private Equity", "2022-Q1", 1, 0, 1, 0, 1, 1),
    ]
    assert collect_rows(quarter_end_portfolio_nav(spark, data_dir, last=Q2)) == [
        (Q1, "Private Equity", 1, 100, 0, 0),
        (Q2, "Private Equity", 1, 130, 1, 130),
        (Q2, "Unknown", 1, 7, 0, 0),
    ]


def test_restated_commitment_is_counted_once(spark, tables):
    funds = [
        fund_row("Commitment", Q1, 100),
        fund_row("Commitment", Q1, 80, index=2),
        fund_row("Commitment", None, 20, fund_size=None),
        *assign_fund(
            "Two sizes",
            fund_row("Commitment", Q1, None),
            fund_row("Call", Q1, 1, fund_size=9),
        ),
        *assign_fund("No commitment", fund_row("Call", Q1, 1)),
    ]
    corrected_df = fund_commitments_corrected(spark, tables(fund_data=funds))
    assert collect_rows(corrected_df) == [
        ("Fund", 200, 100, 100, 0.1),
        ("Two sizes", 0, 0, 0, None),
    ]


def test_method_comparison_plug_exposure_and_pre_commitment_valuations(spark, tables):
    funds = [
        fund_row("Commitment", Q2, 100),
        fund_row("Valuation", Q2, 8),
        fund_row("Valuation", Q3, 9),
    ]
    companies = [
        company_row(2, Q1, 50),
        company_row(2, Q2, 60),
        company_row(1, Q2, 20, **PLUG_ATTRIBUTES),
    ]
    data_dir = tables(
        fund_data=funds,
        company_data=[*companies, company_row(2, Q3, 70), company_row(3, Q3, None)],
    )
    assert collect_rows(method_comparison_summary(spark, data_dir, totals_date=Q3)) == [
        ("agrees", 2, 1, 1, None, None, 0),
        ("differs", 2, 1, 1, 7, 9, 2),
        (METHOD_1_ONLY, 1, 1, 1, None, None, None),
    ]
    assert collect_rows(plug_exposure(spark, data_dir)) == [
        ("Fund", Q1, 50, 0, None, 0, None),
        ("Fund", Q2, 80, 20, 8, 0.25, 2),
        ("Fund", Q3, 70, 0, 9, 0, 0),
    ]
    assert collect_rows(gaps.pre_commitment_valuations(spark, data_dir)) == [
        ("Fund", 1, 1, Q1, Q1, Q2)
    ]


def test_row_count_audit_reconciles_all_raw_rows(spark, tables):
    funds = [
        fund_row("Call", Q1, "1.005"),
        fund_row("Call", Q1, "1.005"),
        fund_row(None, None, None, None),
    ]
    audit_df = row_count_audit(
        spark, tables(fund_data=funds, company_data=[company_row(2, Q1, "0.5")])
    )
    assert collect_rows(audit_df) == [
        ("company_data", 1, 1, 1, 1, 1, "pass"),
        ("fund_data", 3, 3, 3, 2, 2, "pass"),
    ]


def test_nav_revisions_are_limited_to_scope_of_latest_extract(spark, tables):
    reported = [
        fund_row("Valuation", Q1, 10),
        fund_row("Valuation", Q2, 20),
        fund_row("Valuation", Q4, 40),
    ]
    current = [
        fund_row("Valuation", day, nav)
        for day, nav in {Q1: 11, Q3: 30, Q4: 40, date(2022, 2, 2): 50}.items()
    ]
    data_dir = tables(
        fund_extracts=extract_rows(at(1), fund_row("Valuation", Q3, 30))
        + extract_rows(at(2), *reported),
        fund_data=current + assign_fund("New", fund_row("Valuation", Q1, 1)),
    )
    assert collect_rows(published_nav_revisions(spark, data_dir)) == [
        ("Fund", Q1, 10, 11, 1, "revised"),
        ("Fund", Q2, 20, None, None, "withdrawn"),
        ("Fund", Q3, None, 30, None, "added"),
    ]


def test_fund_size_is_effective_from_extract_date(spark, tables):
    commitment = fund_row("Commitment", Q1, 100)
    sizes = {at(5, year=2021): 300, at(6, 30, 23, 2021): 1000, at(9, year=2021): 0}
    data_dir = tables(
        fund_extracts=[
            commitment | {"extracted_at": ts, "fund_size": size}
            for ts, size in sizes.items()
        ],
        fund_data=[commitment, *assign_fund("Unseen", commitment)],
        company_data=[
            *[company_row(2, day, 50) for day in (Q1, Q2, Q3)],
            *assign_fund("Unseen", company_row(2, Q1, 1)),
        ],
    )
    assert collect_rows(company_nav_historic_size(spark, data_dir)) == [
        ("Fund", 2, Q1, 1000, 300, 5, Decimal("16.666667"), Decimal("-11.666667")),
        ("Fund", 2, Q2, 1000, 1000, 5, 5, 0),
        ("Fund", 2, Q3, 1000, 0, 5, None, None),
    ]


def test_offenders_contain_failing_rows_and_values(spark, tables):
    funds = [
        fund_row("Commitment", Q1, 100),
        fund_row("Call", Q1, 1),
        fund_row("Call", Q1, 2),
    ]
    data_dir = tables(
        fund_data=funds, company_data=assign_fund("Unknown", company_row(2, Q1, 50))
    )
    actual = {
        check: json.loads(offender)
        for _, check, _, offender in collect_rows(
            failed_check_offenders(spark, data_dir)
        )
    }
    assert set(actual) == {"relationships", "unique", "unique_combination"}
    assert (
        actual["relationships"]["fund_name"],
        actual["relationships"]["gross_holding_value"],
    ) == ("Unknown", 50)
    assert list(actual["unique_combination"].values()) == [
        "Fund",
        "Call",
        "2021-03-31",
        1,
        2,
    ]
