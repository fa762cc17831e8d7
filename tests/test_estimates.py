"""Tests for results with no exact SQL equivalent: IRR, approximate aggregates and break attribution."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from fundnav.reports.attribution import CAUSES, break_cause_attribution
from fundnav.reports.cashflows import fund_irr
from fundnav.reports.holdings import (
    QUANTILES,
    approx_company_counts,
    approx_valuation_quantiles,
)
from tests.compare import run_crosscheck_sql, values
from tests.rows import Q1, Q2, Q3, at, company_row, extract_rows, fund_row

CLOSING_DATE = date(2024, 12, 31)


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def solve_irr_by_bisection(
    cashflows: list[tuple[date, Decimal]], closing_nav: Decimal
) -> float | None:
    def npv_sign(rate: float) -> int:
        future_value = sum(
            float(amount) * (1 + rate) ** ((CLOSING_DATE - day).days / 365)
            for day, amount in cashflows
        )
        return (float(closing_nav) > future_value) - (float(closing_nav) < future_value)

    low, high = -0.95, 10.0
    if npv_sign(low) * npv_sign(high) >= 0:
        return None
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if npv_sign(mid) == npv_sign(low) else (low, mid)
    return low


def test_irr_is_100_percent_when_value_doubles_in_one_year(spark, tables):
    rows = [
        fund_row("Call", date(2024, 1, 1), 100),
        fund_row("Valuation", CLOSING_DATE, 200),
    ]
    rows.append(fund_row("Valuation", CLOSING_DATE, 200, fund_name="No flows"))
    actual = values(
        fund_irr(spark, tables(fund_data=rows)), "fund_name", "cashflow_count", "irr"
    )
    assert actual == [("Fund", 1, 1.0), ("No flows", 0, None)]


def test_irr_matches_python_bisection(spark, data_dir):
    cashflows = defaultdict(list)
    for row in run_crosscheck_sql("current_transactions", data_dir).to_pylist():
        day = row["transaction_date"]
        amount = row["transaction_amount"]
        is_cashflow = row["transaction_type"] in ("Call", "Distribution")
        if is_cashflow and amount is not None and day and 1990 <= day.year <= 2024:
            cashflows[row["fund_name"]].append((day, amount))
    navs = sorted(
        (row["fund_name"], row["nav"])
        for row in run_crosscheck_sql("closing_navs", data_dir).to_pylist()
    )
    expected = [
        (
            fund,
            len(cashflows[fund]),
            nav,
            pytest.approx(solve_irr_by_bisection(cashflows[fund], nav), abs=1e-9),
        )
        for fund, nav in navs
    ]
    assert (
        values(
            fund_irr(spark, data_dir),
            "fund_name",
            "cashflow_count",
            "closing_nav",
            "irr",
        )
        == expected
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in run_crosscheck_sql("stg_company_data", data_dir).to_pylist():
        holding = (row["company_id"], row["fund_name"])
        day = row["transaction_date"]
        is_company_valuation = (
            row["transaction_type"] == "Valuation"
            and row["company_name"] != "Other Assets"
        )
        if is_company_valuation and None not in (*holding, day):
            sector = row["sector"] or "Unknown"
            levels = {
                "year_sector": (day.year, sector),
                "year": (day.year, None),
                "sector": (None, sector),
            }
            for level, key in {**levels, "total": (None, None)}.items():
                groups[level, *key].append(holding)
    rows = approx_company_counts(spark, data_dir).collect()
    assert {row[:3]: row.row_count for row in rows} == {
        key: len(holdings) for key, holdings in groups.items()
    }
    for row in rows:
        exact_counts = [len(set(column)) for column in zip(*groups[row[:3]])]
        assert [row.company_count, row.fund_count] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sectors = {
        row["company_id"]: row["sector"]
        for row in run_crosscheck_sql("company_profiles", data_dir).to_pylist()
    }
    groups = defaultdict(list)
    for row in run_crosscheck_sql("current_holdings", data_dir).to_pylist():
        day = row["report_date"]
        valuation = row["company_valuation"]
        if row["company_name"] != "Other Assets" and None not in (
            row["company_id"],
            valuation,
        ):
            groups[
                sectors[row["company_id"]], day.year, (day.month + 2) // 3 * 3
            ].append(valuation)
    rows = approx_valuation_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        valuations = sorted(
            groups[row.sector, row.quarter_end_date.year, row.quarter_end_date.month]
        )
        assert row.valuation_count == len(valuations)
        for name, probability in QUANTILES.items():
            assert row[name] in valuations
            assert bisect_right(valuations, row[name]) >= (probability - 0.01) * len(
                valuations
            )
            assert bisect_left(valuations, row[name]) <= (probability + 0.01) * len(
                valuations
            )


def test_attributed_amounts_sum_to_break_residual(spark, data_dir):
    rows = break_cause_attribution(spark, data_dir).collect()
    reconciled = run_crosscheck_sql("reconcile_nav", data_dir).to_pylist()
    breaks = [
        row
        for row in reconciled
        if row["status"] == "differs" and row["residual"] is not None
    ]
    attributed = sorted(
        (row.fund_name, row.report_date, sum(row[cause] for cause in CAUSES))
        for row in rows
    )
    assert attributed == sorted(
        (row["fund_name"], row["report_date"], row["residual"]) for row in breaks
    )


def test_detects_each_injected_break_cause(spark, tables):
    """Each fund owns 10% of two companies valued at 500 and is named after the cause of its Q2 break."""
    navs = {"stale_fund_size": 125, "valuation_scope": 93, "rounding": 100.08}
    funds, companies = [], []
    for cause in CAUSES:
        funds.append(fund_row("Commitment", Q1, 100, fund_name=cause))
        funds.append(fund_row("Valuation", Q2, navs.get(cause, 100), fund_name=cause))
        companies += [
            company_row(company, day, 500, fund_name=cause)
            for company in (2, 3)
            for day in (Q1, Q2, Q3)
        ]
    funds.append(fund_row("Call", Q2, 11, fund_name="timing_lag"))
    funds.append(
        fund_row("Commitment", Q3, 0, fund_name="duplicated_fund", country="Peru")
    )
    companies.remove(company_row(3, Q2, 500, fund_name="omitted_holdings"))
    old_size_row = fund_row(
        "Commitment", Q1, 100, fund_name="stale_fund_size", fund_size=800
    )
    data_dir = tables(
        fund_data=funds,
        company_data=companies,
        fund_extracts=extract_rows(at(1, year=2021), old_size_row),
    )

    rows = break_cause_attribution(spark, data_dir).collect()
    assert sorted(row.fund_name for row in rows) == sorted(CAUSES)
    for row in rows:
        assert (row.main_cause, row[row.main_cause]) == (row.fund_name, row.residual)
