"""Tests for report and history jobs on hand-computed cases, including non-default parameters."""

from datetime import date

from fundnav.history.reported_nav import nav_as_known_at
from fundnav.history.revisions import bitemporal_fund_transactions, silent_changes
from fundnav.quality.freshness import source_freshness
from fundnav.quality.gaps import missing_valuation_quarters, omitted_holdings
from fundnav.reports.cashflows import capital_accounts, nav_bridge
from fundnav.reports.holdings import holding_value_changes
from fundnav.reports.methods import company_nav_lagged
from fundnav.reports.reconciliation import break_episodes, residual_trend
from tests.compare import values
from tests.rows import (
    Q1,
    Q2,
    Q3,
    Q4,
    at,
    company_row,
    delivery_row,
    extract_rows,
    fund_row,
)


def test_tracks_widening_and_resolved_reconciliation_breaks(spark, tables):
    navs = {Q1: 53, Q2: 45, Q3: 50, Q4: 51}
    data_dir = tables(
        fund_data=[
            fund_row("Commitment", Q1, 100),
            *[fund_row("Valuation", day, nav) for day, nav in navs.items()],
        ],
        company_data=[company_row(2, day, 500) for day in navs],
    )
    trend = values(
        residual_trend(spark, data_dir), "report_date", "residual", "widening_streak"
    )
    assert trend == [(Q1, 3, 0), (Q2, -5, 1), (Q3, 0, 0), (Q4, 1, 1)]
    episodes = values(
        break_episodes(spark, data_dir),
        "start_date",
        "break_count",
        "peak_residual",
        "resolved_date",
    )
    assert episodes == [(Q1, 2, -5, Q3), (Q4, 1, 1, None)]


def test_cashflow_on_valuation_date_belongs_to_next_period(spark, tables):
    rows = [
        fund_row("Valuation", Q1, 100),
        fund_row("Call", Q1, 80),
        fund_row("Commitment", Q1, 200),
    ]
    rows += [
        fund_row("Valuation", Q2, 190),
        fund_row("Distribution", Q2, -40),
        fund_row("Valuation", Q3, 145),
    ]
    data_dir = tables(fund_data=rows)
    bridge = values(
        nav_bridge(spark, data_dir),
        "closing_date",
        "calls",
        "distributions",
        "revaluation",
    )
    assert bridge == [(Q2, 80, 0, 10), (Q3, 0, -40, -5)]
    accounts_df = capital_accounts(spark, data_dir, statement_date=Q2)
    assert values(accounts_df, "unfunded", "distributed", "nav", "value_multiple") == [
        (120, 40, 150, 190 / 80)
    ]


def test_detects_holding_omitted_from_one_report(spark, tables):
    rows = [company_row(2, day, 10) for day in (Q1, Q2, Q3)] + [
        company_row(3, Q1, 20),
        company_row(3, Q3, 25),
    ]
    data_dir = tables(company_data=rows)
    assert values(
        omitted_holdings(spark, data_dir), "company_id", "report_date", "next_valuation"
    ) == [(3, Q2, 25)]
    changes = values(
        holding_value_changes(spark, data_dir),
        "company_id",
        "report_date",
        "movement",
        "value_change",
    )
    assert changes == [
        (2, Q2, "held", 0),
        (2, Q3, "held", 0),
        (3, Q2, "dropped", -20),
        (3, Q3, "new", 25),
    ]


def test_missing_valuations_are_reported_through_last_due_quarter(spark, tables):
    rows = [
        fund_row("Valuation", date(2021, 2, 1), 7),
        fund_row("Valuation", Q2, None),
        fund_row("Valuation", Q4, 0),
    ]
    gaps_df = missing_valuation_quarters(
        spark, tables(fund_data=rows), last_due=date(2022, 3, 31)
    )
    actual = values(
        gaps_df,
        "first_missing_quarter_end",
        "quarters_missing",
        "is_open",
        "last_valuation",
    )
    assert actual == [(Q2, 2, False, 7), (date(2022, 3, 31), 1, True, 0)]


def test_nearest_nav_tie_resolves_to_earlier_date(spark, tables):
    navs = [
        fund_row("Valuation", date(2021, 3, 29), 10),
        fund_row("Valuation", date(2021, 4, 2), 20),
    ]
    data_dir = tables(fund_data=navs, company_data=[company_row(2, Q1, 5)])
    assert values(
        company_nav_lagged(spark, data_dir, max_days=2), "investor_company_nav"
    ) == [10]
    assert company_nav_lagged(spark, data_dir, max_days=1).isEmpty()


def test_tracks_valuation_history_across_six_extracts(spark, tables):
    versions_by_month = {1: (100, 1), 2: (100, 1), 3: (101, 1), 4: (90, 2), 6: (90, 2)}
    rows = [
        row
        for month, version in versions_by_month.items()
        for row in extract_rows(at(month), fund_row("Valuation", Q1, *version))
    ]
    data_dir = tables(
        fund_extracts=rows + extract_rows(at(5), fund_row("Commitment", Q1, 1))
    )

    intervals_df = bitemporal_fund_transactions(spark, data_dir).filter(
        "transaction_type = 'Valuation'"
    )
    assert values(
        intervals_df, "known_from", "known_to", "transaction_amount", "end_reason"
    ) == [
        (at(1), at(3), 100, "overwritten"),
        (at(3), at(4), 101, "restated"),
        (at(4), at(5), 90, "deleted"),
        (at(6), None, 90, None),
    ]
    changes = values(
        silent_changes(spark, data_dir), "extracted_at", "change_type", "old_amount"
    )
    assert changes == [
        (at(3), "changed", 100),
        (at(4), "deleted", 101),
        (at(5), "deleted", 90),
        (at(6), "deleted", 1),
    ]
    as_of_dates = [
        date(2021, 12, 31),
        date(2022, 2, 28),
        date(2022, 3, 1),
        date(2022, 5, 31),
    ]
    assert values(
        nav_as_known_at(spark, data_dir, as_of_dates), "as_of_date", "nav"
    ) == [(as_of_dates[1], 100), (as_of_dates[2], 101)]


def test_freshness_alerts_only_when_threshold_is_exceeded(spark, tables):
    rows = [
        delivery_row(fund_row("Call", Q1, 1), record_id=month, batch_id=month)
        for month in (1, 2)
    ]
    data_dir = tables(fund_deltas=rows)
    for max_days, alerts in [(31, (False, False)), (30, (True, True))]:
        freshness_df = source_freshness(
            spark, data_dir, run_date=date(2022, 3, 4), max_days=max_days
        )
        assert values(
            freshness_df, "age_days", "longest_gap_days", "is_stale", "missed_extract"
        ) == [(31, 31, *alerts)]
