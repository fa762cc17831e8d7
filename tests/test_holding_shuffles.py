"""Tests for the number of times holdings are shuffled when no table is small enough to broadcast."""

from datetime import date

import pytest

from fundnav.jobs import get_all_jobs
from tests.compare import assert_matches_sql
from tests.measure import recorded_stages
from tests.rows import company_row, fund_row, write_tables

FUNDS = [{"fund_name": f"Fund {i}"} for i in range(10)]
REPORT_DATES = [date(year, 12, 31) for year in range(2010, 2020)]
NUM_COMPANIES = 200
NUM_HOLDINGS = len(FUNDS) * len(REPORT_DATES) * NUM_COMPANIES

FUND_ROWS = [
    fund_row(txn_type, day, 100, **f)
    for f in FUNDS
    for day in REPORT_DATES[1:]
    for txn_type in ("Commitment", "Valuation")
]
COMPANY_ROWS = [
    company_row(n, day, n + day.year, **f)
    for f in FUNDS
    for day in REPORT_DATES
    for n in range(NUM_COMPANIES)
]


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("even"), fund_data=FUND_ROWS, company_data=COMPANY_ROWS
    )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write skewed data: one fund is a hot key on its last report date only, with two sizes and tied versions."""
    skewed_rows = [
        company_row(
            n % 20_000 or None, REPORT_DATES[-1], n, index=n % 3 // 2, **FUNDS[0]
        )
        for n in range(60_000)
    ]
    funds = [*FUND_ROWS, FUND_ROWS[0] | {"fund_size": 2000}]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        fund_data=funds,
        company_data=COMPANY_ROWS + skewed_rows,
    )


@pytest.fixture
def shuffles(spark, even_dir, large_tables):
    """Return a function that runs a job and counts the shuffles that write more than half the holdings row count."""

    def count_shuffles(job: str) -> int:
        with recorded_stages(spark) as stages:
            get_all_jobs()[job](spark, even_dir).write.format("noop").mode(
                "append"
            ).save()
        return sum(stage.shuffleWriteRecords() > NUM_HOLDINGS / 2 for stage in stages)

    return count_shuffles


def test_commitment_nav_shuffles_holdings_once(spark, shuffles, hot_dir):
    assert shuffles("fct_company_nav") == 1
    assert_matches_sql(
        get_all_jobs()["fct_company_nav"](spark, hot_dir), "fct_company_nav", hot_dir
    )


def test_implied_nav_shuffles_holdings_once(spark, shuffles, hot_dir):
    assert shuffles("fct_company_nav_implied") == 1
    assert_matches_sql(
        get_all_jobs()["fct_company_nav_implied"](spark, hot_dir),
        "fct_company_nav_implied",
        hot_dir,
    )


def test_implied_report_adds_one_shuffle_for_sorting(shuffles):
    assert shuffles("report_company_nav_implied") == 2


def test_live_state_write_reuses_deduplication_partitioning(shuffles):
    assert shuffles("stream_break_alerts") == 2


def test_only_holdings_with_reporting_gaps_are_joined_to_calendar(shuffles):
    assert shuffles("break_cause_attribution") == 3


def test_sector_report_adds_one_shuffle_to_three_fact_table_shuffles(shuffles):
    assert shuffles("catalog_build") == 4
