"""Tests for the shuffle, spill and output bytes per company row when no table is small enough to broadcast."""

import hashlib
import random
from datetime import date

import pytest

from fundnav.jobs import get_all_jobs
from tests.measure import recorded_stages
from tests.rows import (
    at,
    company_row,
    delivery_row,
    extract_rows,
    fund_row,
    write_tables,
)

FUNDS, COMPANIES = 100, 15
REPORT_DATES = [
    date(year, month, 28) for year in range(2015, 2020) for month in (3, 6, 9, 12)
]

BYTES_PER_ROW = {
    "data_test_run": 250,
    "failed_check_offenders": 250,
    "warehouse_build": 250,
    "check_nav_facts": 205,
    "merge_company_valuations": 130,
    "selective_rebuild": 350,
    "catalog_build": 270,
    "refresh_model": 220,
    "incremental_company_nav": 155,
    "fct_company_nav_implied": 150,
    "fct_company_nav": 135,
    "stream_break_alerts": 114,
    "report_method_comparison": 155,
    "report_company_nav_implied": 130,
    "break_cause_attribution": 109,
    "published_reports": 640,
    "check_published_marts": 270,
    "gated_publication": 250,
}


def synthetic_name(*parts: int) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:28]


@pytest.fixture(scope="module")
def portfolio_dir(tmp_path_factory) -> str:
    """Write synthetic funds that report the same companies quarterly, with one size conflict and one duplicate row."""
    rng = random.Random(0)
    fund_rows = []
    company_rows = []
    for fund_index in range(FUNDS):
        fund = {"fund_name": synthetic_name(fund_index)}
        fund_rows.append(fund_row("Commitment", REPORT_DATES[0], 100, **fund))
        for day in REPORT_DATES:
            fund_rows.append(fund_row("Valuation", day, rng.randrange(10**8), **fund))
            for company_id in range(
                fund_index * COMPANIES, (fund_index + 1) * COMPANIES
            ):
                name = synthetic_name(fund_index, company_id)
                company_rows.append(
                    company_row(
                        company_id, day, rng.randrange(10**8), company_name=name, **fund
                    )
                )
    restated_rows = [row | {"transaction_index": 2} for row in company_rows[::299]]
    return write_tables(
        tmp_path_factory.mktemp("portfolio"),
        fund_data=[*fund_rows, fund_rows[0] | {"fund_size": 2000}],
        company_data=[*company_rows, company_rows[0]],
        company_deltas=[delivery_row(row, i) for i, row in enumerate(restated_rows)],
        fund_extracts=extract_rows(at(1), *fund_rows),
        company_extracts=extract_rows(at(1), *company_rows),
    )


@pytest.mark.parametrize("job", BYTES_PER_ROW)
def test_disk_usage_per_company_row_is_within_budget(
    spark, portfolio_dir, tmp_path, large_tables, job
):
    data_dir = tmp_path / "data"
    data_dir.symlink_to(portfolio_dir)
    with recorded_stages(spark) as stages:
        get_all_jobs()[job](spark, str(data_dir)).write.parquet(
            str(tmp_path / "result")
        )
    total_bytes = sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )
    bytes_per_row = total_bytes // (FUNDS * COMPANIES * len(REPORT_DATES))
    assert bytes_per_row < BYTES_PER_ROW[job]
