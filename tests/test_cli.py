"""Tests for the command-line interface."""

from datetime import date, timedelta

import pytest

from fundnav.cli import build_parser, main
from fundnav.jobs import get_all_jobs
from tests.compare import values
from tests.rows import Q1, Q4, company_row, fund_row


def test_every_job_has_a_subcommand():
    parser = build_parser()
    for name, job in get_all_jobs().items():
        assert parser.parse_args([name, "folder"]).job is job
    args = parser.parse_args(
        ["nav_as_known_at", "folder", "--as-of-dates", "2024-01-31", "2024-02-29"]
    )
    assert args.as_of_dates == [date(2024, 1, 31), date(2024, 2, 29)]
    assert "warehouse_build" in parser.format_help()


def test_result_is_printed_and_written_to_parquet(spark, tables, tmp_path, capsys):
    data_dir = tables(fund_data=[fund_row("Valuation", Q1, 7)])
    output_path = str(tmp_path / "report")
    assert (
        main(
            ["report_fund_nav", data_dir, "--display-headers", "--output", output_path]
        )
        == 0
    )
    assert "Fund Name" in capsys.readouterr().out
    assert values(spark.read.parquet(output_path), "NAV") == [7]


def test_exit_code_reflects_check_failures(spark, tables):
    data_dir = tables(fund_data=[fund_row("Valuation", Q4, 7)])
    assert (
        main(["check_staging", data_dir, "--show", "0", "--run-date", "2021-12-30"])
        == 0
    )
    assert (
        main(["check_staging", data_dir, "--show", "0", "--run-date", "2021-12-29"])
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        "assert_duplicate_companies",
        "assert_transaction_date_valid",
        "sign_convention_check",
    ],
)
def test_check_job_exits_nonzero_on_failing_rows_with_default_run_date(
    spark, tables, job
):
    yesterday = date.today() - timedelta(1)
    next_week = date.today() + timedelta(7)
    valid_dir = tables(
        fund_data=[fund_row("Call", yesterday, 7)],
        company_data=[company_row(2, yesterday, 1)],
    )
    duplicate_companies = [
        company_row(2, Q1, 1),
        company_row(2, Q1, 1, company_name="Another"),
    ]
    invalid_dir = tables(
        fund_data=[fund_row("Call", next_week, -7)], company_data=duplicate_companies
    )
    assert [
        main([job, data_dir, "--show", "0"]) for data_dir in (valid_dir, invalid_dir)
    ] == [0, 1]
