"""Scheduled data quality run. A failing test fails the run, while stale data and reconciliation breaks only warn."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundnav.defaults import QUALITY_RUN_DATES
from fundnav.domain import FUND_DATE_KEY
from fundnav.model.staging import stage_funds
from fundnav.plans.build import build_model, check_model
from fundnav.plans.increments import sync_rows
from fundnav.quality.checks import count_failed
from fundnav.quality.entities import list_conflicting_names
from fundnav.quality.rows import find_invalid_dates, find_wrong_signs
from fundnav.reports.marts import Marts
from fundnav.reports.reconciliation import get_reconciliation
from fundnav.session import map_concurrently, create_small_df, temporary_intermediates
from fundnav.sources.extracts import (
    EXTRACT_TABLES,
    Extracts,
    latest_extract_as_of,
    open_extracts,
    micros_to_datetime,
)
from fundnav.sources.warehouse import Warehouse

OUTCOME_HISTORY = "audit/quality_runs"
RESIDUAL_HISTORY = "audit/quality_residuals"

# The status each test reports when it has findings.
SEVERITIES = {
    "assert_duplicate_companies": "fail",
    "assert_transaction_date_valid": "fail",
    "sign_convention_check": "fail",
    "data_test_run": "fail",
    "reconcile_nav": "warn",
    "freshness": "warn",
}

# An extract is stale when it is older than the longest quarter.
MAX_AGE_DAYS = 92

_RECONCILIATION_TABLE = "audit/reconciliation"
_OUTCOME_SCHEMA = "run_date date, test_name string, extracted_at timestamp, findings long, status string"


def get_run_warehouse(warehouse: Warehouse, run_date: date) -> Warehouse:
    """Return the warehouse that holds a run's tested model and, under ``audit``, each test's offending rows."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/quality_runs/{run_date}")


def _count_findings(
    run_warehouse: Warehouse,
    funds: DataFrame,
    companies: DataFrame,
    run_date: date,
    is_stale: bool,
    tests: Sequence[str],
) -> list[int]:
    def store_and_count(name: str, offenders: DataFrame) -> int:
        return run_warehouse.replace(f"audit/{name}", offenders).count()

    def count_breaks() -> int:
        return (
            run_warehouse.replace(
                _RECONCILIATION_TABLE,
                get_reconciliation(Marts.stored_in(run_warehouse)),
            )
            .filter("status = 'differs'")
            .count()
        )

    test_runners = {
        "assert_duplicate_companies": lambda: store_and_count(
            "duplicate_companies", list_conflicting_names(companies)
        ),
        "assert_transaction_date_valid": lambda: store_and_count(
            "bad_dates", find_invalid_dates(funds, companies, run_date)
        ),
        "sign_convention_check": lambda: store_and_count(
            "wrong_signs", find_wrong_signs(stage_funds(funds))
        ),
        "data_test_run": lambda: count_failed(check_model(run_warehouse, run_date)),
        "reconcile_nav": count_breaks,
        "freshness": lambda: int(is_stale),
    }
    with temporary_intermediates(run_warehouse.spark), run_warehouse.transaction():
        if "data_test_run" in tests or "reconcile_nav" in tests:
            build_model(run_warehouse, funds, companies)
        return map_concurrently(
            run_warehouse.spark, lambda test: test_runners[test](), tests
        )


def run_quality_tests(
    warehouse: Warehouse,
    fund_extracts: Extracts,
    company_extracts: Extracts,
    run_date: date,
    tests: Sequence[str],
) -> None:
    """Run the tests on the latest extract as of ``run_date``, and upsert their results for that date into the history.

    If there is no such extract, the tests run on empty tables and only the freshness test reports a finding.
    """
    if unknown_tests := set(tests) - set(SEVERITIES):
        raise ValueError(
            f"There is no test named {', '.join(unknown_tests)}. The tests are {', '.join(SEVERITIES)}."
        )
    extract_time = latest_extract_as_of(
        [*fund_extracts.sizes, *company_extracts.sizes], run_date
    )
    extracted_at = None if extract_time is None else micros_to_datetime(extract_time)
    is_stale = (
        extracted_at is None or (run_date - extracted_at.date()).days > MAX_AGE_DAYS
    )
    funds = fund_extracts.rows(extract_time)
    companies = company_extracts.rows(extract_time)
    run_warehouse = get_run_warehouse(warehouse, run_date)
    outcomes = [
        (
            run_date,
            test,
            extracted_at,
            findings,
            SEVERITIES[test] if findings else "pass",
        )
        for test, findings in zip(
            tests,
            _count_findings(run_warehouse, funds, companies, run_date, is_stale, tests),
        )
    ]
    with warehouse.transaction():
        warehouse.upsert(
            OUTCOME_HISTORY,
            create_small_df(warehouse.spark, outcomes, _OUTCOME_SCHEMA),
            ["run_date", "test_name"],
        )
        if "reconcile_nav" in tests:
            _record_residuals(
                warehouse, run_warehouse.read(_RECONCILIATION_TABLE), run_date
            )


def _record_residuals(
    warehouse: Warehouse, reconciliation: DataFrame, run_date: date
) -> None:
    residuals = reconciliation.select(F.lit(run_date).alias("run_date"), "*")
    if RESIDUAL_HISTORY in warehouse:
        run_date_df = create_small_df(warehouse.spark, [(run_date,)], "run_date date")
        sync_rows(
            warehouse,
            RESIDUAL_HISTORY,
            residuals,
            ["run_date", *FUND_DATE_KEY],
            scope=run_date_df,
        )
    else:
        warehouse.replace(RESIDUAL_HISTORY, residuals, split_by="unix_date(run_date)")


def _run_tests_for_dates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    run_dates: Sequence[date],
    tests: Sequence[str],
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = [open_extracts(spark, data_dir, table) for table in EXTRACT_TABLES]
    map_concurrently(
        spark,
        lambda run_date: run_quality_tests(warehouse, *extracts, run_date, tests),
        set(run_dates),
        4,
    )
    outcomes = warehouse.read(OUTCOME_HISTORY).filter(
        F.col("run_date").isin(*run_dates) & F.col("test_name").isin(*tests)
    )
    has_failed = F.bool_or(F.col("status") == "fail").over(
        Window.partitionBy("run_date")
    )
    return outcomes.withColumn("exit_code", has_failed.cast("int"))


def scheduled_quality_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    test_name: str | None = None,
) -> DataFrame:
    """Run all six tests, or only ``test_name``, on the latest extract as of ``run_date`` (default: today).

    Returns one row per test, including the command's ``exit_code``. Offending rows, outcomes and
    residuals are stored first.
    """
    tests = [test_name] if test_name else list(SEVERITIES)
    return _run_tests_for_dates(
        spark, data_dir, warehouse_dir, [run_date or date.today()], tests
    )


def quality_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_dates: Sequence[date] = QUALITY_RUN_DATES,
) -> DataFrame:
    """Backfill the scheduled quality run for several past dates concurrently."""
    return _run_tests_for_dates(
        spark, data_dir, warehouse_dir, run_dates, list(SEVERITIES)
    )
