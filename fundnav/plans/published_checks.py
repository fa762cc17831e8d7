"""Run the data quality checks on the published tables as they are currently stored.

Files can be corrupted after publication, and a date that is valid for one run date may be invalid for another. This
job commits nothing to the gated warehouse, so it can run at any time, even concurrently with the publication gate.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundnav.functions.money import zero_if_null
from fundnav.plans.build import CHECK_OFFENDERS, CHECK_RESULTS, row_counts
from fundnav.plans.layers import read_models
from fundnav.plans.publication import ensure_gated_warehouse
from fundnav.plans.served import is_gated, get_published_extract
from fundnav.quality.checks import (
    CHECK_IDENTITY,
    ChecksFailed,
    count_failed,
    count_offenders,
    find_offenders,
)
from fundnav.quality.suite import all_checks
from fundnav.session import create_small_df, temporary_intermediates
from fundnav.sources.extracts import timestamp_literal
from fundnav.sources.warehouse import Warehouse

_CHECK_SCHEMA = (
    "table_name string, check_name string, column_name string, extracted_at timestamp"
)


def get_check_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse with the published version's latest ``audit/check_results`` and ``audit/check_offenders``."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/served_checks")


def _store_check_results(
    warehouse: Warehouse, check_warehouse: Warehouse, run_date: date | None
) -> DataFrame:
    spark = warehouse.spark
    if (extract_time := get_published_extract(warehouse)) is None:
        check_warehouse.replace(
            CHECK_OFFENDERS,
            create_small_df(spark, [], f"{_CHECK_SCHEMA}, offender string"),
        )
        empty_results = create_small_df(
            spark, [], f"{_CHECK_SCHEMA}, table_rows long, failures long, status string"
        )
        return check_warehouse.replace(CHECK_RESULTS, empty_results)
    tables = read_models(warehouse)
    checks = all_checks(run_date)
    key_columns = [
        *CHECK_IDENTITY,
        timestamp_literal(extract_time).alias("extracted_at"),
    ]
    offenders = check_warehouse.replace(
        CHECK_OFFENDERS, find_offenders(tables, checks).select(*key_columns, "offender")
    )
    results = count_offenders(offenders, checks).join(
        row_counts(tables, "rows"), "table_name", "left"
    )
    report = results.select(
        *key_columns, zero_if_null("rows").alias("table_rows"), "failures", "status"
    )
    return check_warehouse.replace(CHECK_RESULTS, report)


def check_served_version(
    spark: SparkSession,
    warehouse_dir: str,
    run_date: date | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run all 93 checks on the ten published tables of a gated warehouse, without rebuilding or repairing them.

    All checks read the version published when the job started, identified by ``extracted_at``. The result is empty if
    nothing was published. Results and offending rows are stored before ``raise_on_failure`` raises on a failed check.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not is_gated(warehouse):
        raise ValueError(f"The publication gate has never run in {warehouse.root}.")
    with temporary_intermediates(spark), get_check_warehouse(
        warehouse
    ).transaction() as check_warehouse:
        results = _store_check_results(warehouse, check_warehouse, run_date)
    if raise_on_failure and (failed_count := count_failed(results)):
        raise ChecksFailed(
            f"{failed_count} checks failed; see {CHECK_OFFENDERS} in {check_warehouse.root}."
        )
    return results


def check_published_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run ``check_served_version``, first running the publication gate if it has never run."""
    return check_served_version(
        spark, ensure_gated_warehouse(spark, data_dir, warehouse_dir).root, run_date
    )
