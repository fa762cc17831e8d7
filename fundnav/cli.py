"""Command-line interface: ``python -m fundnav <job> <location> [options]``.

For most jobs the location is the data directory. Options are generated from the job's keyword parameters. The exit
status is 1 if a check fails, an assertion job returns violations, a delivered file is rejected, or the latest extract
is blocked.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fundnav.jobs import LOCATIONS, Job, get_all_jobs
from fundnav.plans.build import failed_check_offenders
from fundnav.plans.parquet_landing import (
    has_rejected_files,
    land_parquet_deliveries,
    publish_deliveries,
)
from fundnav.plans.publication import gated_publication, is_latest_extract_blocked
from fundnav.quality.checks import count_failed
from fundnav.quality.entities import assert_duplicate_companies
from fundnav.quality.rows import assert_transaction_date_valid, sign_convention_check
from fundnav.session import get_session

# Maps a parameter's type annotation to its argparse keyword arguments.
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
}

# Assertion jobs, which pass when they return no rows.
_ASSERTIONS = {
    assert_duplicate_companies,
    assert_transaction_date_valid,
    sign_convention_check,
    failed_check_offenders,
}


def _has_failed(job: Job, result: DataFrame) -> bool:
    if job in _ASSERTIONS:
        return not result.isEmpty()
    if job is land_parquet_deliveries:
        return has_rejected_files(result)
    if job in (gated_publication, publish_deliveries):
        return is_latest_extract_blocked(result)
    return "status" in result.columns and count_failed(result) > 0


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    _, location, *parameters = inspect.signature(job).parameters.values()
    subparser.add_argument(location.name, help=LOCATIONS[location.name])
    subparser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        option_kwargs = _OPTION_TYPES[parameter.annotation]
        subparser.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)s",
            **option_kwargs
        )


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundnav", description="Fund portfolio analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    rows_to_show = options.pop("show")
    spark = SparkSession.getActiveSession() or get_session()
    result = job(spark, **options)
    if output:
        result.write.parquet(output)
        result = spark.read.schema(result.schema).parquet(output)
    if rows_to_show:
        result.show(rows_to_show, truncate=False)
    return int(_has_failed(job, result))
