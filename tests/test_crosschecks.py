"""Cross-check each job against its reference SQL on sample, messy and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from fundnav.crosscheck import has_crosscheck
from fundnav.defaults import DELIVERY_DATE, SNAPSHOT_DATE
from fundnav.jobs import get_all_jobs
from tests.compare import assert_same_table, run_crosscheck_sql

JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
}

# The output of these jobs depends on warehouse state rather than input size, so they are tested separately.
STATEFUL_JOBS = {
    "selective_rebuild",
    "refresh_model",
    "scheduled_quality_run",
    "quality_backfill",
}
STATEFUL_JOBS |= {"published_reports", "check_published_marts"}


def get_run_date_args(job_name: str) -> dict:
    """Return ``run_date`` kwargs matching the SQL: the last delivery date for freshness, else the snapshot date."""
    run_date = DELIVERY_DATE if job_name == "source_freshness" else SNAPSHOT_DATE
    return (
        {"run_date": run_date}
        if "run_date" in inspect.signature(JOBS[job_name]).parameters
        else {}
    )


@pytest.fixture(scope="module", params=["small_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently because one job on so few rows leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job: str):
        return JOBS[job](spark, data_dir, **get_run_date_args(job)).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {job: pool.submit(run_job, job) for job in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in JOBS if has_crosscheck(job)])
def test_job_matches_reference_sql(job, results, data_dir):
    assert_same_table(results[job].result(), run_crosscheck_sql(job, data_dir))


@pytest.mark.parametrize(
    "job", [job for job in JOBS if not has_crosscheck(job) and job not in STATEFUL_JOBS]
)
def test_job_without_sql_is_empty_iff_input_is_empty(job, results, data_dir, empty_dir):
    assert (results[job].result().num_rows == 0) == (data_dir == empty_dir)
