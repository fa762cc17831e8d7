"""Write-audit-publish: readers see an extract only once it has passed every check.

The publication gate takes ownership of the model tables, so no other job can overwrite them with untested data.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fundnav.plans.build import CHECK_RESULTS, build_model, check_model
from fundnav.plans.layers import MODEL_TABLES, stored_name
from fundnav.plans.lineage import get_lineage, record_lineage
from fundnav.plans.served import (
    GATE_OWNER,
    PUBLICATION_RUNS,
    candidate_root,
    get_published_extract,
    is_serving_extract,
)
from fundnav.plans.views import register_in_catalog
from fundnav.quality.checks import count_failed
from fundnav.session import map_concurrently, create_small_df, temporary_intermediates
from fundnav.sources.extracts import (
    EXTRACT_TABLES,
    Extracts,
    extract_contents,
    open_extracts,
    micros_to_datetime,
)
from fundnav.sources.ledger import RunLedger
from fundnav.sources.warehouse import Warehouse

PARALLEL_BUILDS = 6

_OUTCOME_SCHEMA = (
    "extracted_at timestamp, failed_checks long, published boolean, "
    "serving_extracted_at timestamp, serving_company_nav_rows long"
)


def get_candidate_warehouse(warehouse: Warehouse, extract_time: int) -> Warehouse:
    return Warehouse(warehouse.spark, candidate_root(warehouse, extract_time))


def publish_extracts(
    warehouse: Warehouse,
    funds: Extracts,
    companies: Extracts,
    parallel_builds: int,
    waiting: Collection[int] = (),
) -> None:
    """Build and test each new or changed extract, and publish the latest one that passes.

    A late-arriving extract is tested but never replaces a newer one, and a blocked extract is retested once corrected.
    If the published extract fails after its remaining rows arrive, the tables roll back to the last passing extract, as
    if it had arrived complete. The ``waiting`` extracts are known to be incomplete and are deferred to a later run.

    Candidates are independent, so a backlog is built in batches of ``parallel_builds``. Publishing points all
    ten tables at the candidate's files in a single commit, which also records the outcomes.
    """

    def build_and_check(extract_time: int) -> dict[str, int]:
        candidate = get_candidate_warehouse(warehouse, extract_time)
        with temporary_intermediates(warehouse.spark), candidate.transaction():
            build_model(
                candidate, funds.rows(extract_time), companies.rows(extract_time)
            )
            results = check_model(candidate, micros_to_datetime(extract_time).date())
        return {
            "failures": count_failed(results),
            "nav_rows": candidate.read(stored_name("fct_company_nav")).count(),
        }

    with warehouse.transaction(GATE_OWNER):
        warehouse.claim(*map(stored_name, MODEL_TABLES))
        _restore_published_tables(warehouse)
    ledger = RunLedger(warehouse, PUBLICATION_RUNS)
    untested = _find_untested_extracts(warehouse, [funds, companies], waiting)
    pending = sorted(untested)
    for start in range(0, len(pending), parallel_builds):
        batch = pending[start : start + parallel_builds]
        outcomes = map_concurrently(warehouse.spark, build_and_check, batch)
        with warehouse.transaction(GATE_OWNER):
            previous_published_time = get_published_extract(warehouse)
            for extract_time, outcome in zip(batch, outcomes):
                ledger.record(extract_time, **untested[extract_time], **outcome)
            if (
                published_time := get_published_extract(warehouse)
            ) != previous_published_time or published_time in batch:
                _promote_candidate(warehouse, published_time)
            warehouse.replace(PUBLICATION_RUNS, _read_outcomes(warehouse))


def _find_untested_extracts(
    warehouse: Warehouse, sources: list[Extracts], waiting: Collection[int]
) -> dict[int, dict[str, list]]:
    """Return the extracts whose current contents are untested, each mapped to its fingerprint for the ledger.

    Only extracts with changed files are read in full. An extract rewritten with identical rows keeps its outcome.
    """
    ledger = RunLedger(warehouse, PUBLICATION_RUNS)
    tested = ledger.entries()
    listings = map_concurrently(warehouse.spark, lambda source: source.stamps, sources)
    stamps = {
        extract_time: [listing.get(extract_time) for listing in listings]
        for extract_time in set().union(*listings).difference(waiting)
    }
    modified = [
        extract_time
        for extract_time in stamps
        if tested.get(extract_time, {}).get("stamps") != stamps[extract_time]
    ]
    content_stats = map_concurrently(
        warehouse.spark,
        lambda source: extract_contents(source.rows(*modified)),
        sources,
    )
    untested = {}
    with warehouse.transaction(GATE_OWNER):
        for extract_time in modified:
            sizes, checksums = map(
                list,
                zip(*[stats.get(extract_time, (0, None)) for stats in content_stats]),
            )
            fingerprint = {
                "sizes": sizes,
                "checksums": checksums,
                "stamps": stamps[extract_time],
            }
            if tested.get(extract_time, {}).get("checksums") == checksums:
                ledger.record(extract_time, **tested[extract_time] | fingerprint)
            else:
                untested[extract_time] = fingerprint
    return untested


def _promote_candidate(warehouse: Warehouse, extract_time: int | None) -> None:
    candidate = (
        None
        if extract_time is None
        else get_candidate_warehouse(warehouse, extract_time)
    )
    for table in MODEL_TABLES:
        if candidate is None:
            warehouse.withdraw(stored_name(table))
        else:
            warehouse.adopt(candidate, stored_name(table))
            record_lineage(warehouse, table, get_lineage(candidate, table))


def _restore_published_tables(warehouse: Warehouse) -> None:
    """Republish the latest passing extract if a writer with the gate's permissions has replaced any of its tables."""
    if (
        extract_time := get_published_extract(warehouse)
    ) is not None and not is_serving_extract(warehouse, extract_time):
        if not count_failed(
            get_candidate_warehouse(warehouse, extract_time).read(CHECK_RESULTS)
        ):
            _promote_candidate(warehouse, extract_time)


def _read_outcomes(warehouse: Warehouse) -> DataFrame:
    rows, last_passed = [], (None, None)
    for extract_time, outcome in (
        RunLedger(warehouse, PUBLICATION_RUNS).entries().items()
    ):
        if not outcome["failures"]:
            last_passed = micros_to_datetime(extract_time), outcome["nav_rows"]
        rows.append(
            (
                micros_to_datetime(extract_time),
                outcome["failures"],
                not outcome["failures"],
                *last_passed,
            )
        )
    return create_small_df(warehouse.spark, rows, _OUTCOME_SCHEMA)


def is_latest_extract_blocked(outcomes: DataFrame) -> bool:
    return outcomes.selectExpr("max_by(published, extracted_at)").first()[0] is False


def run_publication_gate(
    warehouse: Warehouse,
    funds: Extracts,
    companies: Extracts,
    parallel_builds: int,
    register_views: bool,
    waiting: Collection[int] = (),
) -> DataFrame:
    """Run ``publish_extracts``, optionally register the catalog views, and return the outcomes of all runs."""
    publish_extracts(warehouse, funds, companies, parallel_builds, waiting)
    if register_views:
        register_in_catalog(warehouse)
    return (
        warehouse.read(PUBLICATION_RUNS)
        if PUBLICATION_RUNS in warehouse
        else _read_outcomes(warehouse)
    )


def gated_publication(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    parallel_builds: int = PARALLEL_BUILDS,
    register_views: bool = False,
) -> DataFrame:
    """Publish each full extract only if it passes all 93 checks, so readers keep the last good version.

    Returns the outcome of every extract so far, along with the latest passing extract at or before it.
    ``register_views`` exposes the published tables as catalog views.
    """
    extracts = [open_extracts(spark, data_dir, table) for table in EXTRACT_TABLES]
    return run_publication_gate(
        Warehouse(spark, warehouse_dir), *extracts, parallel_builds, register_views
    )


def ensure_gated_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Return the gated warehouse. The gate is run on ``data_dir`` only if it has not tested any extract yet."""
    warehouse = Warehouse(spark, warehouse_dir)
    if PUBLICATION_RUNS not in warehouse:
        gated_publication(spark, data_dir, warehouse.root)
    return Warehouse(spark, warehouse.root)
