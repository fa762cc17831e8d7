"""Full and partial builds of the dimensional model, and its data tests. Date checks run as of today by default."""

import hashlib
from collections.abc import Sequence
from concurrent.futures import Future
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.functions.money import zero_if_null
from fundnav.model.recipes import (
    MODEL_DEFINITIONS,
    as_model_input,
    get_table_and_downstream,
)
from fundnav.model.transactions import HoldingScan
from fundnav.operators.joins import union_all
from fundnav.plans.layers import MODEL_TABLES, layer_of, read_models, stored_name
from fundnav.plans.lineage import Lineage, RawTables, get_lineage, record_lineage
from fundnav.plans.served import is_gated, require_published
from fundnav.plans.views import register_in_catalog
from fundnav.quality.checks import (
    ChecksFailed,
    count_failed,
    count_offenders,
    get_counted_tables,
    find_offenders,
    status_column,
    run_checks,
)
from fundnav.quality.suite import all_checks
from fundnav.session import (
    job_pool,
    materialize,
    get_scratch_dir,
    run_concurrently,
    create_small_df,
    temporary_intermediates,
)
from fundnav.sources.warehouse import Warehouse

BUILD_REPORT = "audit/build_report"
CHECK_RESULTS = "audit/check_results"
CHECK_OFFENDERS = "audit/check_offenders"

_REBUILT_SCHEMA = "table_name string, rebuilt boolean"


def build_tables(warehouse: Warehouse, tables: Sequence[str], raw: RawTables) -> None:
    """Rebuild ``tables``, which must be in dependency order. Each build starts as soon as its parents are written.

    A raw table is read only if its staging table is being built. Each parent is prepared once for all its children.
    """
    warehouse.require_writable(*map(stored_name, tables))
    build_futures: dict[str, Future] = {}
    input_futures: dict[str, Future] = {}

    def read_parent(name: str) -> tuple[Lineage, DataFrame]:
        if name not in MODEL_DEFINITIONS:
            return raw.origin_for(name), raw.read(name)
        df = (
            build_futures[name].result()
            if name in build_futures
            else warehouse.read(stored_name(name))
        )
        return get_lineage(warehouse, name), df

    def prepare_input(name: str) -> tuple[Lineage, DataFrame | HoldingScan]:
        lineage, df = read_parent(name)
        return lineage, as_model_input(name, df)

    def build_table(table: str) -> DataFrame:
        parents, transform = MODEL_DEFINITIONS[table]
        lineages, inputs = zip(*[input_futures[name].result() for name in parents])
        stored_df = warehouse.replace(stored_name(table), transform(*inputs))
        record_lineage(warehouse, table, set().union(*lineages))
        return stored_df

    with job_pool(warehouse.spark, 2 * len(MODEL_DEFINITIONS)) as submit:
        for table in tables:
            input_futures |= {
                name: submit(prepare_input, name)
                for name in MODEL_DEFINITIONS[table].parents
                if name not in input_futures
            }
            build_futures[table] = submit(build_table, table)
    for future in build_futures.values():
        future.result()


def build_model(
    warehouse: Warehouse, fund_data: DataFrame, company_data: DataFrame
) -> None:
    """Rebuild all ten tables. Each is built from its stored upstream tables, so nothing is computed twice."""
    build_tables(
        warehouse,
        MODEL_TABLES,
        RawTables.of({"fund_data": fund_data, "company_data": company_data}, "build"),
    )


def check_model(warehouse: Warehouse, run_date: date | None = None) -> DataFrame:
    """Run all checks on the stored tables, write the offending rows and the results, and return the results."""
    checks = all_checks(run_date)
    offenders = warehouse.replace(
        CHECK_OFFENDERS, find_offenders(read_models(warehouse), checks)
    )
    return warehouse.replace(CHECK_RESULTS, count_offenders(offenders, checks))


def find_missing_tables(
    warehouse: Warehouse, tables: Sequence[str] = MODEL_TABLES
) -> list[str]:
    return [table for table in tables if stored_name(table) not in warehouse]


def ensure_model_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, rebuild: bool
) -> Warehouse:
    """Return a warehouse containing all ten tables, building the missing ones, or all of them if ``rebuild`` is set.

    A gated warehouse provides its published tables, and building any of them is an error. Without
    ``warehouse_dir``, jobs in the same application share one scratch warehouse per version of the raw snapshots, so a
    test run can read the output of the preceding build.
    """
    raw = RawTables.in_folder(spark, data_dir)
    if warehouse_dir is None:
        input_version = raw.version("fund_data") + raw.version("company_data")
        warehouse_dir = get_scratch_dir(
            spark, hashlib.sha256(input_version.encode()).hexdigest()
        )
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        if is_gated(warehouse) and not rebuild:
            require_published(warehouse)
        build_tables(
            warehouse, MODEL_TABLES if rebuild else find_missing_tables(warehouse), raw
        )
    return warehouse


def row_counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Return the row count of each non-empty table in a column called ``name``."""
    tagged_rows = union_all(
        df.select(F.lit(table).alias("table_name")) for table, df in tables.items()
    )
    return tagged_rows.groupBy("table_name").agg(F.count("*").alias(name))


def summarise_build(sizes: DataFrame, check_results: DataFrame) -> DataFrame:
    """Return one row per table, including empty tables, with its layer, row count and check status.

    ``sizes`` supplies the ``count`` for tables that have no ``row_count`` in ``check_results``.
    """
    layer_by_table = F.create_map(
        *[F.lit(item) for name in MODEL_TABLES for item in (name, layer_of(name))]
    )
    check_summary = check_results.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        F.count("*").alias("checks"),
        F.count_if(F.col("failures") > 0).alias("failed_checks"),
    )
    return check_summary.join(sizes, "table_name", "left").select(
        "table_name",
        layer_by_table[F.col("table_name")].alias("layer"),
        zero_if_null(F.coalesce("row_count", "count")).alias("row_count"),
        "checks",
        "failed_checks",
        status_column(F.col("failed_checks") == 0),
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    register_views: bool = False,
) -> DataFrame:
    """Rebuild all ten tables, test them, and report row counts and failed checks per table.

    Failed checks are non-blocking here; use ``gated_publication`` to keep bad data from reaching readers.
    ``register_views`` registers the tables as views in the catalog.
    """
    warehouse = ensure_model_warehouse(spark, data_dir, warehouse_dir, rebuild=True)
    if register_views:
        register_in_catalog(warehouse)
    with temporary_intermediates(spark), warehouse.transaction():
        tables = read_models(warehouse)
        checks = all_checks(run_date)
        uncounted_tables = {
            table: df
            for table, df in tables.items()
            if table not in get_counted_tables(checks)
        }
        sizes, check_results = run_concurrently(
            spark,
            lambda: materialize(row_counts(uncounted_tables, "count")),
            lambda: run_checks(tables, checks, with_row_count=True),
        )
        return warehouse.replace(BUILD_REPORT, summarise_build(sizes, check_results))


def _rebuild_tables(
    warehouse: Warehouse, tables: Sequence[str], raw: RawTables
) -> DataFrame:
    """Rebuild ``tables``, and return a rebuilt flag and the before and after row counts for all ten model tables."""
    report = create_small_df(
        warehouse.spark,
        [(name, name in tables) for name in MODEL_DEFINITIONS],
        _REBUILT_SCHEMA,
    )
    if existing_tables := {
        name: warehouse.read(stored_name(name))
        for name in MODEL_DEFINITIONS
        if stored_name(name) in warehouse
    }:
        report = report.join(
            row_counts(existing_tables, "rows_before"), "table_name", "left"
        )
    else:
        report = report.withColumn("rows_before", F.lit(0).cast("long"))
    build_tables(warehouse, tables, raw)
    return report.join(
        row_counts(read_models(warehouse), "rows_after"), "table_name", "left"
    ).fillna(0)


def selective_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = "stg_fund_data",
) -> DataFrame:
    """Rebuild only ``table`` and its downstream tables from their stored parents, in one commit.

    Missing tables are built first. Returns each table's row count before and after.
    """
    affected_tables = get_table_and_downstream(table)
    with ensure_model_warehouse(
        spark, data_dir, warehouse_dir, rebuild=False
    ).transaction() as warehouse:
        return _rebuild_tables(
            warehouse, affected_tables, RawTables.in_folder(spark, data_dir)
        )


def refresh_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild only the tables that are missing or were not built from the current snapshots, in one commit.

    A new fund snapshot therefore leaves the company tables unchanged, a run without new input writes nothing, and
    tables built from different input versions become consistent again. Returns each table's row count before and after.
    """
    raw = RawTables.in_folder(spark, data_dir)
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        missing_tables = find_missing_tables(warehouse)
        stale_tables = [
            table
            for table in MODEL_DEFINITIONS
            if table in missing_tables
            or get_lineage(warehouse, table) != raw.origin_for(table)
        ]
        return _rebuild_tables(warehouse, stale_tables, raw)


def data_test_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run all 93 checks on the stored model without rebuilding it, and persist the offending rows.

    Only missing tables are built first; in a gated warehouse, the published tables are tested. Results and offending
    rows are written under ``audit``. If ``raise_on_failure`` is set, any failed check raises an error after that write.
    """
    warehouse = ensure_model_warehouse(spark, data_dir, warehouse_dir, rebuild=False)
    with temporary_intermediates(spark), warehouse.transaction():
        check_results = check_model(warehouse, run_date)
    if raise_on_failure and (failed_count := count_failed(check_results)):
        raise ChecksFailed(
            f"{failed_count} checks failed; see {CHECK_OFFENDERS} in {warehouse.root}."
        )
    return check_results


def failed_check_offenders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the same checks as ``data_test_run``, and return the offending rows of the failed checks."""
    warehouse = ensure_model_warehouse(spark, data_dir, warehouse_dir, rebuild=False)
    with temporary_intermediates(spark), warehouse.transaction():
        check_model(warehouse, run_date)
    return warehouse.read(CHECK_OFFENDERS)
