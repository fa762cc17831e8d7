"""Data quality checks for individual model layers, and audits that verify no rows are lost during ingestion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.model.company_nav import (
    allocate_fund_nav,
    build_company_nav_fact,
    build_implied_nav_fact,
    scale_by_commitments,
)
from fundnav.model.dimensions import company_dimension, date_dimension, fund_dimension
from fundnav.model.fund_nav import build_fund_nav_fact
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import company_valuation_fact, fund_transaction_fact
from fundnav.operators.joins import union_all
from fundnav.plans.build import find_missing_tables, build_tables
from fundnav.plans.layers import STAGING_TABLES, stored_name
from fundnav.plans.lineage import RawTables
from fundnav.plans.served import is_gated, require_published
from fundnav.quality.checks import status_column, run_checks
from fundnav.quality.rows import row_rules, split_by_rules
from fundnav.quality.suite import (
    advisory_checks,
    dimension_checks,
    nav_fact_checks,
    staging_checks,
    transaction_fact_checks,
)
from fundnav.reports.marts import load_report_model
from fundnav.reports.reconciliation import get_reconciliation
from fundnav.session import ZSTD_PARQUET_OPTIONS, materialize_all
from fundnav.sources.deliveries import SOURCE_TABLES
from fundnav.sources.extracts import EXTRACT_TABLES, open_extracts
from fundnav.sources.tables import read_table, union_tables
from fundnav.sources.warehouse import Warehouse


def _build_dimensions(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {
        "dim_fund": fund_dimension(snapshot.staged_funds),
        "dim_company": company_dimension(snapshot.staged_companies),
        "dim_date": date_dimension(snapshot.fund_data, snapshot.company_data),
    }


def _materialize_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize tables that are expensive to compute, because the checks scan each table several times."""
    return dict(zip(tables, materialize_all(*tables.values(), **ZSTD_PARQUET_OPTIONS)))


def check_staging(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Run the 10 staging layer checks on the raw snapshots, before anything is built."""
    snapshot = Snapshot(spark, data_dir)
    tables = {
        "stg_fund_data": snapshot.staged_funds,
        "stg_company_data": snapshot.staged_companies,
    }
    return run_checks(tables, staging_checks(run_date))


def check_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the three dimensions from the raw snapshots and run their 20 checks."""
    return run_checks(
        _materialize_tables(_build_dimensions(Snapshot(spark, data_dir))),
        dimension_checks(),
    )


def check_transaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the two transaction fact tables from the raw snapshots and run their 23 checks."""
    snapshot = Snapshot(spark, data_dir)
    facts = {
        "fct_fund_transaction": fund_transaction_fact(snapshot.staged_funds),
        "fct_company_valuations": company_valuation_fact(snapshot.staged_companies),
    }
    return run_checks(
        _build_dimensions(snapshot) | _materialize_tables(facts),
        transaction_fact_checks(),
    )


def check_nav_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the three NAV fact tables from the raw snapshots and run their 40 checks."""
    snapshot = Snapshot(spark, data_dir)
    holdings, fund_nav = materialize_all(
        snapshot.holdings, build_fund_nav_fact(snapshot.fund_nav)
    )
    facts = {
        "fct_company_nav": build_company_nav_fact(
            scale_by_commitments(holdings, snapshot.transactions, snapshot.funds)
        ),
        "fct_company_nav_implied": build_implied_nav_fact(
            allocate_fund_nav(holdings, fund_nav)
        ),
    }
    tables = (
        _build_dimensions(snapshot)
        | {"fct_fund_nav": fund_nav}
        | _materialize_tables(facts)
    )
    return run_checks(tables, nav_fact_checks())


def check_advisories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the advisory checks: row counts, types, signs, zero fund sizes, company names and reconciliation.

    The checks run against the stored staging tables, which are built first only if they are missing. In a gated
    warehouse, the published extract is used in place of the raw snapshots.
    """
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        if is_gated(warehouse):
            published_extract = require_published(warehouse)
            raw_dfs = [
                open_extracts(spark, data_dir, table).rows(published_extract)
                for table in EXTRACT_TABLES
            ]
        else:
            raw_dfs = [read_table(spark, data_dir, table) for table in SOURCE_TABLES]
            build_tables(
                warehouse,
                find_missing_tables(warehouse, STAGING_TABLES),
                RawTables.in_folder(spark, data_dir),
            )
    tables = dict(zip(SOURCE_TABLES, raw_dfs)) | {
        table: warehouse.read(stored_name(table)) for table in STAGING_TABLES
    }
    tables["dim_company"] = company_dimension(tables["stg_company_data"])
    tables["reconciliation"] = get_reconciliation(
        load_report_model(spark, data_dir, warehouse_dir)
    )
    return run_checks(tables, advisory_checks())


def _count_rows_by_layer(
    raw_df: DataFrame, staged_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return one row of counts per layer, with separate columns for each layer."""
    amount = F.col("transaction_amount")
    is_rounded = amount != amount.cast(staged_df.schema["transaction_amount"].dataType)
    return union_all(
        [
            raw_df.agg(
                F.count("*").alias("raw_rows"),
                F.count_if(is_rounded).alias("rounded_rows"),
            ),
            staged_df.agg(F.count("*").alias("staged_rows")),
            fact_df.agg(
                F.count("*").alias("fact_rows"),
                F.count_if("is_latest_restatement").alias("current_rows"),
            ),
        ]
    )


def row_count_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Verify that the stored staging and transaction fact tables match the raw row counts; count rounded amounts."""
    snapshot = Snapshot(spark, data_dir)
    tables = [*STAGING_TABLES, "fct_fund_transaction", "fct_company_valuations"]
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        build_tables(warehouse, tables, RawTables.in_folder(spark, data_dir))
    staged_funds, staged_companies, fund_fact, company_fact = map(
        warehouse.read, map(stored_name, tables)
    )
    counts = union_tables(
        {
            "fund_data": _count_rows_by_layer(
                snapshot.fund_data, staged_funds, fund_fact
            ),
            "company_data": _count_rows_by_layer(
                snapshot.company_data, staged_companies, company_fact
            ),
        }
    )
    count_columns = [
        "raw_rows",
        "staged_rows",
        "fact_rows",
        "current_rows",
        "rounded_rows",
    ]
    counts_match = (F.col("raw_rows") == F.col("staged_rows")) & (
        F.col("raw_rows") == F.col("fact_rows")
    )
    totals = counts.groupBy("source_table").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    return totals.select("*", status_column(counts_match))


def quarantine_invalid_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Quarantine raw rows that violate a row-level rule, recording every failure reason, and accept the rest.

    Each snapshot is split into ``accepted/<table>`` and ``quarantine/<table>``. Returns the quarantined rows.
    """
    source_tables = ["fund_data", "company_data"]
    outputs = {}
    for name in source_tables:
        accepted, rejected = split_by_rules(
            read_table(spark, data_dir, name), row_rules(name, run_date)
        )
        outputs |= {f"accepted/{name}": accepted, f"quarantine/{name}": rejected}
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        stored_tables = warehouse.replace_all(outputs)
    return union_tables(
        {name: stored_tables[f"quarantine/{name}"] for name in source_tables}
    ).select(
        "source_table",
        "fund_name",
        "company_id",
        "transaction_type",
        "transaction_index",
        "transaction_date",
        "transaction_amount",
        "reasons",
    )
