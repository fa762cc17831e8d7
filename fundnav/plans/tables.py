"""Rebuild a single table of the dimensional model from the raw snapshots and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from fundnav.model.company_nav import (
    allocate_fund_nav,
    build_company_nav_fact,
    build_implied_nav_fact,
    scale_by_commitments,
)
from fundnav.model.dimensions import company_dimension, date_dimension, fund_dimension
from fundnav.model.fund_nav import build_fund_nav_fact
from fundnav.model.snapshot import Snapshot
from fundnav.model.staging import stage_companies
from fundnav.model.transactions import company_valuation_fact, fund_transaction_fact
from fundnav.plans.lineage import RawTables, store_models
from fundnav.sources.warehouse import Warehouse


def _store_table(
    table: str, df: DataFrame, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    with Warehouse(df.sparkSession, warehouse_dir).transaction() as warehouse:
        return store_models(
            warehouse, RawTables.in_folder(df.sparkSession, data_dir), **{table: df}
        )[0]


def stg_fund_data(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the fund transactions: cast types and standardize country names."""
    return _store_table(
        "stg_fund_data", Snapshot(spark, data_dir).staged_funds, data_dir, warehouse_dir
    )


def stg_company_data(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the company valuations: cast types, standardize country names and replace placeholders with null."""
    return _store_table(
        "stg_company_data",
        Snapshot(spark, data_dir).staged_companies,
        data_dir,
        warehouse_dir,
    )


def stg_company_data_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview company staging with cents preserved, USA matched case-insensitively and blank sectors set to null."""
    return stage_companies(Snapshot(spark, data_dir).company_data, corrected=True)


def dim_fund(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fund dimension."""
    funds = fund_dimension(Snapshot(spark, data_dir).staged_funds)
    return _store_table("dim_fund", funds, data_dir, warehouse_dir)


def dim_company(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the company dimension."""
    companies = company_dimension(Snapshot(spark, data_dir).staged_companies)
    return _store_table("dim_company", companies, data_dir, warehouse_dir)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the daily date dimension covering every transaction date."""
    snapshot = Snapshot(spark, data_dir)
    calendar = date_dimension(snapshot.fund_data, snapshot.company_data)
    return _store_table("dim_date", calendar, data_dir, warehouse_dir)


def fct_fund_transaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table of all fund transaction versions."""
    fact = fund_transaction_fact(Snapshot(spark, data_dir).staged_funds)
    return _store_table("fct_fund_transaction", fact, data_dir, warehouse_dir)


def fct_company_valuations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table of all gross company valuation versions."""
    fact = company_valuation_fact(Snapshot(spark, data_dir).staged_companies)
    return _store_table("fct_company_valuations", fact, data_dir, warehouse_dir)


def fct_fund_nav(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build each fund's NAV over time by rolling its valuations forward with its cashflows."""
    fact = build_fund_nav_fact(Snapshot(spark, data_dir).fund_nav)
    return _store_table("fct_fund_nav", fact, data_dir, warehouse_dir)


def fct_company_nav(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build company NAV with ownership derived from commitments (method 1)."""
    snapshot = Snapshot(spark, data_dir)
    fact = build_company_nav_fact(
        scale_by_commitments(
            snapshot.holding_scan, snapshot.transactions, snapshot.funds
        )
    )
    return _store_table("fct_company_nav", fact, data_dir, warehouse_dir)


def fct_company_nav_implied(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build company NAV with ownership implied by the fund's NAV (method 2)."""
    snapshot = Snapshot(spark, data_dir)
    fact = build_implied_nav_fact(
        allocate_fund_nav(snapshot.holding_scan, snapshot.fund_nav)
    )
    return _store_table("fct_company_nav_implied", fact, data_dir, warehouse_dir)
