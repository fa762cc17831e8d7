"""Build the model from catalog tables and register its tables in the catalog."""

from pyspark.sql import DataFrame, SparkSession

from fundnav.plans.build import build_model
from fundnav.plans.views import create_catalog_view, register_in_catalog
from fundnav.sources.files import Folder
from fundnav.sources.tables import table_path
from fundnav.sources.warehouse import Warehouse

# Entities with conflicting attributes have multiple dimension rows and would be double-counted, so they are excluded.
# Strategy and sector are looked up per holding, and the date dimension is bounded, so the fact is shuffled at most once.
QUARTER_END_NAV_BY_SECTOR_SQL = """
WITH funds AS (
    SELECT fund_key, max(fund_strategy) AS fund_strategy
    FROM presentation.dim_fund GROUP BY fund_key HAVING count(*) = 1
), companies AS (
    SELECT company_key, max(sector) AS sector
    FROM presentation.dim_company GROUP BY company_key HAVING count(*) = 1 AND NOT bool_or(is_other_assets)
), holdings AS (
    SELECT held.fund_key, held.company_key, fund_strategy, sector
    FROM (SELECT DISTINCT fund_key, company_key FROM presentation.fct_company_nav_implied) AS held
    JOIN funds ON funds.fund_key <=> held.fund_key
    JOIN companies ON companies.company_key <=> held.company_key
)
SELECT /*+ BROADCAST(dim_date) */ calendar_quarter_label, fund_strategy, sector,
       count(*) AS holding_count, sum(investor_company_nav) AS investor_nav
FROM presentation.fct_company_nav_implied AS nav
JOIN presentation.dim_date ON date_key = report_date_key AND is_quarter_end
JOIN holdings ON holdings.fund_key <=> nav.fund_key AND holdings.company_key <=> nav.company_key
GROUP BY calendar_quarter_label, fund_strategy, sector
"""


def build_from_catalog(
    warehouse: Warehouse, fund_table: str, company_table: str
) -> None:
    """Rebuild all ten tables from two catalog tables, and point their catalog views at the new data."""
    with warehouse.transaction():
        build_model(
            warehouse,
            warehouse.spark.table(fund_table),
            warehouse.spark.table(company_table),
        )
    register_in_catalog(warehouse)


def register_raw_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register a table from the data directory in the catalog's ``raw`` schema, and return its qualified name."""
    create_catalog_view(
        spark, "raw", table, Folder(spark, table_path(data_dir, table)).uri
    )
    return f"raw.{table}"


def catalog_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    fund_table: str | None = None,
    company_table: str | None = None,
    statement: str = QUARTER_END_NAV_BY_SECTOR_SQL,
) -> DataFrame:
    """Build the model from catalog tables, and answer SQL over names such as ``presentation.dim_fund``.

    For a source that is not named, the data folder's table is offered as ``raw.fund_data`` or ``raw.company_data``.
    """
    build_from_catalog(
        Warehouse(spark, warehouse_dir),
        fund_table or register_raw_table(spark, data_dir, "fund_data"),
        company_table or register_raw_table(spark, data_dir, "company_data"),
    )
    return spark.sql(statement)
