"""Ad-hoc SQL over the staging layer or a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from fundnav.model.snapshot import Snapshot
from fundnav.plans.layers import MODEL_TABLES, stored_name
from fundnav.sources.warehouse import Warehouse

# Quick check of which country spellings remain after staging.
ROWS_BY_COUNTRY_SQL = """
SELECT view_name, country, count(*) AS row_count, count(DISTINCT fund_name) AS fund_count,
       max(transaction_date) AS latest_transaction_date
FROM (
    SELECT 'stg_fund_data' AS view_name, country, fund_name, transaction_date FROM stg_fund_data
    UNION ALL
    SELECT 'stg_company_data', country, fund_name, transaction_date FROM stg_company_data
)
GROUP BY view_name, country
"""


def create_staging_views(spark: SparkSession, data_dir: str) -> None:
    """Register both staging models as temporary views over the raw tables. The views are not materialized."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.staged_funds.createOrReplaceTempView("stg_fund_data")
    snapshot.staged_companies.createOrReplaceTempView("stg_company_data")


def create_model_views(warehouse: Warehouse) -> None:
    """Register the current version of each model table in the warehouse as a temporary view of the same name."""
    for table in MODEL_TABLES:
        if stored_name(table) in warehouse:
            warehouse.read(stored_name(table)).createOrReplaceTempView(table)


def adhoc_sql_over_views(
    spark: SparkSession,
    data_dir: str,
    statement: str = ROWS_BY_COUNTRY_SQL,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run a SQL statement against the staging views, plus the model tables in ``warehouse_dir`` if it is given."""
    create_staging_views(spark, data_dir)
    if warehouse_dir:
        create_model_views(Warehouse(spark, warehouse_dir))
    return spark.sql(statement)
