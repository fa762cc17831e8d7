"""Warehouse layers and storage names of the dimensional model's tables."""

from pyspark.sql import DataFrame

from fundnav.session import coalesce_small_table
from fundnav.sources.warehouse import Warehouse

STAGING_TABLES = ["stg_fund_data", "stg_company_data"]
MARTS = [
    "dim_fund",
    "dim_company",
    "dim_date",
    "fct_fund_transaction",
    "fct_company_valuations",
    "fct_fund_nav",
    "fct_company_nav",
    "fct_company_nav_implied",
]
MODEL_TABLES = [*STAGING_TABLES, *MARTS]


def layer_of(table: str) -> str:
    return "preparation" if table in STAGING_TABLES else "presentation"


def stored_name(table: str) -> str:
    return f"{layer_of(table)}/{table}"


def read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all ten model tables, coalescing the small ones, for jobs that scan them all at once."""
    return {
        table: coalesce_small_table(warehouse.read(stored_name(table)))
        for table in MODEL_TABLES
    }
