"""Build functions and upstream dependencies for the ten tables of the dimensional model."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from fundnav.model.company_nav import (
    allocate_fund_nav,
    build_company_nav_fact,
    build_implied_nav_fact,
    scale_by_commitments,
    with_skew_profile,
)
from fundnav.model.dimensions import company_dimension, date_dimension, fund_dimension
from fundnav.model.fund_nav import build_fund_nav_fact, roll_forward
from fundnav.model.staging import stage_companies, stage_funds
from fundnav.model.transactions import (
    HoldingScan,
    company_valuation_fact,
    fund_transaction_fact,
    get_holding_versions,
)


class ModelDefinition(NamedTuple):
    parents: list[str]
    make: Callable[..., DataFrame]


def filter_current_versions(fact: DataFrame) -> DataFrame:
    """Filter on the stored restatement flag, so that the NAV facts do not have to rank the versions again."""
    return fact.filter("is_latest_restatement")


def get_current_holdings(valuations: DataFrame) -> DataFrame:
    return get_holding_versions(
        filter_current_versions(valuations),
        "company_name",
        amount="gross_holding_value",
    )


def as_model_input(table: str, df: DataFrame) -> DataFrame | HoldingScan:
    """Convert a table to the form the build functions expect.

    Company valuations become a skew-profiled ``HoldingScan``, which both company NAV facts take as input.
    """
    return (
        with_skew_profile(HoldingScan(get_current_holdings(df)))
        if table == "fct_company_valuations"
        else df
    )


def _build_fund_nav(transactions: DataFrame) -> DataFrame:
    return build_fund_nav_fact(roll_forward(filter_current_versions(transactions)))


def _build_company_nav(
    holdings: HoldingScan, transactions: DataFrame, funds: DataFrame
) -> DataFrame:
    return build_company_nav_fact(
        scale_by_commitments(holdings, filter_current_versions(transactions), funds)
    )


def _build_implied_nav(holdings: HoldingScan, fund_nav: DataFrame) -> DataFrame:
    return build_implied_nav_fact(allocate_fund_nav(holdings, fund_nav))


# Listed in topological order. The staging tables depend on the two raw tables.
MODEL_DEFINITIONS = {
    "stg_fund_data": ModelDefinition(["fund_data"], stage_funds),
    "stg_company_data": ModelDefinition(["company_data"], stage_companies),
    "dim_fund": ModelDefinition(["stg_fund_data"], fund_dimension),
    "dim_company": ModelDefinition(["stg_company_data"], company_dimension),
    "dim_date": ModelDefinition(["stg_fund_data", "stg_company_data"], date_dimension),
    "fct_fund_transaction": ModelDefinition(["stg_fund_data"], fund_transaction_fact),
    "fct_company_valuations": ModelDefinition(
        ["stg_company_data"], company_valuation_fact
    ),
    "fct_fund_nav": ModelDefinition(["fct_fund_transaction"], _build_fund_nav),
    "fct_company_nav": ModelDefinition(
        ["fct_company_valuations", "fct_fund_transaction", "dim_fund"],
        _build_company_nav,
    ),
    "fct_company_nav_implied": ModelDefinition(
        ["fct_company_valuations", "fct_fund_nav"], _build_implied_nav
    ),
}


def get_table_and_downstream(table: str) -> list[str]:
    """Return the table and all of its direct and transitive dependents, in topological order."""
    if table not in MODEL_DEFINITIONS:
        raise ValueError(
            f"{table!r} is none of the model's tables: {', '.join(MODEL_DEFINITIONS)}."
        )
    affected = [table]
    for name, definition in MODEL_DEFINITIONS.items():
        if any(parent in affected for parent in definition.parents):
            affected.append(name)
    return affected


def get_raw_sources(table: str) -> set[str]:
    """Return the raw tables that a table depends on, directly or transitively."""
    return (
        {
            source
            for parent in MODEL_DEFINITIONS[table].parents
            for source in get_raw_sources(parent)
        }
        if table in MODEL_DEFINITIONS
        else {table}
    )


def build_lazy_model(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the ten model tables as lazy DataFrames over the two raw tables."""
    tables = dict(raw_tables)
    for name, (parents, build_fn) in MODEL_DEFINITIONS.items():
        tables[name] = build_fn(
            *[as_model_input(parent, tables[parent]) for parent in parents]
        )
    return tables
