"""Entity resolution for companies with multiple ids and funds that were renamed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.defaults import SNAPSHOT_DATE
from fundnav.domain import EARLIEST_DATE, HOLDING_KEY, VALUATION
from fundnav.functions.dates import quarter_index
from fundnav.functions.nulls import all_not_null
from fundnav.functions.text import normalise_name, nullify
from fundnav.model.dimensions import filter_real_companies
from fundnav.model.transactions import is_type
from fundnav.operators.graph import assign_components, trace_to_roots
from fundnav.operators.joins import join_lookup
from fundnav.operators.sets import find_best_matches
from fundnav.session import materialize
from fundnav.sources.tables import read_table


def resolve_company_ids(company_data: DataFrame) -> DataFrame:
    """Map each real company id to the smallest id transitively linked to it by shared normalised names."""
    raw_names = filter_real_companies(
        company_data.select("company_id", "company_name").distinct(), company_data
    )
    names = materialize(
        raw_names.select(
            "company_id", nullify(normalise_name("company_name"), [""]).alias("name")
        )
    )
    companies = materialize(
        assign_components(names, "company_id", "name").drop("name").distinct()
    )
    groups = companies.groupBy("component").agg(
        F.min("company_id").alias("canonical_company_id"),
        F.count("*").alias("group_size"),
    )
    return join_lookup(companies, groups, ["component"]).drop("component")


def find_predecessors(company_data: DataFrame, through: date) -> DataFrame:
    """Match each fund to one that closed the quarter before it opened and held mostly the same companies.

    A fund's name is its only identifier, so a rename appears in the data as one fund closing and another opening.
    """
    quarter = quarter_index("transaction_date")
    holding_periods = (
        company_data.filter(is_type(VALUATION) & all_not_null(*HOLDING_KEY))
        .filter(F.col("transaction_date").between(EARLIEST_DATE, through))
        .groupBy(HOLDING_KEY)
        .agg(F.min(quarter).alias("first"), F.max(quarter).alias("last"))
    )
    holdings = filter_real_companies(holding_periods, company_data)
    fund_periods = holdings.groupBy("fund_name").agg(
        F.min("first").alias("opened"), F.max("last").alias("closed")
    )
    at_opening = F.col("first") == F.col("opened")
    at_closing = F.col("last") == F.col("closed")
    boundary_holdings = materialize(
        join_lookup(holdings, fund_periods, ["fund_name"]).filter(
            at_opening | at_closing
        )
    )

    def owner_item_columns(quarter: Column) -> list[Column]:
        return [
            F.col("fund_name").alias("owner"),
            F.struct(quarter.alias("quarter"), "company_id").alias("item"),
        ]

    opening_sets = boundary_holdings.filter(at_opening).select(
        owner_item_columns(F.col("opened"))
    )
    closing_sets = boundary_holdings.filter(at_closing).select(
        owner_item_columns(F.col("closed") + 1)
    )
    return find_best_matches(opening_sets, closing_sets).toDF(
        "fund_name", "predecessor_name", "shared_companies"
    )


def trace_renames(predecessors: DataFrame) -> DataFrame:
    """Add each fund's ``original_name`` (the root of its rename chain) and the number of ``renames`` since."""
    predecessors = materialize(predecessors)
    roots = trace_to_roots(predecessors.select("fund_name", "predecessor_name"))
    return predecessors.join(
        roots.toDF("fund_name", "original_name", "renames"), "fund_name"
    )


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate companies by mapping ids that transitively share a name to one canonical id."""
    return resolve_company_ids(read_table(spark, data_dir, "company_data"))


def fund_rebrand_chains(
    spark: SparkSession, data_dir: str, through: date = SNAPSHOT_DATE
) -> DataFrame:
    """Detect renamed funds and trace each later name back to the original."""
    return trace_renames(
        find_predecessors(read_table(spark, data_dir, "company_data"), through)
    )
