"""Co-investment analysis: find funds that hold the same companies, which reduces effective diversification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import HOLDING_KEY, VALUATION
from fundnav.functions.money import ratio
from fundnav.functions.nulls import all_not_null
from fundnav.model.dimensions import filter_real_companies
from fundnav.model.transactions import is_type
from fundnav.operators.graph import assign_components
from fundnav.operators.joins import join_lookup
from fundnav.operators.sets import count_shared_items
from fundnav.session import materialize
from fundnav.sources.tables import read_table


def get_portfolios(company_data: DataFrame) -> DataFrame:
    """Return the distinct fund-company pairs with a valuation, excluding the plug, which would link all funds."""
    holdings = (
        company_data.filter(is_type(VALUATION) & all_not_null(*HOLDING_KEY))
        .select(HOLDING_KEY)
        .distinct()
    )
    return materialize(filter_real_companies(holdings, company_data))


def compute_overlap(portfolios: DataFrame) -> DataFrame:
    """Return each pair of funds with a company in common, and the Jaccard similarity of their portfolios."""
    pairs = count_shared_items(
        portfolios.select(HOLDING_KEY).toDF("owner", "item")
    ).toDF("fund_a", "fund_b", "shared_companies", "companies_a", "companies_b")
    union_size = F.col("companies_a") + F.col("companies_b") - F.col("shared_companies")
    return pairs.withColumn("overlap", ratio("shared_companies", union_size))


def cluster_funds(portfolios: DataFrame) -> DataFrame:
    """Assign each fund to its connected component in the fund-company graph, labelled by the minimum fund name."""
    components = materialize(assign_components(portfolios, "fund_name", "company_id"))
    funds = components.select("fund_name", "component").distinct()
    company_counts = components.groupBy("component").agg(
        F.count_distinct("company_id").alias("cluster_companies")
    )
    clusters = funds.groupBy("component").agg(
        F.min("fund_name").alias("cluster_name"), F.count("*").alias("cluster_funds")
    )
    return join_lookup(
        funds, clusters.join(company_counts, "component"), ["component"]
    ).drop("component")


def fund_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of funds that hold the same companies, and how much their portfolios overlap."""
    return compute_overlap(get_portfolios(read_table(spark, data_dir, "company_data")))


def coinvestment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the funds that are linked, directly or through other funds, by holding the same companies."""
    return cluster_funds(get_portfolios(read_table(spark, data_dir, "company_data")))
