"""Reports on the investor's commitments and the ownership derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import COMMITMENT
from fundnav.functions.money import TOTAL_TYPE, ratio
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import (
    filter_complete_figures,
    compute_total_commitments,
)
from fundnav.operators.timeline import ordered_window, cumulative_window


def get_unambiguous_fund_sizes(staged_funds: DataFrame) -> DataFrame:
    """Return each fund's size, or null unless its rows have exactly one distinct non-null size."""
    fund_size = F.when(F.min("fund_size") == F.max("fund_size"), F.min("fund_size"))
    return staged_funds.groupBy("fund_name").agg(fund_size.alias("fund_size"))


def resolve_commitments(staged_funds: DataFrame, transactions: DataFrame) -> DataFrame:
    """Total each fund's commitments over all versions and over current versions. Ownership uses the current total."""
    all_versions = compute_total_commitments(staged_funds).withColumnRenamed(
        "commitment_amount", "all_versions_amount"
    )
    return (
        all_versions.join(compute_total_commitments(transactions), "fund_name")
        .join(get_unambiguous_fund_sizes(staged_funds), "fund_name")
        .withColumn(
            "overstatement",
            (F.col("all_versions_amount") - F.col("commitment_amount")).cast(
                TOTAL_TYPE
            ),
        )
        .withColumn("ownership_pct", ratio("commitment_amount", "fund_size"))
        .drop("fund_size")
    )


def build_ownership_periods(
    staged_funds: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build one ownership period per current commitment, valid until the fund's next commitment."""
    running_total = F.sum("transaction_amount").over(
        cumulative_window(["fund_name"], "transaction_date")
    )
    periods = filter_complete_figures(transactions, COMMITMENT).select(
        "fund_name",
        F.col("transaction_date").alias("valid_from"),
        F.lead("transaction_date")
        .over(ordered_window(["fund_name"], "transaction_date"))
        .alias("valid_to"),
        F.col("transaction_amount").alias("commitment_amount"),
        running_total.cast(TOTAL_TYPE).alias("cumulative_commitment_amount"),
    )
    return (
        periods.join(get_unambiguous_fund_sizes(staged_funds), "fund_name")
        .withColumn("ownership_pct", ratio("cumulative_commitment_amount", "fund_size"))
        .drop("fund_size")
    )


def fund_commitments_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's commitment with restatements resolved, and the amount the fund dimension double-counts."""
    snapshot = Snapshot(spark, data_dir)
    return resolve_commitments(snapshot.staged_funds, snapshot.transactions)


def ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the investor's ownership history for each fund from its commitments."""
    snapshot = Snapshot(spark, data_dir)
    return build_ownership_periods(snapshot.staged_funds, snapshot.transactions)
