"""Restatement checks: duplicate versions, gaps in version history and the size of corrections.

The functions take the union of the fund and company tables. Skewed keys (figures with very many duplicates or
versions) use aggregations instead of window functions, so a hot key never has to fit in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundnav.domain import COMPANY_FIGURE_KEY
from fundnav.functions.money import ratio
from fundnav.functions.nulls import all_not_null
from fundnav.operators.joins import join_lookup
from fundnav.operators.skew import aggregate_by_key, route_by_skew
from fundnav.sources.tables import read_and_union_tables

_FIGURE_KEY = ["source_table", *COMPANY_FIGURE_KEY]
_INDEX_COLUMN = "transaction_index"
_AMOUNT_COLUMN = "transaction_amount"


def _aggregate_by_version(df: DataFrame) -> DataFrame:
    return df.groupBy(*_FIGURE_KEY, _INDEX_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.min(_AMOUNT_COLUMN).alias("min_amount"),
        F.max(_AMOUNT_COLUMN).alias("max_amount"),
        F.count(_AMOUNT_COLUMN).alias("known_amounts"),
    )


def find_ties(df: DataFrame) -> DataFrame:
    """Return versions with multiple rows, flagging whether the amounts conflict and whether the version is current."""
    is_tie = F.col("row_count") > 1

    def find_with_window(subset_df: DataFrame) -> DataFrame:
        return (
            _aggregate_by_version(subset_df)
            .withColumn(
                "current_index",
                F.max(_INDEX_COLUMN).over(Window.partitionBy(_FIGURE_KEY)),
            )
            .filter(is_tie)
        )

    def find_with_join(subset_df: DataFrame) -> DataFrame:
        current_indexes = subset_df.groupBy(_FIGURE_KEY).agg(
            F.max(_INDEX_COLUMN).alias("current_index")
        )
        return join_lookup(
            current_indexes,
            _aggregate_by_version(subset_df).filter(is_tie),
            _FIGURE_KEY,
        )

    amounts_differ = ~F.col("min_amount").eqNullSafe(F.col("max_amount"))
    is_partially_null = F.col("known_amounts").between(1, F.col("row_count") - 1)
    return (
        route_by_skew(df, _FIGURE_KEY, ordinary=find_with_window, hot=find_with_join)
        .withColumn("is_conflicting", amounts_differ | is_partially_null)
        .withColumn(
            "affects_current", F.col(_INDEX_COLUMN).eqNullSafe(F.col("current_index"))
        )
        .drop("known_amounts", "current_index")
    )


def summarise_versions(df: DataFrame) -> DataFrame:
    """Return version statistics per figure, ignoring null indexes. Rows that share an index use the highest amount."""
    index = F.col(_INDEX_COLUMN)
    is_integer = index == F.floor(index)
    expected_versions = F.greatest(F.floor(F.max(index)).cast("long"), F.lit(0))

    def summarise(indexed_df: DataFrame) -> DataFrame:
        versions = indexed_df.groupBy(*_FIGURE_KEY, _INDEX_COLUMN).agg(
            F.max(_AMOUNT_COLUMN).alias(_AMOUNT_COLUMN)
        )
        return versions.groupBy(_FIGURE_KEY).agg(
            F.count("*").alias("version_count"),
            F.max(index).alias("highest_index"),
            F.count_if(~is_integer).alias("fractional_versions"),
            (expected_versions - F.count_if(is_integer & (index >= 1))).alias(
                "missing_versions"
            ),
            F.min_by(_AMOUNT_COLUMN, index).alias("first_amount"),
            F.max_by(_AMOUNT_COLUMN, index).alias("current_amount"),
        )

    return aggregate_by_key(
        df.filter(all_not_null(_INDEX_COLUMN)), _FIGURE_KEY, summarise
    )


def find_index_anomalies(df: DataFrame) -> DataFrame:
    """Return figures with fractional indexes or gaps in the integer sequence below their highest index."""
    figures = summarise_versions(df).select(
        *_FIGURE_KEY, "highest_index", "fractional_versions", "missing_versions"
    )
    return figures.filter(
        (F.col("fractional_versions") > 0) | (F.col("missing_versions") > 0)
    )


def measure_restatements(df: DataFrame) -> DataFrame:
    """Return the first and current amounts of each figure with multiple versions, and the change between them."""
    return (
        summarise_versions(df)
        .select(*_FIGURE_KEY, "version_count", "first_amount", "current_amount")
        .filter(F.col("version_count") > 1)
        .withColumn("change_amount", F.col("current_amount") - F.col("first_amount"))
        .withColumn("change_ratio", ratio("change_amount", F.abs("first_amount")))
    )


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List restatement ties: rows with the same figure key and index, and whether their amounts conflict."""
    return find_ties(
        read_and_union_tables(spark, data_dir, "fund_data", "company_data")
    )


def restatement_index_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List figures whose indexes are fractional or skip versions, which suggests missing history."""
    return find_index_anomalies(
        read_and_union_tables(spark, data_dir, "fund_data", "company_data")
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each restated figure has changed from its first reported amount."""
    return measure_restatements(
        read_and_union_tables(spark, data_dir, "fund_data", "company_data")
    )
