"""Change detection between consecutive full extracts.

Rows are reduced to one per figure and extract before any window function is applied, so the size of a window
partition is bounded by the number of extracts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import COMPANY_GRAIN, FUND_FIGURE_KEY
from fundnav.model.staging import stage_funds
from fundnav.model.transactions import current_transactions
from fundnav.operators.joins import join_lookup
from fundnav.operators.timeline import ordered_window, cumulative_window
from fundnav.session import materialize
from fundnav.sources.extracts import EXTRACT_TABLES, read_extracts
from fundnav.sources.tables import union_tables
from fundnav.sources.warehouse import overwrite_table


def with_next_extract(
    figures: DataFrame, keys: list[str], value_cols: list[str]
) -> DataFrame:
    """Add ``next_extract``, the timestamp of the table's next extract, and ``then``, the key's values in that extract.

    ``then`` is null if the key is missing from the next extract, or if there is no next extract.
    """
    table_key = ["source_table"]
    extracts = figures.select(*table_key, "extracted_at").distinct()
    next_extracts = extracts.withColumn(
        "next_extract",
        F.lead("extracted_at").over(ordered_window(table_key, "extracted_at")),
    )
    next_row = F.lead(F.struct("extracted_at", *value_cols)).over(
        ordered_window([*table_key, *keys], "extracted_at")
    )
    joined = join_lookup(
        figures, materialize(next_extracts), [*table_key, "extracted_at"]
    )
    return joined.withColumn(
        "then", F.when(next_row["extracted_at"] == F.col("next_extract"), next_row)
    )


def _changes_in_next_extract(column: str) -> Column:
    return ~F.col(column).eqNullSafe(F.col(f"then.{column}"))


def build_validity_intervals(figures: DataFrame) -> DataFrame:
    """Return one row per fund figure and run of consecutive extracts with the same index and amount.

    ``known_to`` is exclusive. ``end_reason`` records whether the figure was deleted, restated, or
    overwritten under the same index.
    """
    figure_key = ["source_table", *FUND_FIGURE_KEY]
    end_reason = (
        F.when(F.isnull("next_extract"), None)
        .when(F.isnull("then"), "deleted")
        .when(_changes_in_next_extract("transaction_index"), "restated")
        .when(_changes_in_next_extract("transaction_amount"), "overwritten")
    )
    is_run_start = F.lag("ends_run", default=True).over(
        ordered_window(figure_key, "extracted_at")
    )
    return (
        with_next_extract(
            figures, FUND_FIGURE_KEY, ["transaction_index", "transaction_amount"]
        )
        .withColumn("end_reason", end_reason)
        .withColumn("ends_run", F.isnull("next_extract") | F.isnotnull("end_reason"))
        .withColumn("run_start", F.when(is_run_start, F.col("extracted_at")))
        .withColumn(
            "known_from",
            F.max("run_start").over(cumulative_window(figure_key, "extracted_at")),
        )
        .filter("ends_run")
        .select(
            *FUND_FIGURE_KEY,
            "known_from",
            F.col("next_extract").alias("known_to"),
            "transaction_index",
            "transaction_amount",
            "end_reason",
        )
    )


def find_silent_changes(extracts: DataFrame) -> DataFrame:
    """Find versions that are missing or have a different amount in the next extract. New versions are not flagged."""
    amounts = extracts.groupBy("source_table", "extracted_at", *COMPANY_GRAIN).agg(
        F.max("transaction_amount").alias("amount")
    )
    return (
        with_next_extract(amounts, COMPANY_GRAIN, ["amount"])
        .filter(
            F.isnotnull("next_extract")
            & (F.isnull("then") | _changes_in_next_extract("amount"))
        )
        .select(
            "source_table",
            F.col("next_extract").alias("extracted_at"),
            *COMPANY_GRAIN,
            F.when(F.isnull("then"), "deleted")
            .otherwise("changed")
            .alias("change_type"),
            F.col("amount").alias("old_amount"),
            F.col("then.amount").alias("new_amount"),
        )
    )


def bitemporal_fund_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a bitemporal table of fund transactions, with the interval during which each figure was current."""
    extract_key = ["source_table", "extracted_at"]
    staged = stage_funds(
        union_tables(
            {"fund_extracts": read_extracts(spark, data_dir, "fund_extracts")}
        ),
        extract_key,
    )
    intervals = build_validity_intervals(current_transactions(staged, *extract_key))
    return overwrite_table(intervals, "history/fund_transactions", warehouse_dir)


def silent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the figures that were changed or deleted between full extracts without a new restatement index."""
    return find_silent_changes(
        union_tables(
            {table: read_extracts(spark, data_dir, table) for table in EXTRACT_TABLES}
        )
    )
