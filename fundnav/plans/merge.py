"""Merge incremental deliveries into the transaction fact tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import (
    COMPANY_FIGURE_KEY,
    COMPANY_GRAIN,
    FUND_FIGURE_KEY,
    FUND_GRAIN,
)
from fundnav.model.staging import stage_companies, stage_funds
from fundnav.operators.skew import route_by_skew
from fundnav.operators.versions import (
    flag_top_ranked,
    flag_top_ranked_with_window,
    rank_by_highest,
    deduplicate_by_rank,
    rank_by_lowest,
)
from fundnav.plans.increments import (
    ARRIVAL_COLUMNS,
    QUARTER_PARTITION_EXPR,
    apply_increments,
    snapshot_to_delivery,
)
from fundnav.session import materialize
from fundnav.sources.tables import read_table
from fundnav.sources.warehouse import Warehouse

FUND_FACT = "incremental/fund_transactions"
COMPANY_FACT = "incremental/company_valuations"

_INDEX_COLUMN = "transaction_index"
_IS_LATEST_COLUMN = "is_latest_restatement"

# Rows of the same report share a table partition, and compress well when shuffled together.
_REPORT_KEY = ["transaction_date", "fund_name"]


def _get_report_key(figure_key: list[str]) -> list[str]:
    return [name for name in _REPORT_KEY if name in figure_key]


def initialize_fact(
    warehouse: Warehouse,
    name: str,
    snapshot: DataFrame,
    figure_key: list[str],
    tie_break: list[Column],
) -> None:
    """Create the fact table from the snapshot, deduplicated to its grain, unless the table already exists.

    The latest restatements are flagged first so that deduplication can reuse that shuffle. The shuffle is
    range-partitioned by date, so each task holds few quarters and writes them without another shuffle.
    """
    ranking = rank_by_highest(_INDEX_COLUMN) + tie_break

    def deduplicate(flagged: DataFrame) -> DataFrame:
        return deduplicate_by_rank(
            flagged,
            [*figure_key, _INDEX_COLUMN],
            [~F.col(_IS_LATEST_COLUMN), *tie_break],
        )

    with warehouse.transaction():
        if name not in warehouse:
            versions = route_by_skew(
                snapshot,
                _get_report_key(figure_key),
                ordinary=lambda df: deduplicate(
                    flag_top_ranked_with_window(
                        df, figure_key, ranking, _IS_LATEST_COLUMN
                    )
                ),
                hot=lambda df: deduplicate(
                    flag_top_ranked(df, figure_key, ranking, _IS_LATEST_COLUMN)
                ),
                in_ranges=True,
            )
            fact = snapshot_to_delivery(versions).withColumn("in_snapshot", F.lit(True))
            warehouse.replace(
                name, fact, split_by=QUARTER_PARTITION_EXPR, shuffle=False
            )


def merge_into_fact(
    warehouse: Warehouse, name: str, deliveries: DataFrame, figure_key: list[str]
) -> None:
    """Upsert the delivered versions and recompute the latest-restatement flags of the affected figures.

    The latest arrival is kept for each grain key. Stored rows retain their arrival columns, so a replayed or
    out-of-order increment never overwrites newer data.
    """
    grain = [*figure_key, _INDEX_COLUMN]
    value_columns = [
        column
        for column in deliveries.columns
        if column not in (*grain, *ARRIVAL_COLUMNS)
    ]
    stored = warehouse.read(name, matching=deliveries.select(figure_key).distinct())
    candidates = stored.unionByName(deliveries, allowMissingColumns=True)
    versions = candidates.groupBy(grain).agg(
        F.max(
            F.struct(
                *ARRIVAL_COLUMNS,
                F.isnotnull(_IS_LATEST_COLUMN).alias("was_stored"),
                *value_columns
            )
        ).alias("winner"),
        F.max(F.col("in_snapshot").eqNullSafe(True)).alias("in_snapshot"),
        F.max(_IS_LATEST_COLUMN).alias("was_latest"),
    )
    flagged = flag_top_ranked(
        materialize(versions),
        figure_key,
        rank_by_highest(_INDEX_COLUMN),
        _IS_LATEST_COLUMN,
        _get_report_key(figure_key),
    )
    merged = flagged.select("*", "winner.*")
    changed = merged.filter(
        ~F.col("was_stored") | (F.col(_IS_LATEST_COLUMN) != F.col("was_latest"))
    )
    warehouse.upsert(name, changed.select(stored.columns), grain)


def read_fact(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the fact table with a ``merge_action`` column marking each row as kept, updated or inserted."""
    action = (
        F.when(F.isnull("record_id"), "kept")
        .when(F.col("in_snapshot"), "updated")
        .otherwise("inserted")
    )
    return (
        warehouse.read(name)
        .withColumn("merge_action", action)
        .drop("extracted_at", "in_snapshot")
    )


def _stage_fund_versions(df: DataFrame, *extra_columns: str) -> DataFrame:
    return stage_funds(df, extra_columns).select(
        *FUND_GRAIN, "transaction_amount", *extra_columns
    )


def _stage_company_versions(df: DataFrame, *extra_columns: str) -> DataFrame:
    holding_value = F.col("transaction_amount").alias("gross_holding_value")
    return stage_companies(df, extra_columns).select(
        *COMPANY_GRAIN, "company_name", holding_value, *extra_columns
    )


def merge_fund_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Merge the fund deliveries into the transaction fact table and update its restatement flags."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = _stage_fund_versions(read_table(spark, data_dir, "fund_data"))
    initialize_fact(
        warehouse,
        FUND_FACT,
        snapshot,
        FUND_FIGURE_KEY,
        rank_by_highest("transaction_amount"),
    )

    def merge_increment(deliveries: DataFrame) -> None:
        merge_into_fact(
            warehouse,
            FUND_FACT,
            _stage_fund_versions(deliveries, *ARRIVAL_COLUMNS),
            FUND_FIGURE_KEY,
        )

    deltas = [read_table(spark, data_dir, "fund_deltas")]
    apply_increments(warehouse, FUND_FACT, deltas, merge_increment, increments)
    return read_fact(warehouse, FUND_FACT)


def merge_company_valuations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Merge the company deliveries into the valuation fact table and update its restatement flags."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = _stage_company_versions(read_table(spark, data_dir, "company_data"))
    tie_break = rank_by_highest("gross_holding_value") + rank_by_lowest("company_name")
    initialize_fact(warehouse, COMPANY_FACT, snapshot, COMPANY_FIGURE_KEY, tie_break)

    def merge_increment(deliveries: DataFrame) -> None:
        merge_into_fact(
            warehouse,
            COMPANY_FACT,
            _stage_company_versions(deliveries, *ARRIVAL_COLUMNS),
            COMPANY_FIGURE_KEY,
        )

    deltas = [read_table(spark, data_dir, "company_deltas")]
    apply_increments(warehouse, COMPANY_FACT, deltas, merge_increment, increments)
    return read_fact(warehouse, COMPANY_FACT)
