"""Streaming jobs that incrementally update NAV, holdings and reconciliation breaks."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import HOLDING_KEY, TOLERANCE, VALUATION
from fundnav.functions.dates import utc_date
from fundnav.functions.nulls import all_not_null
from fundnav.model.staging import stage_companies
from fundnav.model.transactions import is_type
from fundnav.operators.versions import rank_by_highest
from fundnav.plans.increments import (
    ARRIVAL_COLUMNS,
    snapshot_to_delivery,
    rank_by_latest_arrival,
    upsert_by_rank,
)
from fundnav.plans.live_nav import (
    FUND_NAV,
    OPEN_BREAKS,
    read_snapshot_deliveries,
    update_fund_nav,
    update_open_breaks,
)
from fundnav.quality.rows import has_valid_date
from fundnav.sources.tables import read_table, stream_deliveries, stream_table
from fundnav.sources.warehouse import Warehouse
from fundnav.streaming.runner import FILES_PER_BATCH, run_stream

CURRENT_HOLDINGS = "live/current_holdings"


def update_current_holdings(
    warehouse: Warehouse, company_deliveries: DataFrame
) -> None:
    """Upsert the latest valuation of each holding. A late restatement of an older date does not overwrite it.

    Rows whose date was invalid at extraction time are ignored; otherwise one mistyped year would outrank
    every subsequent valid valuation.
    """
    valuations = (
        stage_companies(company_deliveries, ARRIVAL_COLUMNS)
        .filter(is_type(VALUATION) & has_valid_date(utc_date("extracted_at")))
        .filter(all_not_null(*HOLDING_KEY))
        .select(
            *HOLDING_KEY,
            "company_name",
            F.col("transaction_date").alias("valuation_date"),
            "transaction_index",
            F.col("transaction_amount").alias("gross_holding_value"),
            *ARRIVAL_COLUMNS,
        )
    )
    ranking = (
        rank_by_highest(F.unix_date("valuation_date"), "transaction_index")
        + rank_by_latest_arrival()
    )
    upsert_by_rank(warehouse, CURRENT_HOLDINGS, valuations, HOLDING_KEY, ranking)


def stream_current_holdings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the latest valuation of every holding from the stream of company deliveries."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = stream_table(spark, data_dir, "company_deltas", files_per_batch)
    holdings = run_stream(
        deliveries,
        warehouse,
        CURRENT_HOLDINGS,
        lambda batch: update_current_holdings(warehouse, batch),
        poll_seconds,
    )
    return holdings.drop("extracted_at")


def stream_fund_nav(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update fund NAV from streamed transactions and restatements, with no limit on backdating."""
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        if FUND_NAV not in warehouse:
            update_fund_nav(
                warehouse,
                snapshot_to_delivery(read_table(spark, data_dir, "fund_data")),
            )
    deliveries = stream_table(spark, data_dir, "fund_deltas", files_per_batch)
    return run_stream(
        deliveries,
        warehouse,
        FUND_NAV,
        lambda batch: update_fund_nav(warehouse, batch),
        poll_seconds,
    )


def stream_break_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Maintain the open reconciliation breaks from the combined fund and company streams.

    Fund and company records for a date may arrive in either order, with any delay. Resolved breaks are removed.
    """
    with Warehouse(spark, warehouse_dir).transaction() as warehouse:
        if OPEN_BREAKS not in warehouse:
            update_open_breaks(
                warehouse, *read_snapshot_deliveries(spark, data_dir), tolerance
            )

    def apply_batch(batch: DataFrame) -> None:
        is_fund_row = F.col("source_table") == "fund_deltas"
        update_open_breaks(
            warehouse, batch.filter(is_fund_row), batch.filter(~is_fund_row), tolerance
        )

    deliveries = stream_deliveries(spark, data_dir, files_per_batch)
    return run_stream(deliveries, warehouse, OPEN_BREAKS, apply_batch, poll_seconds)
