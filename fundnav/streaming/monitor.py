"""Incremental load metrics per source system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import COMPANY_TRANSACTION_TYPES, FUND_TRANSACTION_TYPES
from fundnav.functions.dates import utc_date
from fundnav.functions.money import zero_if_null
from fundnav.model.transactions import is_type
from fundnav.operators.joins import union_all
from fundnav.sources.tables import stream_deliveries
from fundnav.sources.warehouse import Warehouse
from fundnav.streaming.raw import append_new_records
from fundnav.streaming.runner import FILES_PER_BATCH, run_stream

LOAD_COUNTS = "audit/load_counts"

_SEEN_RECORDS = "audit/seen_records"
_GROUP_COLUMNS = ["source_table", "source_system", "month_start"]
_FLAG_COLUMNS = ["late_records", "restated_records", "unexpected_type_records"]


def update_load_counts(
    warehouse: Warehouse, deliveries: DataFrame, late_after_days: int
) -> None:
    """Add a batch of unioned fund and company deliveries to the counts per table, source system and month.

    Distinct counts are not additive across batches, so previously seen records are stored and only new
    records increment them.
    """
    extract_date = utc_date("extracted_at")
    is_fund_row = F.col("source_table") == "fund_deltas"
    is_expected_type = F.when(is_fund_row, is_type(*FUND_TRANSACTION_TYPES)).otherwise(
        is_type(*COMPANY_TRANSACTION_TYPES)
    )
    records = deliveries.select(
        "source_table",
        "source_system",
        F.trunc(extract_date, "month").alias("month_start"),
        "record_id",
        (F.datediff(extract_date, "transaction_date") > late_after_days).alias(
            "late_records"
        ),
        (F.col("transaction_index") > 1).alias("restated_records"),
        (~is_expected_type).alias("unexpected_type_records"),
    )
    new_records = append_new_records(
        warehouse, _SEEN_RECORDS, records, ["source_table", "record_id"], "month_start"
    )
    partial_counts = [
        records.select(*_GROUP_COLUMNS, F.lit(1).alias("deliveries")),
        new_records.select(
            *_GROUP_COLUMNS,
            F.lit(1).alias("records"),
            *[F.col(flag).cast("int") for flag in _FLAG_COLUMNS]
        ),
    ]
    if LOAD_COUNTS in warehouse:
        partial_counts.append(
            warehouse.read(
                LOAD_COUNTS, matching=records.select(_GROUP_COLUMNS).distinct()
            )
        )
    sums = [
        zero_if_null(F.sum(name)).alias(name)
        for name in ("deliveries", "records", *_FLAG_COLUMNS)
    ]
    replays = (F.col("deliveries") - F.col("records")).alias("replays")
    counts = (
        union_all(partial_counts)
        .groupBy(_GROUP_COLUMNS)
        .agg(*sums)
        .select(*_GROUP_COLUMNS, "deliveries", "records", replays, *_FLAG_COLUMNS)
    )
    warehouse.upsert(LOAD_COUNTS, counts, _GROUP_COLUMNS)


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    late_after_days: int = 92,
) -> DataFrame:
    """Track delivery volume, replays, late records and unexpected types per source system and month."""
    warehouse = Warehouse(spark, warehouse_dir)
    return run_stream(
        stream_deliveries(spark, data_dir, files_per_batch),
        warehouse,
        LOAD_COUNTS,
        lambda batch: update_load_counts(warehouse, batch, late_after_days),
        poll_seconds,
    )
