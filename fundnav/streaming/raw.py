"""Streaming ingestion into the append-only raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.functions.dates import utc_date
from fundnav.plans.landing import land_files
from fundnav.sources.deliveries import read_landing_folder
from fundnav.sources.tables import stream_table
from fundnav.sources.warehouse import Warehouse
from fundnav.streaming.runner import FILES_PER_BATCH, run_stream

COMPANY_DELIVERIES = "raw/company_deliveries"


def append_new_records(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    key_columns: list[str],
    partition_column: str,
) -> DataFrame:
    """Deduplicate ``df``, append the records not already in the table, and return the appended rows.

    Rows with the same key must be exact duplicates. A replay then falls in the same partition as its
    original, however late it arrives, so only the partitions present in the batch are scanned.
    """
    new_records = df.distinct()
    if table_name in warehouse:
        # Safe to collect: there is only one date per calendar period, so the list stays small.
        partition_values = df.agg(F.collect_set(partition_column)).first()[0]
        new_records = new_records.join(
            warehouse.read(table_name).filter(
                F.col(partition_column).isin(partition_values)
            ),
            key_columns,
            "anti",
        )
    return warehouse.append(
        table_name, new_records.select(df.columns), partition_by=partition_column
    )


def append_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append new company deliveries unchanged to the raw history table, partitioned by extract date."""
    arrival_columns = ["record_id", "batch_id", "extracted_at"]
    other_columns = [
        column for column in deliveries.columns if column not in arrival_columns
    ]
    with_extract_date = deliveries.select(
        *arrival_columns, utc_date("extracted_at").alias("extract_date"), *other_columns
    )
    append_new_records(
        warehouse, COMPANY_DELIVERIES, with_extract_date, ["record_id"], "extract_date"
    )


def stream_append_raw(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append at-least-once company deliveries to the raw history exactly once."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = stream_table(spark, data_dir, "company_deltas", files_per_batch)
    return run_stream(
        deliveries,
        warehouse,
        COMPANY_DELIVERIES,
        lambda batch: append_deliveries(warehouse, batch),
        poll_seconds,
    )


def land_company_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest company files from ``landing_files`` or a landing folder, exactly once across restarts.

    Each batch includes all available files, so a redelivered file is never processed before its original.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if landing_dir:
        files = read_landing_folder(spark, landing_dir, stream=True)
    else:
        files = stream_table(spark, data_dir, "landing_files", files_per_batch=None)
    company_data = run_stream(
        files,
        warehouse,
        "raw/company_data",
        lambda batch: land_files(warehouse, batch, "company_data"),
        poll_seconds,
    )
    return company_data.drop("extract_date")
