"""Land delivered Parquet files in the append-only raw tables, and publish extracts once they are complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundnav.functions.dates import utc_date
from fundnav.functions.money import zero_if_null
from fundnav.operators.joins import union_all
from fundnav.plans.publication import PARALLEL_BUILDS, run_publication_gate
from fundnav.session import map_concurrently, create_empty_df, temporary_intermediates
from fundnav.sources.extracts import (
    EXTRACT_TABLES,
    LANDED,
    WarehouseExtracts,
    list_extract_times,
    append_extracts,
)
from fundnav.sources.parquet_deliveries import (
    LANDED_BEFORE,
    LANDED_NOW,
    MANIFEST_NAME,
    list_deliveries,
    read_deliveries,
    read_manifest,
    verify_deliveries,
)
from fundnav.sources.warehouse import Warehouse

# Every file ever listed in a manifest, with its state when it landed or was last rejected.
ANNOUNCED_FILES = "raw/extract_files"

# The status of each file name seen by the most recent run.
DELIVERY_STATUSES = "audit/delivery_statuses"

_LANDED_FILES_SCHEMA = "file_name string, sha256 string, first_extracted_at timestamp"


def land_deliveries(
    warehouse: Warehouse, files: DataFrame, manifest: DataFrame
) -> None:
    """Append each new, valid file in the manifest to ``raw/<source_table>``, and record why the others were skipped.

    The rows and their file records are written in the caller's transaction, so each file lands atomically and at most
    once, even if runs are interrupted. A rejected file lands as soon as a valid copy replaces it.
    """
    is_landed = F.col("status") == LANDED_NOW
    if ANNOUNCED_FILES in warehouse:
        previously_landed = warehouse.read(ANNOUNCED_FILES).filter(is_landed)
    else:
        previously_landed = create_empty_df(
            warehouse.spark, StructType.fromDDL(_LANDED_FILES_SCHEMA)
        )
    statuses = warehouse.replace(
        DELIVERY_STATUSES, verify_deliveries(files, manifest, previously_landed)
    )
    valid_files = statuses.filter(is_landed & (F.col("actual_rows") > 0))

    def append_to_raw(table: str) -> int:
        return append_extracts(
            warehouse, LANDED, table, read_deliveries(valid_files, table), shuffle=False
        )

    if sum(map_concurrently(warehouse.spark, append_to_raw, EXTRACT_TABLES)) != (
        valid_files.agg(F.sum("actual_rows")).first()[0] or 0
    ):
        raise OSError(
            "A delivered file changed while it was being landed. Nothing was stored; run the job again."
        )
    changed = statuses.filter(~F.col("status").isin(LANDED_BEFORE, "unlisted")).join(
        previously_landed, "file_name", "anti"
    )
    warehouse.upsert(ANNOUNCED_FILES, changed, ["file_name"])


def build_landing_report(warehouse: Warehouse) -> DataFrame:
    """Return each file's status from the last run, with control totals read back from the raw tables."""
    statuses = warehouse.read(DELIVERY_STATUSES)
    min_extract_date = statuses.agg(F.min(utc_date("first_extracted_at"))).first()[0]
    stored = union_all(warehouse.read(f"{LANDED}/{table}") for table in EXTRACT_TABLES)
    recent_rows = stored.filter(
        F.isnull("extract_date")
        | (F.col("extract_date") >= F.lit(min_extract_date).cast("date"))
    )
    totals = recent_rows.groupBy("file_name").agg(
        F.count("*").alias("stored_rows"),
        F.max("row_number").alias("last_row_number"),
        F.sum("transaction_amount").alias("control_total"),
    )
    return statuses.join(totals, "file_name", "left").select(
        "file_name",
        "source_table",
        "extracted_at",
        "status",
        zero_if_null("stored_rows").alias("stored_rows"),
        zero_if_null("last_row_number").alias("last_row_number"),
        zero_if_null("control_total").cast("decimal(38,4)").alias("control_total"),
    )


def find_incomplete_extracts(warehouse: Warehouse) -> list[int]:
    """Return the timestamps of extracts with at least one manifest file that has not landed."""
    pending_files = warehouse.read(ANNOUNCED_FILES).filter(
        (F.col("status") != LANDED_NOW) & F.isnotnull("extracted_at")
    )
    return list_extract_times(pending_files)


def has_rejected_files(report: DataFrame) -> bool:
    return not report.filter(~F.col("status").isin(LANDED_NOW, LANDED_BEFORE)).isEmpty()


def _run_landing(
    spark: SparkSession,
    landing_dir: str,
    manifest_path: str | None,
    warehouse_dir: str | None,
) -> Warehouse:
    manifest_path = manifest_path or f"{landing_dir}/{MANIFEST_NAME}"
    files = list_deliveries(spark, landing_dir, manifest_path)
    manifest = read_manifest(spark, manifest_path)
    with temporary_intermediates(spark), Warehouse(
        spark, warehouse_dir
    ).transaction() as warehouse:
        land_deliveries(warehouse, files, manifest)
    return warehouse


def land_parquet_deliveries(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    manifest_path: str | None = None,
) -> DataFrame:
    """Verify a directory's Parquet files against their manifest, and land each valid file exactly once, with lineage.

    The manifest defaults to ``manifest.parquet`` in that directory. An extract may span any number of files, runs
    and directories. Returns each file's status and the control totals of its stored rows.
    """
    return build_landing_report(
        _run_landing(spark, landing_dir, manifest_path, warehouse_dir)
    )


def publish_deliveries(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    manifest_path: str | None = None,
    parallel_builds: int = PARALLEL_BUILDS,
    register_views: bool = False,
) -> DataFrame:
    """Run the end-to-end pipeline on delivered Parquet files: verify, land, build, test and publish.

    A partial extract can pass every check and still understate NAV, so an extract is deferred until all of its manifest
    files have landed. Returns the outcome of every extract that the publication gate has tested.
    """
    warehouse = _run_landing(spark, landing_dir, manifest_path, warehouse_dir)
    extracts = [WarehouseExtracts(warehouse, table) for table in EXTRACT_TABLES]
    return run_publication_gate(
        warehouse,
        *extracts,
        parallel_builds,
        register_views,
        waiting=find_incomplete_extracts(warehouse),
    )
