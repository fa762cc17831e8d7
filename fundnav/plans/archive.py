"""Append-only archive of full extracts. It is the only safeguard against silent changes to source figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.functions.money import zero_if_null
from fundnav.operators.joins import join_lookup, union_all
from fundnav.operators.numbering import with_row_number
from fundnav.session import map_concurrently, materialize, temporary_intermediates
from fundnav.sources.extracts import (
    ARCHIVED,
    EXTRACT_TABLES,
    list_extract_times,
    filter_extracts,
    append_extracts,
    micros_to_datetime,
)
from fundnav.sources.files import Folder
from fundnav.sources.listing import list_files, read_files
from fundnav.sources.schemas import SCHEMAS
from fundnav.sources.tables import union_tables, table_path
from fundnav.sources.warehouse import Warehouse

_FILE_IDENTITY_COLUMNS = ["file_name", "size", "modified_at"]

# Duplicate rows are numbered in per-file chunks of 2 ** _ROW_CHUNK_BITS rows.
_ROW_CHUNK_BITS = 20


def _read_file_rows(files: DataFrame, source_table: str, location: str) -> DataFrame:
    # A table's directory may have partition columns in its subdirectory names, which Spark discovers relative to basePath.
    read_options = (
        {} if Folder(files.sparkSession, location).is_file() else {"basePath": location}
    )
    rows = read_files(files, "parquet", SCHEMAS[source_table], **read_options)
    with_file_name = join_lookup(
        rows, files.select("path", "file_name"), ["path"], "left"
    )
    return with_file_name.select(
        *SCHEMAS[source_table].names,
        "file_name",
        (F.col("row_id") + 1).alias("row_number"),
    )


def _exclude_moved_rows(
    new_rows: DataFrame,
    unchanged_rows: DataFrame,
    archived_rows: DataFrame,
    columns: list[str],
) -> DataFrame:
    """Return the new rows, dropping one occurrence for each archived row not accounted for by an unchanged file."""
    signed_rows = union_all(
        [
            archived_rows.withColumn("sign", F.lit(1)),
            unchanged_rows.withColumn("sign", F.lit(-1)),
        ]
    )
    moved_counts = (
        signed_rows.groupBy(columns)
        .agg(F.sum("sign").alias("moved"))
        .filter("moved > 0")
    )
    chunk = F.struct("file_name", F.shiftright("row_number", _ROW_CHUNK_BITS))
    numbered_rows = with_row_number(new_rows, columns, chunk, "row_number", "copy")
    return join_lookup(numbered_rows, moved_counts, columns, "left").filter(
        F.col("copy") > zero_if_null("moved")
    )


def archive_new_files(warehouse: Warehouse, source_table: str, location: str) -> bool:
    """Append the rows of new files at ``location`` to ``archive/<table>``, and return whether there were any.

    The archive tracks files, not extracts, so a late-arriving file of an extract is appended like any other. Normally
    only new files are read. However, if a known file was deleted or modified, its rows may reappear in a new file. The
    affected extracts are then compared row by row, so rewriting, renaming or compacting files adds only new rows.
    """
    archive_table = f"{ARCHIVED}/{source_table}"
    ledger_table = f"{ARCHIVED}/{source_table}_files"
    files = materialize(list_files(warehouse.spark, location))
    known_files = (
        warehouse.read(ledger_table) if ledger_table in warehouse else files.limit(0)
    )
    new_files = files.join(known_files, _FILE_IDENTITY_COLUMNS, "anti")
    if archive_table in warehouse and new_files.isEmpty():
        return False
    rows = _read_file_rows(
        warehouse.append(ledger_table, new_files), source_table, location
    )
    if (
        archive_table in warehouse
        and not known_files.join(files, _FILE_IDENTITY_COLUMNS, "anti").isEmpty()
    ):
        extract_times = list_extract_times(rows)
        unchanged_rows = filter_extracts(
            _read_file_rows(
                files.join(known_files, _FILE_IDENTITY_COLUMNS, "semi"),
                source_table,
                location,
            ),
            extract_times,
        )
        archived_rows = filter_extracts(
            warehouse.read_partitions(
                archive_table,
                [micros_to_datetime(micros).date() for micros in extract_times],
            ),
            extract_times,
        )
        rows = _exclude_moved_rows(
            rows, unchanged_rows, archived_rows, SCHEMAS[source_table].names
        )
    append_extracts(warehouse, ARCHIVED, source_table, rows, shuffle=True)
    return True


def compute_control_totals(archived_rows: DataFrame) -> DataFrame:
    """Return the row count, fund count and amount sum per table and extract. The sum is a checksum, not a balance."""
    return archived_rows.groupBy("source_table", "extracted_at", "extract_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("fund_name").alias("fund_count"),
        zero_if_null(F.sum("transaction_amount"))
        .cast("decimal(38,4)")
        .alias("control_total"),
    )


def update_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Archive all extracts in the data directory and return the warehouse.

    Archiving repeats until a pass adds nothing, which confirms that the archive is complete and
    picks up any extracts that arrived during the write.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def archive_table(table: str) -> bool:
        return archive_new_files(warehouse, table, table_path(data_dir, table))

    files_added = True
    while files_added:
        with temporary_intermediates(spark), warehouse.transaction():
            files_added = any(map_concurrently(spark, archive_table, EXTRACT_TABLES))
    return warehouse


def archive_extracts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive each full extract once, with each row's file and position, and return the stored rows' control totals."""
    warehouse = update_archive(spark, data_dir, warehouse_dir)
    return compute_control_totals(
        union_tables(
            {table: warehouse.read(f"{ARCHIVED}/{table}") for table in EXTRACT_TABLES}
        )
    )
