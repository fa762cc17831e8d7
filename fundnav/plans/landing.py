"""Load delivered CSV files into the append-only raw tables exactly once, with lineage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import HOLDING_DATE_KEY
from fundnav.functions.dates import utc_date
from fundnav.functions.keys import rows_checksum
from fundnav.functions.nulls import all_not_null
from fundnav.model.company_nav import allocate_fund_nav, build_implied_nav_fact
from fundnav.model.fund_nav import build_fund_nav_fact, roll_forward
from fundnav.model.staging import stage_companies, stage_funds
from fundnav.model.transactions import current_transactions, scan_holdings
from fundnav.operators.joins import union_all
from fundnav.plans.layers import STAGING_TABLES, stored_name
from fundnav.plans.lineage import RawTables, store_models
from fundnav.session import map_concurrently, run_concurrently, temporary_intermediates
from fundnav.sources.deliveries import (
    LINEAGE_COLUMNS,
    REJECT_COLUMNS,
    SOURCE_TABLES,
    deduplicate_deliveries,
    parse_files,
    read_landing_folder,
    read_single_file,
    infer_table_from_header,
    verify_files,
)
from fundnav.sources.files import Folder
from fundnav.sources.schemas import SCHEMAS
from fundnav.sources.tables import read_table
from fundnav.sources.warehouse import Warehouse

FILE_STATUSES = "audit/file_statuses"


class FileNameConflictError(ValueError):
    """Raised when a file has the same name as a previously loaded file but different content."""


def _table_name(source_table: str, verified: bool) -> str:
    return f"verified_{source_table}" if verified else source_table


def _common_extract_date(files: DataFrame) -> date | None:
    """Return the extract date shared by all files, or None if their dates differ."""
    min_date, max_date = files.agg(
        F.min(utc_date("extracted_at")), F.max(utc_date("extracted_at"))
    ).first()
    return min_date if min_date == max_date else None


def land_files(
    warehouse: Warehouse,
    files: DataFrame,
    source_table: str,
    verified: DataFrame | None = None,
) -> bool:
    """Append the lines of the table's new files to ``raw/<table>`` or ``quarantine/<table>_lines``.

    Only the first delivery of each file name is ever loaded, and it is recorded in ``raw/<table>_files``. All three
    tables are written in the caller's transaction, so a file is loaded exactly once even if the job is interrupted.

    If ``verified`` is given, only the deliveries it lists are considered. They are written to separate
    ``verified_<table>`` tables, which an unverified load can neither append to nor block.

    Returns whether any table was created or appended to.
    """
    table_name = _table_name(source_table, verified is not None)
    ledger_table = f"raw/{table_name}_files"
    first_deliveries = deduplicate_deliveries(files if verified is None else verified)
    if ledger_table in warehouse:
        first_deliveries = first_deliveries.join(
            warehouse.read(ledger_table), "file_name", "anti"
        )
    new_files = warehouse.append(ledger_table, first_deliveries)
    if f"raw/{table_name}" in warehouse and new_files.isEmpty():
        return False
    files = files.join(new_files, ["file_name", "file_id"], "semi")
    lines = parse_files(files, source_table)
    accepted = lines.filter(F.isnull("reason")).select(
        *LINEAGE_COLUMNS,
        *SCHEMAS[source_table].names,
        utc_date("extracted_at").alias("extract_date"),
    )
    # Lines read in splits are already clustered by file, and therefore by date, so they need no shuffle.
    needs_shuffle = "content" in files.columns
    partition_date = None if needs_shuffle else _common_extract_date(files)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            f"raw/{table_name}",
            accepted,
            "extract_date",
            shuffle=needs_shuffle,
            partition=partition_date,
        ),
        lambda: warehouse.append(
            f"quarantine/{table_name}_lines",
            lines.filter(all_not_null("reason")).select(REJECT_COLUMNS),
        ),
    )
    return True


def read_landed_rows(
    warehouse: Warehouse, source_table: str, verified: bool = False
) -> DataFrame:
    return warehouse.read(f"raw/{_table_name(source_table, verified)}").drop(
        "extract_date"
    )


def read_rejected_lines(
    warehouse: Warehouse, source_table: str, verified: bool = False
) -> DataFrame:
    return warehouse.read(f"quarantine/{_table_name(source_table, verified)}_lines")


def _read_deliveries(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    return (
        read_landing_folder(spark, landing_dir)
        if landing_dir
        else read_table(spark, data_dir, "landing_files")
    )


def verify_manifest(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Check each delivered file against the sender's manifest for presence, row count and checksum."""
    return verify_files(
        _read_deliveries(spark, data_dir, landing_dir),
        read_table(spark, data_dir, "landing_manifest"),
    )


def land_fund_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load new fund files from ``landing_files`` or a landing directory, and return the raw table."""
    with temporary_intermediates(spark), Warehouse(
        spark, warehouse_dir
    ).transaction() as warehouse:
        land_files(
            warehouse, _read_deliveries(spark, data_dir, landing_dir), "fund_data"
        )
    return read_landed_rows(warehouse, "fund_data")


def landing_rejects(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load new files for both tables, and return every rejected line with its rejection reason."""
    files = _read_deliveries(spark, data_dir, landing_dir)
    with temporary_intermediates(spark), Warehouse(
        spark, warehouse_dir
    ).transaction() as warehouse:
        map_concurrently(
            spark, lambda table: land_files(warehouse, files, table), SOURCE_TABLES
        )
    return union_all(read_rejected_lines(warehouse, table) for table in SOURCE_TABLES)


def _read_stored_lines(
    warehouse: Warehouse, source_table: str, file_name: str
) -> DataFrame:
    lines = union_all(
        [
            read_landed_rows(warehouse, source_table),
            read_rejected_lines(warehouse, source_table),
        ]
    )
    return lines.filter(F.col("file_name") == file_name)


def _require_same_lines(
    warehouse: Warehouse, file_df: DataFrame, source_table: str, file_name: str
) -> None:
    """Raise if a file differs from the lines stored under its name. The originally loaded file is not re-read."""
    if file_df.join(
        warehouse.read(f"raw/{source_table}_files"), ["file_name", "file_id"], "anti"
    ).isEmpty():
        return
    accepted_values = [
        F.when(F.isnull("reason"), F.col(name)) for name in SCHEMAS[source_table].names
    ]
    stored_checksum, incoming_checksum = (
        lines.agg(rows_checksum("line_number", "raw_line", *accepted_values)).first()[0]
        for lines in (
            _read_stored_lines(warehouse, source_table, file_name),
            parse_files(file_df, source_table),
        )
    )
    if incoming_checksum != stored_checksum:
        raise FileNameConflictError(
            f"Nothing was loaded: {warehouse.root} holds other lines under the name {file_name}."
        )


def bulk_load_history(
    spark: SparkSession,
    csv_file: str,
    warehouse_dir: str | None = None,
    source_table: str | None = None,
) -> DataFrame:
    """Load one fund or company CSV file of any size, and return its stored rows and rejects with their line numbers.

    The file is read once, in as many splits as Spark chooses. Its table is inferred from the header unless
    ``source_table`` is given. Like any other delivery, it is loaded atomically and only if its name is new. Reloading it
    or a copy is a no-op. A file with the same name but different lines raises an error, since those lines would be lost.
    """
    location = Folder(spark, csv_file)
    if not location.is_file():
        raise ValueError(
            f"{location.uri} is a folder; load its files with land_fund_files or land_company_files."
        )
    file_df = read_single_file(spark, csv_file)
    if (table := source_table or infer_table_from_header(file_df)) not in SOURCE_TABLES:
        raise ValueError(
            f"A CSV file belongs to {' or '.join(SOURCE_TABLES)}, not to {table}."
        )
    file_df = file_df.withColumn("source_table", F.lit(table))
    file_name = location.uri.rpartition("/")[2]
    with temporary_intermediates(spark), Warehouse(
        spark, warehouse_dir
    ).transaction() as warehouse:
        if not land_files(warehouse, file_df, table):
            _require_same_lines(warehouse, file_df, table, file_name)
    return _read_stored_lines(warehouse, table, file_name).select(
        "line_number", *SCHEMAS[table].names, "reason", "column_name"
    )


def files_to_company_nav(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from delivered files to implied company NAV: verify, land, stage and build.

    A file that fails verification is skipped, with the reason recorded in ``audit/file_statuses``, so that a valid
    redelivery can replace it. Landing is committed before the build, and a run interrupted between the two
    does not load anything twice.
    """
    files = _read_deliveries(spark, data_dir, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with temporary_intermediates(spark), warehouse.transaction():
        warehouse.require_writable(
            *map(
                stored_name,
                [*STAGING_TABLES, "fct_fund_nav", "fct_company_nav_implied"],
            )
        )
        statuses = warehouse.replace(
            FILE_STATUSES, verify_manifest(spark, data_dir, landing_dir)
        )
        verified_files = statuses.filter(F.col("status") == "ok")
        map_concurrently(
            spark,
            lambda table: land_files(warehouse, files, table, verified_files),
            SOURCE_TABLES,
        )
    with warehouse.transaction():
        raw = RawTables.of(
            {
                table: read_landed_rows(warehouse, table, verified=True)
                for table in SOURCE_TABLES
            },
            "files",
        )
        staged_funds, staged_companies = store_models(
            warehouse,
            raw,
            stg_fund_data=stage_funds(raw.read("fund_data")),
            stg_company_data=stage_companies(raw.read("company_data")),
        )
        transactions = current_transactions(staged_funds)
        [fund_nav] = store_models(
            warehouse, raw, fct_fund_nav=build_fund_nav_fact(roll_forward(transactions))
        )
        allocated_nav = allocate_fund_nav(
            scan_holdings(staged_companies, "company_name"), fund_nav
        )
        [company_nav] = store_models(
            warehouse,
            raw,
            fct_company_nav_implied=build_implied_nav_fact(allocated_nav),
        )
    return company_nav.select(
        *HOLDING_DATE_KEY,
        "company_name",
        "company_valuation",
        "fund_nav",
        "total_company_valuation",
        "investor_company_nav",
    )
