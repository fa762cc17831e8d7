"""Verify delivered Parquet files against the sender's manifest and read them with lineage columns.

A manifest follows the ``landing_manifest`` schema. ``file_name`` is a path relative to the landing directory,
``source_table`` is ``fund_extracts`` or ``company_extracts``, and ``extracted_at`` identifies the extract that the
file belongs to. ``sha256`` is the checksum of the file's bytes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fundnav.functions.text import lower_ascii
from fundnav.operators.joins import union_all
from fundnav.session import materialize, run_concurrently
from fundnav.sources.extracts import EXTRACT_TABLES
from fundnav.sources.files import Folder
from fundnav.sources.listing import (
    FILE_VERSION_COLUMNS,
    decoded_path,
    compute_file_checksums,
    list_files,
    escape_glob,
    read_files,
)
from fundnav.sources.schemas import SCHEMAS

MANIFEST_NAME = "manifest.parquet"

# Statuses for a valid new file and for a file ingested by an earlier run. Any other status blocks ingestion of the file.
LANDED_NOW = "landed"
LANDED_BEFORE = "already_landed"

_MANIFEST_ENTRY_COLUMNS = ["source_table", "extracted_at", "declared_rows", "sha256"]

# Spark fills a column missing from a file with nulls, or with the schema's default value. No real column holds these
# per-type sentinels in every row, so using them as defaults distinguishes a missing column from an all-null one.
_MISSING_COLUMN_SENTINELS = {
    "string": "'(no such column)'",
    "bigint": "-987654321987654321",
    "date": "DATE'1600-02-29'",
    "decimal(10,6)": "-9876.543219",
    "decimal(18,2)": "-9876543219876543.21",
    "decimal(18,4)": "-98765432198765.4321",
}


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest as CSV with a header or JSON Lines based on its file extension, defaulting to Parquet."""
    suffix = path.rpartition(".")[2]
    reader = spark.read.schema(SCHEMAS["landing_manifest"]).format(
        suffix if suffix in ("csv", "json") else "parquet"
    )
    return reader.load(
        escape_glob(path), header=True, enforceSchema=False, mode="FAILFAST"
    )


def list_deliveries(
    spark: SparkSession, landing_dir: str, manifest_path: str
) -> DataFrame:
    """List the Parquet files under the landing directory, excluding the manifest."""
    is_manifest = F.concat(decoded_path(), F.lit("/")).startswith(
        f"{Folder(spark, manifest_path).uri}/"
    )
    return list_files(spark, landing_dir, "*.parquet").filter(~is_manifest)


def _filter_files_by_table(files: DataFrame, source_table: str) -> DataFrame:
    table_files_df = files.filter(F.col("source_table") == source_table)
    return table_files_df.select(
        *FILE_VERSION_COLUMNS, "file_name", F.col("extracted_at").alias("listed_at")
    )


def read_deliveries(files: DataFrame, source_table: str) -> DataFrame:
    """Read the table's files with its declared schema, adding ``file_name`` and a 1-based ``row_number``.

    A null ``extracted_at`` falls back to the value in the manifest entry. Files modified since they were listed yield
    no rows.
    """
    table_files_df = _filter_files_by_table(files, source_table)
    schema = SCHEMAS[source_table]
    # The driver already holds the scan's file list, so it is small enough to broadcast.
    df = read_files(table_files_df, "parquet", schema).join(
        F.broadcast(table_files_df), FILE_VERSION_COLUMNS
    )
    lineage_cols = {
        "extracted_at": F.coalesce("extracted_at", "listed_at"),
        "row_number": F.col("row_id") + 1,
    }
    return df.withColumns(lineage_cols).select(*schema.names, "file_name", "row_number")


def _count_readable_rows(files: DataFrame, source_table: str) -> DataFrame:
    """Decode every value in the files and count the rows each file yields before its first read error.

    Rows are aggregated before the join, so only one row per file is joined to its manifest entry.
    """
    timestamp_field, *required_fields = SCHEMAS[source_table]
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in required_fields
    }
    fields_with_defaults = [
        StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": sentinels[f.name]})
        for f in required_fields
    ]
    table_files_df = _filter_files_by_table(files, source_table)
    df = read_files(
        table_files_df,
        "parquet",
        StructType([timestamp_field, *fields_with_defaults]),
        ignoreCorruptFiles="true",
    )
    missing_column_exprs = [
        F.expr(f"if(every({name} <=> {sentinel}), '{name}', NULL)")
        for name, sentinel in sentinels.items()
    ]
    file_stats_df = df.groupBy(FILE_VERSION_COLUMNS).agg(
        F.count("*").alias("actual_rows"),
        F.array_compact(F.array(*missing_column_exprs)).alias("lacking_columns"),
        F.min("extracted_at").alias("earliest"),
        F.bool_or(F.isnull("extracted_at")).alias("has_undated_rows"),
    )
    first_extracted_at = F.least(
        "earliest", F.when(F.col("has_undated_rows"), F.col("listed_at"))
    ).alias("first_extracted_at")
    return file_stats_df.join(table_files_df, FILE_VERSION_COLUMNS).select(
        "file_name", "actual_rows", "lacking_columns", first_extracted_at
    )


def verify_deliveries(
    files: DataFrame, manifest_df: DataFrame, landed_df: DataFrame
) -> DataFrame:
    """Return one row per file name in the manifest or listing, with the first matching ``status`` below.

    ``landed_df`` holds the ``file_name`` and ``sha256`` of previously ingested files, which are not read again. A file
    that is truncated, or has a column type that differs from the declared schema, fails the row count check.
    """
    declared_df = manifest_df.withColumns(
        {"declared_rows": F.col("row_count"), "sha256": lower_ascii(F.col("sha256"))}
    )
    entry = F.struct(*_MANIFEST_ENTRY_COLUMNS)
    entries_df = declared_df.groupBy("file_name").agg(
        F.min(entry).alias("entry"), F.max(entry).alias("other_entry")
    )
    previously_landed_df = landed_df.select(
        "file_name", F.col("sha256").alias("landed_sha256"), "first_extracted_at"
    )
    metadata_status = (
        F.when(F.isnull("entry"), "unlisted")
        .when(F.col("entry") != F.col("other_entry"), "conflicting_entries")
        .when(F.col("landed_sha256") == F.col("entry.sha256"), LANDED_BEFORE)
        .when(F.isnotnull("landed_sha256"), "name_reused")
        .when(F.isnull("path"), "missing")
        .when(
            ~F.coalesce("entry.source_table", F.lit("")).isin(EXTRACT_TABLES),
            "unknown_table",
        )
    )
    file_status_df = materialize(
        entries_df.join(files, "file_name", "full")
        .join(previously_landed_df, "file_name", "left")
        .filter(F.isnotnull("entry") | F.isnull("landed_sha256"))
        .select(
            "file_name",
            "entry.*",
            *FILE_VERSION_COLUMNS,
            "first_extracted_at",
            metadata_status.alias("status"),
        )
    )
    candidates_df = file_status_df.filter(F.isnull("status")).drop("first_extracted_at")
    checksums_df, counts_df = run_concurrently(
        files.sparkSession,
        lambda: compute_file_checksums(candidates_df),
        lambda: union_all(
            _count_readable_rows(candidates_df, table) for table in EXTRACT_TABLES
        ),
    )
    content_status = (
        F.when(
            ~F.col("declared_rows").eqNullSafe(F.col("actual_rows")),
            "row_count_mismatch",
        )
        .when(
            F.isnull("sha256") | ~F.col("sha256").eqNullSafe(F.col("checksum")),
            "checksum_mismatch",
        )
        .when(F.size("lacking_columns") > 0, "missing_columns")
        .otherwise(LANDED_NOW)
    )
    file_stats_df = (
        candidates_df.join(counts_df, "file_name", "left")
        .join(checksums_df, "path", "left")
        .fillna({"actual_rows": 0})
    )
    return union_all(
        [
            file_stats_df.withColumn("status", content_status),
            file_status_df.filter(F.isnotnull("status")),
        ]
    )
