"""Discovery, manifest verification and parsing of delivered CSV files.

A delivery is one row with ``file_id``, ``file_name``, ``source_table`` and ``extracted_at`` columns. Rows from
``landing_files`` store the file inline in ``content``. Deliveries from a directory have a ``path`` instead and are read
in splits, so they can be of any size; only a single line has to fit in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundnav.functions.csv import (
    count_data_lines,
    parse_value,
    split_fields,
    split_lines,
    unquote,
    strip_carriage_return,
)
from fundnav.functions.text import lower_ascii
from fundnav.operators.joins import join_lookup
from fundnav.session import materialize
from fundnav.sources.listing import (
    compute_file_checksums,
    list_files,
    read_lines,
    with_line_numbers,
)
from fundnav.sources.schemas import SCHEMAS

SOURCE_TABLES = ["fund_data", "company_data"]
LINEAGE_COLUMNS = ["file_name", "line_number", "extracted_at"]
REJECT_COLUMNS = [
    "file_name",
    "line_number",
    "source_table",
    "reason",
    "column_name",
    "raw_line",
]

# The low-order digits of a file ID distinguish files that arrived in the same millisecond.
_IDS_PER_MILLISECOND = 1_000_000


def _listing_to_deliveries(listing: DataFrame) -> DataFrame:
    base_name = F.substring_index("file_name", "/", -1)
    tiebreaker = F.pmod(F.xxhash64("path"), F.lit(_IDS_PER_MILLISECOND))
    return listing.select(
        (F.unix_millis("modified_at") * _IDS_PER_MILLISECOND + tiebreaker).alias(
            "file_id"
        ),
        base_name.alias("file_name"),
        F.regexp_extract(base_name, f"^({'|'.join(SOURCE_TABLES)})", 1).alias(
            "source_table"
        ),
        F.col("modified_at").alias("extracted_at"),
        "path",
        "size",
    )


def read_landing_folder(
    spark: SparkSession, landing_dir: str, stream: bool = False
) -> DataFrame:
    """Recursively list the CSV files under ``landing_dir`` as deliveries.

    The file name prefix, ``fund_data`` or ``company_data``, identifies the source table, and the modification time
    determines the arrival order. A redelivered file has the same name in a different subdirectory.
    """
    return _listing_to_deliveries(list_files(spark, landing_dir, "*.csv", stream))


def read_single_file(spark: SparkSession, csv_file: str) -> DataFrame:
    """Return a single file as a delivery, regardless of its name."""
    return _listing_to_deliveries(list_files(spark, csv_file))


def infer_table_from_header(delivery: DataFrame) -> str:
    """Return the source table whose column names match the header of a single file."""
    first_row = (
        read_lines(delivery)
        .filter("split = 0")
        .select(F.substring("value", 1, 1_000))
        .first()
    )
    header = (
        first_row[0].removeprefix("\N{BYTE ORDER MARK}").removesuffix("\r")
        if first_row
        else ""
    )
    for table in SOURCE_TABLES:
        if header.replace('"', "").lower().split(",") == SCHEMAS[table].names:
            return table
    raise ValueError(
        f"The header {header!r} names the columns of neither {' nor '.join(SOURCE_TABLES)}."
    )


def deduplicate_deliveries(files: DataFrame) -> DataFrame:
    """Return the smallest ``file_id`` for each file name. File contents are excluded from the shuffle."""
    return files.groupBy("file_name").agg(F.min("file_id").alias("file_id"))


def _compute_file_stats(files: DataFrame) -> DataFrame:
    """Add each delivery's checksum and count of non-empty lines after the header, without shuffling file contents."""
    if "content" in files.columns:
        return files.withColumns(
            {
                "actual_rows": count_data_lines("content"),
                "checksum": F.sha2("content", 256),
            }
        )
    lines = read_lines(files).withColumn("is_filled", ~F.col("value").isin("", "\r"))
    is_header_non_empty = F.min_by(
        "is_filled", F.when(F.col("split") == 0, F.col("row_id"))
    )
    counts = lines.groupBy("path").agg(
        (F.count_if("is_filled") - is_header_non_empty.cast("int")).alias("actual_rows")
    )
    return (
        files.join(counts, "path", "left")
        .join(compute_file_checksums(files), "path", "left")
        .fillna({"actual_rows": 0})
    )


def verify_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Verify files against the manifest, returning a ``status`` for each delivery and each undelivered entry."""
    file_stats = _compute_file_stats(files).select(
        "file_name", "file_id", "actual_rows", "checksum"
    )
    manifest_entries = manifest.select(
        "file_name",
        F.col("row_count").alias("declared_rows"),
        "sha256",
        F.lit(True).alias("listed"),
    ).distinct()
    file_lookup = (
        deduplicate_deliveries(files)
        .withColumnRenamed("file_id", "first_id")
        .join(manifest_entries, "file_name", "full")
    )
    status = (
        F.when(F.isnull("file_id"), "missing")
        .when(F.isnull("listed"), "unlisted")
        .when(
            ~F.col("declared_rows").eqNullSafe(F.col("actual_rows")),
            "row_count_mismatch",
        )
        .when(
            ~lower_ascii(F.col("sha256")).eqNullSafe(F.col("checksum")),
            "checksum_mismatch",
        )
        .otherwise("ok")
    )
    delivered = join_lookup(file_stats, file_lookup, ["file_name"], "left")
    undelivered = file_lookup.filter(F.isnull("first_id"))
    return delivered.unionByName(undelivered, allowMissingColumns=True).select(
        "file_name",
        "file_id",
        "declared_rows",
        "actual_rows",
        status.alias("status"),
        (~F.col("file_id").eqNullSafe(F.col("first_id"))).alias("is_redelivery"),
    )


def _parse_lines(lines: DataFrame, source_table: str) -> DataFrame:
    """Parse each ``raw_line`` into typed columns. Only rejected lines get a ``reason`` and keep their raw text."""
    schema = SCHEMAS[source_table]
    passthrough_columns = [name for name in lines.columns if name != "raw_line"]
    lines = lines.withColumn("fields", split_fields(F.col("raw_line")))
    text_columns = {name: f"{name}_text" for name in schema.names}
    typed = lines.withColumns(
        {
            text_columns[name]: unquote(F.get("fields", position))
            for position, name in enumerate(schema.names)
        }
    ).withColumns(
        {
            field.name: parse_value(F.col(text_columns[field.name]), field.dataType)
            for field in schema
        }
    )

    def name_if_invalid(name: str) -> Column:
        return F.when(F.isnotnull(text_columns[name]) & F.isnull(name), name)

    has_all_fields = F.array_size("fields") == len(schema)
    first_invalid_column = F.coalesce(
        *[
            name_if_invalid(field.name)
            for field in schema
            if field.dataType != StringType()
        ]
    )
    reason = (
        F.when(F.isnull("fields"), "bad_quoting")
        .when(~has_all_fields, "field_count")
        .when(F.isnotnull("column_name"), "bad_value")
    )
    return typed.withColumn(
        "column_name", F.when(has_all_fields, first_invalid_column)
    ).select(
        *passthrough_columns,
        *schema.names,
        F.lit(source_table).alias("source_table"),
        reason.alias("reason"),
        "column_name",
        F.when(reason.isNotNull(), F.col("raw_line")).alias("raw_line"),
    )


def parse_files(files: DataFrame, source_table: str) -> DataFrame:
    """Parse and materialize the table's files as typed rows with lineage columns, skipping headers and empty lines.

    ``reason`` is null for accepted lines. Each line is parsed independently, so a malformed line cannot affect other
    lines, and the result does not depend on split boundaries.
    """
    files = files.filter(F.col("source_table") == source_table)
    is_data_line = (F.col("line_number") > 1) & ~F.col("raw_line").eqNullSafe("")
    if "content" in files.columns:
        lines = files.select(
            "file_name",
            "extracted_at",
            F.posexplode(split_lines("content")).alias("pos", "raw_line"),
        )
        numbered = lines.withColumn(
            "line_number", F.col("pos").cast("long") + 1
        ).select(*LINEAGE_COLUMNS, "raw_line")
        # Rebalance before parsing, so that a very large file does not create a straggler task.
        return materialize(
            _parse_lines(numbered.filter(is_data_line).hint("rebalance"), source_table)
        )
    files = materialize(files.select("path", "file_name", "extracted_at"))
    lines = read_lines(files).select(
        "path",
        "split",
        "row_id",
        strip_carriage_return(F.col("value")).alias("raw_line"),
    )
    numbered = with_line_numbers(materialize(_parse_lines(lines, source_table)))
    return join_lookup(numbered.filter(is_data_line), files, ["path"], "left")
