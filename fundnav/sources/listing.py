"""List files as DataFrames and read selected files of any size.

A listing contains each file's URL-encoded ``path``, ``size`` and ``modified_at``. It excludes file content, so jobs
can select files with joins and then open only those.
"""

import codecs
import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundnav.operators.joins import join_lookup
from fundnav.operators.numbering import exclusive_running_sum
from fundnav.session import materialize, create_empty_df
from fundnav.sources.files import Folder
from fundnav.sources.tables import create_stream_reader

FILE_VERSION_COLUMNS = ["path", "size", "modified_at"]

# Files up to this size are hashed as a single value. Larger files are streamed, requiring a shuffle and a Python worker.
WHOLE_FILE_BYTES = 64 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_ROW_POSITION_SCHEMA = (
    "path string, size long, modified_at timestamp, split long, row_id long"
)


def _file_version_columns() -> list[Column]:
    fields = ["file_path", "file_size", "file_modification_time"]
    return [
        F.col("_metadata")[field].alias(name)
        for field, name in zip(fields, FILE_VERSION_COLUMNS)
    ]


def decoded_path() -> Column:
    return F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_files(
    spark: SparkSession, location: str, pattern: str = "*", stream: bool = False
) -> DataFrame:
    """List the file at ``location``, or the matching files under it recursively. Spark skips empty and hidden files.

    ``file_name`` is the file's path relative to that directory.
    """
    root = Folder(spark, location).uri
    reader = (
        (create_stream_reader(spark) if stream else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files_df = reader.load(
        escape_glob(root), pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(_file_version_columns())
    relative_path = F.nullif(F.substr(decoded_path(), F.lit(len(root) + 2)), F.lit(""))
    return files_df.select(
        F.coalesce(relative_path, F.lit(root.rpartition("/")[2])).alias("file_name"),
        *FILE_VERSION_COLUMNS,
    )


def fingerprint_files(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes whenever a file at or under ``location`` is added, removed or rewritten."""
    folder = Folder(spark, location)
    if folder.is_file():
        state = folder.size_and_time()
    else:
        state = tuple(
            list_files(spark, location)
            .agg(F.count("*"), F.bit_xor(F.xxhash64(*FILE_VERSION_COLUMNS)))
            .first()
        )
    return f"{folder.uri}#{hashlib.sha256(repr(state).encode()).hexdigest()[:16]}"


def read_files(
    files_df: DataFrame, file_format: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the listed files, adding ``FILE_VERSION_COLUMNS`` and the input ``split`` offset to each row.

    ``row_id`` increases within a split; for Parquet it is the 0-based row index in the file. Paths are collected to
    the driver, where Spark holds the file list for any scan.
    """
    spark = files_df.sparkSession
    if not (
        paths := [
            escape_glob(unquote(row.path)) for row in files_df.select("path").collect()
        ]
    ):
        return create_empty_df(
            spark, StructType([*StructType.fromDDL(_ROW_POSITION_SCHEMA), *schema])
        )
    reader = spark.read.format(file_format).schema(
        _BINARY_FILE_SCHEMA if file_format == "binaryFile" else schema
    )
    row_id = (
        F.col("_metadata.row_index")
        if file_format == "parquet"
        else F.monotonically_increasing_id()
    )
    position_cols = [
        F.col("_metadata.file_block_start").alias("split"),
        row_id.alias("row_id"),
    ]
    return reader.load(paths, **options).select(
        *_file_version_columns(), *position_cols, *schema.names
    )


def read_lines(files_df: DataFrame) -> DataFrame:
    """Read each line of the listed files into ``value``, without its line feed. Large files are read in splits."""
    return read_files(
        files_df, "text", StructType.fromDDL("value string"), lineSep="\n"
    )


def with_line_numbers(materialized_lines_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_number`` to the complete, already materialized output of ``read_lines``.

    Splits are consecutive within a file, so a prefix sum of their line counts gives each split's line offset.
    """
    splits_df = materialized_lines_df.groupBy("path", "split").agg(
        F.count("*").alias("lines"), F.min("row_id").alias("first_id")
    )
    offset = exclusive_running_sum("lines", ["path"], "split") - F.col("first_id") + 1
    offsets_df = materialize(
        splits_df.select("path", "split", offset.alias("line_number"))
    )
    joined_df = join_lookup(
        materialized_lines_df, offsets_df, ["path", "split"], "left"
    )
    return joined_df.withColumn("line_number", F.col("row_id") + F.col("line_number"))


def _compute_streaming_checksums(files_df: DataFrame) -> DataFrame:
    """Hash each file in a single task, one batch of lines at a time, since SHA-256 cannot be parallelized."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (path, remaining_bytes), lines in groupby(rows, lambda row: row[:2]):
            # The reader strips any BOM and trailing line feed. The remaining byte count shows which were present.
            hashers = [hashlib.sha256(), hashlib.sha256(codecs.BOM_UTF8)]
            separator = b""
            for *_, line in lines:
                for hasher in hashers:
                    hasher.update(separator + line)
                remaining_bytes = remaining_bytes - len(separator + line)
                separator = b"\n"
            has_bom, trailing_line_feeds = divmod(remaining_bytes, len(codecs.BOM_UTF8))
            hashers[has_bom].update(b"\n" * trailing_line_feeds)
            yield pa.record_batch(
                {"path": [path], "checksum": [hashers[has_bom].hexdigest()]}
            )

    sorted_df = (
        read_lines(files_df)
        .repartition("path")
        .sortWithinPartitions("path", "split", "row_id")
    )
    lines_df = sorted_df.select("path", "size", F.col("value").cast("binary"))
    return lines_df.mapInArrow(hash_partition, "path string, checksum string")


def compute_file_checksums(files_df: DataFrame) -> DataFrame:
    """Return the ``path`` and SHA-256 ``checksum`` of each listed file."""
    small_files_df = files_df.filter(F.col("size") <= WHOLE_FILE_BYTES)
    large_files_df = files_df.filter(F.col("size") > WHOLE_FILE_BYTES)
    contents_df = read_files(
        small_files_df, "binaryFile", StructType.fromDDL("content binary")
    )
    checksums_df = contents_df.select("path", F.sha2("content", 256).alias("checksum"))
    return (
        checksums_df
        if large_files_df.isEmpty()
        else checksums_df.unionByName(_compute_streaming_checksums(large_files_df))
    )
