"""Exact deduplication by 128-bit content hash, verified by byte comparison. No Python runs on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.llm.bloom import split_by_bloom_filter
from fundnav.llm.frames import (
    ROW_COLUMN,
    WHITESPACE_PATTERN,
    join_large_table,
    pack_rows,
    unpack_rows,
)
from fundnav.session import materialize


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", "")


def _md5(content: Column) -> Column:
    return F.unhex(F.md5(content))


def mark_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
    content_hash: Callable[[Column], Column] = _md5,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking exactly one row as kept per distinct normalised text.

    The kept row has the most code points in its original text; ties go to the smallest id, nulls last. Null text is
    treated as empty. Fully duplicated rows each count towards the group size, and only one of them is kept. Texts are
    compared in full regardless of length, and empty input returns no rows.

    Hashes are counted first, so only texts with a duplicate hash are shuffled and grouped by their bytes. A hash
    collision costs an extra comparison but never merges distinct texts. Both aggregations use map-side partial
    aggregation to reduce large groups before the shuffle.
    """
    doc_id = F.col(ROW_COLUMN)[id_column]
    text = F.coalesce(F.col(ROW_COLUMN)[text_column], F.lit(""))
    hashed_df = pack_rows(docs).withColumn("hash", content_hash(normalize(text)))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("hash")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    maybe_duplicate_df, unique_df = split_by_bloom_filter(
        hashed_df, duplicate_hashes_df, "hash"
    )
    counted_df = materialize(
        join_large_table(maybe_duplicate_df, duplicate_hashes_df, ["hash"]).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )

    candidates_df = counted_df.filter(F.isnotnull("holders")).withColumn(
        "content", normalize(text).cast("binary")
    )
    sort_key = F.struct(-F.length(text), F.isnull(doc_id), doc_id.alias("id"), "serial")
    groups_df = candidates_df.groupBy("hash", "content").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("size")
    )
    duplicates_df = join_large_table(candidates_df, groups_df, ["hash", "content"])

    singletons_df = unique_df.union(
        counted_df.filter(F.isnull("holders")).select(unique_df.columns)
    )
    return unpack_rows(
        singletons_df,
        keep_id=doc_id,
        group_size=F.lit(1).cast("long"),
        kept=F.lit(True),
    ).union(
        unpack_rows(
            duplicates_df,
            keep_id=F.col("best.id"),
            group_size=F.col("size"),
            kept=F.col("serial") == F.col("best.serial"),
        )
    )
