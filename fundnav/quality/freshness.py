"""Freshness checks that detect stale sources and missed extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.functions.dates import utc_date
from fundnav.operators.timeline import ordered_window
from fundnav.sources.tables import read_and_union_tables

# Placeholder for full extracts, which cover all source systems.
ALL_SENDERS = "*"

_SOURCE_KEY = ["source_table", "source_system"]


def measure_freshness(df: DataFrame, run_date: date, max_days: int) -> DataFrame:
    """Compute the age of the latest extract and the longest gap between extracts per table and source system.

    Extracts are aggregated by day first, so each window partition has at most one row per day.
    """
    daily_extracts = (
        df.groupBy(*_SOURCE_KEY, utc_date("extracted_at").alias("day"))
        .agg(
            F.count_distinct("extracted_at").alias("extracts"),
            F.max("extracted_at").alias("latest"),
        )
        .withColumn(
            "gap",
            F.datediff("day", F.lag("day").over(ordered_window(_SOURCE_KEY, "day"))),
        )
    )
    gap_within_day = F.when(F.col("extracts") > 1, 0)
    source_stats = daily_extracts.groupBy(_SOURCE_KEY).agg(
        F.sum("extracts").alias("extract_count"),
        F.max("latest").alias("last_extracted_at"),
        F.datediff(F.lit(run_date), F.max("day")).alias("age_days"),
        F.max(F.coalesce("gap", gap_within_day)).alias("longest_gap_days"),
    )
    return source_stats.withColumns(
        {
            "is_stale": F.col("age_days") > max_days,
            "missed_extract": (F.col("longest_gap_days") > max_days).eqNullSafe(True),
        }
    )


def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date | None = None, max_days: int = 92
) -> DataFrame:
    """Flag stale source systems and missed quarterly extracts as of ``run_date`` (default: today)."""
    extracts = read_and_union_tables(
        spark,
        data_dir,
        "fund_deltas",
        "company_deltas",
        "fund_extracts",
        "company_extracts",
    )
    return measure_freshness(
        extracts.fillna({"source_system": ALL_SENDERS}),
        run_date or date.today(),
        max_days,
    )
