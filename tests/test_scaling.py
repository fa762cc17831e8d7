"""Tests for physical query plans: scans, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundnav.model.company_nav import allocate_fund_nav, scale_by_commitments
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import company_valuation_fact
from fundnav.reports.exposure import rank_top_exposures
from fundnav.sources.schemas import SCHEMAS
from fundnav.sources.tables import table_path
from tests.compare import values
from tests.rows import Q1, company_row, fund_row

ROWS = 240_000

# Lower Spark's thresholds so that a few megabytes are planned like terabytes.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def largest_task_share(df: DataFrame, column: str) -> float:
    partition_counts = (
        df.select(column, F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
    )
    return max(partition_counts.field("counts").to_pylist()) / ROWS


@pytest.fixture
def skewed(spark, tables, settings):
    """Return a factory for snapshots in which a third of the company rows have the given column values."""

    def build_snapshot(**hot_values) -> Snapshot:
        funds = [
            fund_row(txn_type, Q1, 10, fund_name=str(n))
            for n in range(1000)
            for txn_type in ("Commitment", "Valuation")
        ]
        data_dir = tables(fund_data=funds)
        # Spark detects skew by compressed size, so the amounts must vary like real data.
        uniform_cols = {
            "fund_name": (F.col("id") % 1000).cast("string"),
            "company_id": F.col("id"),
            "transaction_amount": F.hash("id"),
        }
        skewed_cols = {
            name: F.when(F.col("id") % 3 == 0, value).otherwise(uniform_cols[name])
            for name, value in hot_values.items()
        }
        row = company_row(2, Q1, 5) | uniform_cols | skewed_cols
        columns = [
            F.lit(row[field.name]).cast(field.dataType).alias(field.name)
            for field in SCHEMAS["company_data"]
        ]
        df = spark.range(0, ROWS, numPartitions=16).select(columns)
        df.write.mode("append").parquet(table_path(data_dir, "company_data"))
        settings(LARGE_CLUSTER_SETTINGS | {"spark.sql.files.maxPartitionBytes": "4m"})
        return Snapshot(spark, data_dir)

    return build_snapshot


def test_restatement_flagging_spreads_hot_key_across_partitions(skewed):
    fact_df = company_valuation_fact(
        skewed(fund_name="0", company_id=0, transaction_amount=5).staged_companies
    )
    assert largest_task_share(fact_df, "is_latest_restatement") < 0.12
    assert fact_df.filter("is_latest_restatement").count() == ROWS * 2 // 3 + 1


def test_company_nav_spreads_skewed_fund_across_partitions(skewed):
    snapshot = skewed(fund_name="0")
    scaled_df = scale_by_commitments(
        snapshot.holdings, snapshot.transactions, snapshot.funds
    )
    assert largest_task_share(scaled_df, "investor_company_nav") < 0.12
    assert (
        largest_task_share(
            allocate_fund_nav(snapshot.holdings, snapshot.fund_nav),
            "investor_company_nav",
        )
        < 0.12
    )


def test_fund_nav_reads_five_columns_and_shuffles_twice(
    spark, small_dir, capsys, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(Snapshot(spark, small_dir).fund_nav, capsys)
    assert "PushedFilters: [In(transaction_type" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5
    assert plan.count("Exchange hashpartitioning") == 2


def test_implied_nav_resolves_restatements_once(spark, small_dir, capsys, settings):
    settings(LARGE_CLUSTER_SETTINGS)
    snapshot = Snapshot(spark, small_dir)
    plan = get_final_plan(
        allocate_fund_nav(snapshot.holdings, snapshot.fund_nav), capsys
    )
    assert "ReusedExchange" in plan and plan.count("FileScan") == 2


def test_top_exposure_shares_use_report_date_total_across_buckets(spark):
    exposure_df = spark.range(1, 5001).select(
        F.lit(Q1).alias("report_date"),
        F.col("id").alias("company_id"),
        F.lit("Company").alias("company_name"),
        F.lit(1).alias("fund_count"),
        F.least("id", F.lit(4999)).alias("exposure"),
    )
    total = sum(range(5001)) - 1
    expected = [
        (1, 4999, 4999 / total),
        (2, 5000, 4999 / total),
        (3, 4998, 4998 / total),
    ]
    assert (
        values(
            rank_top_exposures(exposure_df, 3), "exposure_rank", "company_id", "share"
        )
        == expected
    )


def test_holdings_are_never_the_broadcast_side(spark, small_dir, capsys):
    snapshot = Snapshot(spark, small_dir)
    plan = get_final_plan(
        scale_by_commitments(snapshot.holdings, snapshot.transactions, snapshot.funds),
        capsys,
    )
    assert "LeftOuter" in re.search(r"Join .*_lookup_report_date.*", plan)[0]
