"""Invariants that must hold for any input, checked against the messy test tables."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundnav.history.reported_nav import company_nav_as_known_at
from fundnav.model.company_nav import allocate_fund_nav, scale_by_commitments
from fundnav.model.snapshot import Snapshot
from fundnav.quality.gaps import holding_row_coverage
from fundnav.reports.exposure import ROLLUP_LEVELS, exposure_rollup
from fundnav.reports.ownership import ownership_history
from tests.compare import assert_matches_sql, assert_same_rows, values
from tests.messy import EXTRACT_TIMES, generate_messy_tables
from tests.rows import add_rows


@pytest.fixture
def snapshot(spark, messy_dir) -> Snapshot:
    return Snapshot(spark, messy_dir)


def method_1(snapshot):
    return scale_by_commitments(
        snapshot.holdings, snapshot.transactions, snapshot.funds
    )


def method_2(snapshot):
    return allocate_fund_nav(snapshot.holdings, snapshot.fund_nav)


def test_nav_is_invariant_to_row_order_duplicates_and_superseded_versions(
    spark, tables
):
    raw_tables = {
        name: rows
        for name, rows in generate_messy_tables(seed=3).items()
        if name.endswith("_data")
    }
    baseline_dir = tables(**raw_tables)
    noisy_dir = tables()
    for name, rows in raw_tables.items():
        versioned_rows = [row for row in rows if row["transaction_index"] is not None]
        noisy_rows = rows * 2 + [
            row | {"transaction_index": -99, "transaction_amount": 10**12}
            for row in versioned_rows
        ]
        random.Random(0).shuffle(noisy_rows)
        for part in range(3):
            add_rows(noisy_dir, name, noisy_rows[part::3])
    for method in (method_1, method_2):
        assert_same_rows(
            method(Snapshot(spark, noisy_dir)), method(Snapshot(spark, baseline_dir))
        )


def test_implied_company_navs_sum_to_fund_nav(snapshot):
    fund_totals = (
        method_2(snapshot)
        .filter(F.col("total_company_valuation") != 0)
        .groupBy("fund_name", "report_date", "fund_nav")
        .agg(
            F.sum("investor_company_nav").alias("total"), F.count("*").alias("holdings")
        )
        .collect()
    )
    assert fund_totals and all(
        abs(row.total - row.fund_nav) <= row.holdings * Decimal("0.0000005")
        for row in fund_totals
    )


def test_coverage_counts_reconcile_with_source_and_both_methods(
    spark, messy_dir, snapshot
):
    outcome_counts = Counter()
    for outcome, row_count in values(
        holding_row_coverage(spark, messy_dir), "outcome", "row_count"
    ):
        outcome_counts[outcome] += row_count
    assert outcome_counts.total() == snapshot.company_data.count()
    scaled_holdings_df = (
        method_1(snapshot).select("fund_name", "company_id", "report_date").distinct()
    )
    assert (
        outcome_counts["both_methods"] + outcome_counts["method_1_only"]
        == scaled_holdings_df.count()
    )
    assert (
        outcome_counts["both_methods"] + outcome_counts["method_2_only"]
        == method_2(snapshot).count()
    )


def test_each_rollup_level_sums_to_total(spark, messy_dir):
    sums_by_date = defaultdict(Counter)
    for report_date, level, exposure in values(
        exposure_rollup(spark, messy_dir), "report_date", "level", "exposure"
    ):
        sums_by_date[report_date][level] += exposure
    assert sums_by_date and all(
        dict(levels) == dict.fromkeys(ROLLUP_LEVELS, levels["total"])
        for levels in sums_by_date.values()
    )


def test_company_nav_uses_commitments_from_matching_ownership_period(
    spark, messy_dir, snapshot
):
    periods_df = ownership_history(spark, messy_dir).withColumnRenamed(
        "cumulative_commitment_amount", "in_period"
    )
    joined_df = (
        method_1(snapshot)
        .join(periods_df, "fund_name")
        .filter(
            "report_date >= valid_from AND (valid_to IS NULL OR report_date < valid_to)"
        )
    )
    amounts = values(joined_df, "cumulative_commitment_amount", "in_period")
    assert amounts and all(actual == expected for actual, expected in amounts)


def test_point_in_time_company_nav_matches_report_on_single_extract(spark, tables):
    messy_tables = generate_messy_tables(seed=3)
    as_of_df = company_nav_as_known_at(
        spark, tables(**messy_tables), as_of_date=date(2024, 9, 29)
    )
    extract_tables = {
        f"{entity}_data": [
            row
            for row in messy_tables[f"{entity}_extracts"]
            if row["extracted_at"] == EXTRACT_TIMES[2]
        ]
        for entity in ("fund", "company")
    }
    assert_matches_sql(as_of_df, "report_method_comparison", tables(**extract_tables))
