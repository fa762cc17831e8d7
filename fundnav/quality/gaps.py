"""Completeness checks for data that is missing or silently excluded by the NAV models."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.defaults import STATEMENT_DATE
from fundnav.domain import (
    CASHFLOW_TYPES,
    COMMITMENT,
    EARLIEST_DATE,
    FUND_DATE_KEY,
    HOLDING_KEY,
    HOLDING_DATE_KEY,
    TOLERANCE,
    VALUATION,
)
from fundnav.functions.dates import quarter_end, quarter_index
from fundnav.functions.money import TOTAL_TYPE, pro_rata
from fundnav.functions.nulls import all_not_null
from fundnav.model.company_nav import compute_gross_totals, with_cumulative_commitments
from fundnav.model.dimensions import get_unambiguous_funds
from fundnav.model.fund_nav import get_nav_by_fund_date
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import (
    amount_if_type,
    filter_complete_figures,
    build_report_calendar,
)
from fundnav.operators.joins import join_lookup
from fundnav.operators.skew import route_by_skew
from fundnav.operators.timeline import ordered_window
from fundnav.session import ZSTD_PARQUET_OPTIONS, materialize


def find_unvalued_quarters(transactions: DataFrame, last_due: date) -> DataFrame:
    """Return each range of quarters without a valuation, from a fund's first valued quarter through ``last_due``.

    Gaps are derived from the adjacent valued quarters, so no date spine is needed.
    """
    gap_start_col = "first_missing_quarter_end"
    gap_end_col = "last_missing_quarter_end"
    next_valued_quarter = F.lead("quarter").over(
        ordered_window(["fund_name"], "quarter")
    )
    return (
        filter_complete_figures(transactions, VALUATION)
        .filter(F.col("transaction_date").between(EARLIEST_DATE, last_due))
        .repartition("fund_name")
        .groupBy("fund_name", quarter_end("transaction_date").alias("quarter"))
        .agg(F.max_by("transaction_amount", "transaction_date").alias("last_valuation"))
        .withColumns(
            {
                gap_start_col: quarter_end("quarter", 1),
                gap_end_col: F.coalesce(
                    quarter_end(next_valued_quarter, -1), quarter_end(F.lit(last_due))
                ),
                "is_open": next_valued_quarter.isNull(),
            }
        )
        .withColumn(
            "quarters_missing",
            quarter_index(gap_end_col) - quarter_index(gap_start_col) + 1,
        )
        .filter(F.col("quarters_missing") > 0)
        .select(
            "fund_name",
            gap_start_col,
            gap_end_col,
            "quarters_missing",
            "is_open",
            "last_valuation",
        )
    )


def find_unanchored_cashflows(transactions: DataFrame) -> DataFrame:
    """Return the calls and distributions that precede their fund's first valuation or whose fund has no valuation."""
    first_valuations = (
        filter_complete_figures(transactions, VALUATION)
        .groupBy("fund_name")
        .agg(F.min("transaction_date").alias("first_valuation_date"))
    )
    return (
        join_lookup(
            filter_complete_figures(transactions, *CASHFLOW_TYPES),
            first_valuations,
            ["fund_name"],
            "left",
        )
        .withColumn(
            "days_early", F.datediff("first_valuation_date", "transaction_date")
        )
        .filter(F.isnull("days_early") | (F.col("days_early") > 0))
    )


def find_pre_commitment_reports(
    holdings: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Summarize, per known fund, the company reports that method 1 values at 0 because cumulative commitments are 0."""
    reports = holdings.groupBy(FUND_DATE_KEY).agg(F.count("*").alias("holdings"))
    first_commitment = F.min(
        F.when(amount_if_type(COMMITMENT) != 0, F.col("transaction_date"))
    )
    return (
        with_cumulative_commitments(reports, transactions)
        .filter(F.col("cumulative_commitment_amount") == 0)
        .groupBy("fund_name")
        .agg(
            F.count("*").alias("report_count"),
            F.sum("holdings").alias("valuation_count"),
            F.min("report_date").alias("first_report_date"),
            F.max("report_date").alias("last_report_date"),
        )
        .join(
            transactions.groupBy("fund_name").agg(
                first_commitment.alias("first_commitment_date")
            ),
            "fund_name",
        )
    )


def find_mistyped_years(
    holdings: DataFrame,
    transactions: DataFrame,
    funds: DataFrame,
    fund_nav: DataFrame,
    tolerance: Decimal,
) -> DataFrame:
    """Return company reports with no fund NAV that match a NAV exactly one year earlier or later that has no report."""
    totals = compute_gross_totals(holdings).withColumn(
        "total_company_valuation", F.col("total_company_valuation").cast(TOTAL_TYPE)
    )
    navs = get_nav_by_fund_date(fund_nav)
    adjacent_year_dates = F.explode(
        F.array(F.add_months("filed_date", -12), F.add_months("filed_date", 12))
    )
    candidates = (
        totals.filter(all_not_null("total_company_valuation"))
        .join(navs, FUND_DATE_KEY, "anti")
        .withColumnRenamed("report_date", "filed_date")
        .withColumn("report_date", adjacent_year_dates)
        .filter(F.dayofmonth("report_date") == F.dayofmonth("filed_date"))
        .join(navs.filter(F.col("fund_nav") != 0), FUND_DATE_KEY)
        .join(holdings.select(FUND_DATE_KEY).distinct(), FUND_DATE_KEY, "anti")
    )
    scaled_total = pro_rata(
        "total_company_valuation", "cumulative_commitment_amount", "fund_size"
    )
    return (
        with_cumulative_commitments(candidates, transactions)
        .join(get_unambiguous_funds(funds).filter(F.col("fund_size") > 0), "fund_name")
        .select(
            "fund_name",
            "filed_date",
            F.col("report_date").alias("likely_date"),
            "total_company_valuation",
            scaled_total.alias("scaled_total"),
            "fund_nav",
        )
        .filter(F.abs(F.col("scaled_total") - F.col("fund_nav")) <= tolerance)
    )


def find_omitted_holdings(holdings: DataFrame) -> DataFrame:
    """Return the companies missing from one fund report but present in both the previous and the next report.

    Each pair of consecutive valuations of a holding is joined to its fund's report calendar and matches only if exactly
    one report lies in between. For funds that are not hot keys, reports are ranked first, so only pairs that skip one
    rank are shuffled again. ``holdings`` is scanned several times, so it should be materialized.
    """
    identified_holdings = holdings.filter(all_not_null("company_id"))
    holding_window = ordered_window(HOLDING_KEY, "report_date")

    def pair_consecutive_valuations(df: DataFrame, *extra_columns: Column) -> DataFrame:
        return df.select(
            *HOLDING_KEY,
            F.col("report_date").alias("previous_date"),
            F.lead("report_date").over(holding_window).alias("next_date"),
            F.col("company_valuation").alias("previous_valuation"),
            F.lead("company_valuation").over(holding_window).alias("next_valuation"),
            *extra_columns,
        )

    def find_single_report_gaps(df: DataFrame) -> DataFrame:
        ranked = df.withColumn(
            "report", F.dense_rank().over(ordered_window(["fund_name"], "report_date"))
        )
        rank_diff = F.lead("report").over(holding_window) - F.col("report")
        return (
            pair_consecutive_valuations(ranked, rank_diff.alias("step"))
            .filter(F.col("step") == 2)
            .drop("step")
        )

    pairs = route_by_skew(
        identified_holdings,
        ["fund_name"],
        ordinary=find_single_report_gaps,
        hot=pair_consecutive_valuations,
    )
    join_keys = ["fund_name", "previous_date", "next_date"]
    return join_lookup(
        pairs.filter(all_not_null("next_date")),
        build_report_calendar(identified_holdings),
        join_keys,
    ).select(
        *HOLDING_DATE_KEY,
        "previous_date",
        "next_date",
        "previous_valuation",
        "next_valuation",
    )


def compute_holding_coverage(
    company_rows: DataFrame, fund_rows: DataFrame, fund_nav: DataFrame
) -> DataFrame:
    """Count each fund's company rows by the NAV methods that use them, or by the reason they are excluded.

    Each fund, company and date has one current row and the rest are superseded, so counts are sufficient and versions
    do not need to be ranked.
    """
    exclusion_reason = F.when(
        ~F.col("transaction_type").eqNullSafe(VALUATION), "not_a_valuation"
    ).when(F.isnull("fund_name") | F.isnull("transaction_date"), "missing_key")
    counts_by_date = (
        company_rows.groupBy(
            *HOLDING_KEY,
            F.col("transaction_date").alias("report_date"),
            exclusion_reason.alias("unusable"),
        )
        .count()
        .groupBy(*FUND_DATE_KEY, "unusable")
        .agg(
            F.count("*").alias("current"), F.sum(F.col("count") - 1).alias("superseded")
        )
    )
    known_funds = fund_rows.select(
        "fund_name", F.lit(True).alias("method_1")
    ).distinct()
    nav_dates = fund_nav.select(*FUND_DATE_KEY, F.lit(True).alias("method_2"))
    coverage = (
        F.when(F.col("method_1") & F.col("method_2"), "both_methods")
        .when(F.col("method_1"), "method_1_only")
        .when(F.col("method_2"), "method_2_only")
        .otherwise("neither_method")
    )
    outcomes = F.array(
        F.struct(
            F.coalesce("unusable", coverage).alias("outcome"),
            F.col("current").alias("rows"),
        ),
        F.struct(
            F.coalesce("unusable", F.lit("superseded")).alias("outcome"),
            F.col("superseded").alias("rows"),
        ),
    )
    return (
        counts_by_date.join(nav_dates, FUND_DATE_KEY, "left")
        .join(known_funds, "fund_name", "left")
        .select("fund_name", F.inline(outcomes))
        .filter(F.col("rows") > 0)
        .groupBy("fund_name", "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )


def missing_valuation_quarters(
    spark: SparkSession, data_dir: str, last_due: date = STATEMENT_DATE
) -> DataFrame:
    """List the ranges of quarters in which a fund reported no valuation, including funds that stopped reporting."""
    return find_unvalued_quarters(Snapshot(spark, data_dir).transactions, last_due)


def unanchored_cashflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cashflows that fund NAV drops because no valuation precedes them."""
    return find_unanchored_cashflows(Snapshot(spark, data_dir).transactions)


def pre_commitment_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the funds that report holdings before any commitment, which suggests a late or missing booking."""
    snapshot = Snapshot(spark, data_dir)
    return find_pre_commitment_reports(snapshot.holding_values, snapshot.transactions)


def mistyped_year_candidates(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """List the company reports that were probably filed under the wrong year, without correcting them."""
    snapshot = Snapshot(spark, data_dir)
    return find_mistyped_years(
        snapshot.holding_values,
        snapshot.transactions,
        snapshot.funds,
        snapshot.fund_nav,
        tolerance,
    )


def omitted_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies omitted from a single report, which inflates the implied ownership of the others."""
    return find_omitted_holdings(
        materialize(Snapshot(spark, data_dir).holding_values, **ZSTD_PARQUET_OPTIONS)
    )


def holding_row_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each fund's raw company rows by the NAV methods that use them, or by the reason they are excluded."""
    snapshot = Snapshot(spark, data_dir)
    return compute_holding_coverage(
        snapshot.company_data, snapshot.fund_data, snapshot.fund_nav
    )
