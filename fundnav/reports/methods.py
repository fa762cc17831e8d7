"""Comparison of the two ownership methods, plus an extension of method 2 that uses the nearest fund NAV."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.defaults import STATEMENT_DATE
from fundnav.domain import FUND_DATE_KEY, HOLDING_DATE_KEY, TOLERANCE
from fundnav.functions.money import GRAND_TOTAL_TYPE, TOTAL_TYPE, divide
from fundnav.model.company_nav import (
    commitment_value,
    compute_gross_totals,
    implied_value,
    with_cumulative_commitments,
    with_terms,
)
from fundnav.model.fund_nav import get_nav_by_fund_date
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import current_holdings, get_holding_versions
from fundnav.operators.joins import join_lookup
from fundnav.operators.timeline import nearest
from fundnav.reports.marts import Marts, Model, load_report_model
from fundnav.session import materialize

# Values of the ``comparison`` column.
METHOD_1_ONLY = "method 1 only - no fund NAV on this date"
METHOD_2_ONLY = "method 2 only"
AGREES = "agrees"
DIFFERS = "differs"


def _percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio as a percentage.

    Six decimal places in the ratio equal four in the percentage, so the value is rounded only once.
    """
    return (divide(numerator, denominator) * 100).cast("decimal(28,4)")


def _nav_difference() -> Column:
    return F.col("method_2_nav") - F.col("method_1_nav")


def _with_ownership_percentages(terms: DataFrame) -> DataFrame:
    return terms.withColumns(
        {
            "method_1_ownership_pct": _percentage(
                "cumulative_commitment_amount", "fund_size"
            ),
            "method_2_ownership_pct": _percentage(
                "fund_nav", "total_company_valuation"
            ),
        }
    )


def build_ownership_terms(
    holdings: DataFrame, transactions: DataFrame, funds: DataFrame, fund_nav: DataFrame
) -> DataFrame:
    """Return the inputs and ownership percentage of each applicable method, per fund and date.

    Holdings are aggregated once and the result is shared by both methods.
    """
    has_fund = F.col("has_fund")
    has_nav = F.isnotnull("fund_nav")
    fund_dates = (
        with_cumulative_commitments(compute_gross_totals(holdings), transactions)
        .join(
            funds.select("fund_name", "fund_size", F.lit(True).alias("has_fund")),
            "fund_name",
            "left",
        )
        .join(get_nav_by_fund_date(fund_nav), FUND_DATE_KEY, "left")
        .filter(has_fund | has_nav)
    )
    applicable_terms = {
        "cumulative_commitment_amount": F.when(
            has_fund, F.col("cumulative_commitment_amount")
        ),
        "total_company_valuation": F.when(
            has_nav, F.col("total_company_valuation").cast(TOTAL_TYPE)
        ),
    }
    return _with_ownership_percentages(
        fund_dates.withColumns(applicable_terms).drop("has_fund")
    )


def compare_methods(
    holdings: DataFrame, terms: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Value each holding with both methods. ``difference`` is method 2 minus method 1.

    ``terms`` already has the inputs of both methods per fund and date, so holdings need only one join and no
    self-join.
    """
    nav_columns = {"method_1_nav": commitment_value(), "method_2_nav": implied_value()}
    return _label_comparison(
        with_terms(holdings, terms).withColumns(nav_columns), tolerance
    )


def compare_nav_facts(
    company_nav: DataFrame, implied_nav: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Run the same comparison as ``compare_methods`` on the two prebuilt NAV fact tables.

    The join uses the natural key, because the surrogate key would scatter a holding's rows, which repeat the same
    names.
    """
    display_columns = ["fund_name", "company_name", "report_date", "company_valuation"]

    def select_method_columns(
        fact: DataFrame, method: str, *term_columns: str
    ) -> DataFrame:
        nav = F.col("investor_company_nav").alias(f"{method}_nav")
        return fact.select(
            *HOLDING_DATE_KEY,
            F.struct(*display_columns).alias(method),
            nav,
            *term_columns,
        )

    method_1 = select_method_columns(
        company_nav, "method_1", "cumulative_commitment_amount", "fund_size"
    )
    method_2 = select_method_columns(
        implied_nav, "method_2", "fund_nav", "total_company_valuation"
    )
    joined = join_lookup(
        method_1, method_2, HOLDING_DATE_KEY, "full", day="report_date"
    ).drop(*HOLDING_DATE_KEY)
    merged = joined.withColumn("shown", F.coalesce("method_1", "method_2"))
    return _label_comparison(
        _with_ownership_percentages(merged.select("*", "shown.*")), tolerance
    )


def _label_comparison(valued_holdings: DataFrame, tolerance: Decimal) -> DataFrame:
    comparison = (
        F.when(F.isnull("fund_nav"), METHOD_1_ONLY)
        .when(F.isnull("cumulative_commitment_amount"), METHOD_2_ONLY)
        .when(F.abs(_nav_difference()) <= tolerance, AGREES)
        .otherwise(DIFFERS)
    )
    return valued_holdings.select(
        "fund_name",
        "company_name",
        "report_date",
        "company_valuation",
        "method_1_ownership_pct",
        "method_2_ownership_pct",
        "method_1_nav",
        "method_2_nav",
        _nav_difference().cast(GRAND_TOTAL_TYPE).alias("difference"),
        comparison.alias("comparison"),
    )


def sort_exceptions_first(
    comparison: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Sort unmatched holdings first, then those outside tolerance, then the rest, each by fund, date and company.

    Valuation is the tiebreaker, so that a heavily skewed company name can be sorted across several tasks.
    """
    is_unmatched = F.col("comparison").isin(METHOD_1_ONLY, METHOD_2_ONLY)
    priority = (
        F.when(is_unmatched, 0)
        .when(F.abs(_nav_difference()) > tolerance, 1)
        .otherwise(2)
    )
    return comparison.orderBy(
        priority,
        *map(F.asc_nulls_last, [*FUND_DATE_KEY, "company_name", "company_valuation"]),
    )


def summarise_comparison(comparison: DataFrame, totals_date: date) -> DataFrame:
    """Return counts, NAV totals and the maximum absolute difference per comparison label.

    Balances are not additive across dates, so the totals cover only ``totals_date``.
    """
    is_totals_date = F.col("report_date") == F.lit(totals_date)
    fund_date_stats = comparison.groupBy("comparison", *FUND_DATE_KEY).agg(
        F.count("*").alias("rows"),
        F.sum(F.when(is_totals_date, F.col("method_1_nav"))).alias("method_1"),
        F.sum(F.when(is_totals_date, F.col("method_2_nav"))).alias("method_2"),
        F.max(F.abs("difference")).alias("gap"),
    )
    return fund_date_stats.groupBy("comparison").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("fund_name").alias("fund_count"),
        F.count("*").alias("fund_date_count"),
        F.sum("method_1").alias("method_1_total"),
        F.sum("method_2").alias("method_2_total"),
        F.max("gap").alias("max_abs_difference"),
    )


def allocate_nearest_nav(
    staged_companies: DataFrame, fund_nav: DataFrame, max_days: int
) -> DataFrame:
    """Apply method 2 to reports with no same-day fund NAV, using the nearest NAV within ``max_days``.

    Such reports are rare, so the input is filtered to their dates before restatements are resolved.
    """
    navs = get_nav_by_fund_date(fund_nav).withColumn("nav_date", F.col("report_date"))
    report_dates = (
        get_holding_versions(staged_companies).select(FUND_DATE_KEY).distinct()
    )
    nearest_navs = nearest(report_dates, navs, ["fund_name"], "report_date", max_days)
    lagged = materialize(nearest_navs.filter(F.col("nav_date") != F.col("report_date")))
    lagged_keys = lagged.select(
        "fund_name", F.col("report_date").alias("transaction_date")
    )
    holdings = materialize(
        current_holdings(
            join_lookup(staged_companies, lagged_keys, lagged_keys.columns, "semi")
        )
    )
    return join_lookup(
        holdings,
        compute_gross_totals(holdings).join(lagged, FUND_DATE_KEY),
        FUND_DATE_KEY,
    ).select(
        *HOLDING_DATE_KEY,
        "nav_date",
        "fund_nav",
        "company_valuation",
        implied_value().alias("investor_company_nav"),
    )


def _get_ownership_terms(snapshot: Snapshot, holdings: DataFrame) -> DataFrame:
    return build_ownership_terms(
        holdings, snapshot.transactions, snapshot.funds, snapshot.fund_nav
    )


def get_method_comparison(model: Model, tolerance: Decimal = TOLERANCE) -> DataFrame:
    if isinstance(model, Marts):
        return compare_nav_facts(
            model.company_nav_values, model.implied_nav_values, tolerance
        )
    return compare_methods(
        model.holdings, _get_ownership_terms(model, model.holdings), tolerance
    )


def ownership_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each method's ownership percentage per fund and date, and the gap in percentage points.

    Only method 1 is an actual ownership stake. Method 2 is a balancing factor, so a gap indicates a reconciliation
    break rather than a trade.
    """
    snapshot = Snapshot(spark, data_dir)
    return _get_ownership_terms(snapshot, snapshot.holding_values).select(
        *FUND_DATE_KEY,
        "cumulative_commitment_amount",
        "fund_size",
        "method_1_ownership_pct",
        "fund_nav",
        "total_company_valuation",
        "method_2_ownership_pct",
        (F.col("method_2_ownership_pct") - F.col("method_1_ownership_pct")).alias(
            "gap_pct"
        ),
    )


def report_method_comparison(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Compare the two ownership methods for each holding, listing exceptions first.

    Reads the warehouse marts if they exist, and falls back to the raw snapshots otherwise.
    """
    return sort_exceptions_first(
        get_method_comparison(
            load_report_model(spark, data_dir, warehouse_dir), tolerance
        ),
        tolerance,
    )


def method_comparison_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    totals_date: date = STATEMENT_DATE,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Summarise how closely the two ownership methods agree across the portfolio."""
    return summarise_comparison(
        get_method_comparison(
            load_report_model(spark, data_dir, warehouse_dir), tolerance
        ),
        totals_date,
    )


def company_nav_lagged(
    spark: SparkSession, data_dir: str, max_days: int = 7
) -> DataFrame:
    """Compute implied company NAV for holdings dropped by the exact-date join, using the nearest fund NAV."""
    snapshot = Snapshot(spark, data_dir)
    return allocate_nearest_nav(snapshot.staged_companies, snapshot.fund_nav, max_days)
