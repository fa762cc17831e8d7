"""NAV time series: per fund, per company, and forward-filled to period ends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.defaults import SERIES_START, SNAPSHOT_DATE
from fundnav.domain import FUND_DATE_KEY
from fundnav.functions.money import (
    GRAND_TOTAL_TYPE,
    RAW_TOTAL_TYPE,
    WHOLE_NUMBER_TYPE,
    pro_rata,
    sum_if,
)
from fundnav.functions.nulls import all_not_null
from fundnav.model.company_nav import allocate_fund_nav
from fundnav.model.dimensions import get_fund_strategies
from fundnav.model.fund_nav import roll_forward
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import current_transactions, scan_holdings
from fundnav.operators.timeline import forward_fill

# Human-readable column headers for the two raw NAV reports.
DISPLAY_HEADERS = {
    "fund_name": "Fund Name",
    "company_name": "Company Name",
    "report_date": "Date",
    "nav": "NAV",
    "fund_nav": "Fund NAV",
    "total_company_valuation": "Sum Company Valuations",
    "ownership_pct": "Ownership",
    "company_valuation": "Company Valuation",
    "company_nav": "Company NAV",
}

_RAW_SCALE_FACTOR = 10_000


def _format_report(
    report: DataFrame, sort_columns: list[str], display_headers: bool
) -> DataFrame:
    sorted_df = report.orderBy([F.asc_nulls_last(name) for name in sort_columns])
    return (
        sorted_df.withColumnsRenamed(DISPLAY_HEADERS) if display_headers else sorted_df
    )


def raw_fund_nav(fund_data: DataFrame) -> DataFrame:
    """Compute fund NAV from raw rows, preserving all four decimal places of the amounts."""
    return roll_forward(
        current_transactions(fund_data), total_type=RAW_TOTAL_TYPE
    ).select(*FUND_DATE_KEY, "nav")


def raw_company_nav(fund_data: DataFrame, company_data: DataFrame) -> DataFrame:
    """Compute company NAV by implied ownership from raw rows, preserving all four decimal places of the amounts."""
    # A product with eight decimal places would be rounded, so scale the valuation and the total to whole numbers.
    scaled_valuation = (F.col("company_valuation") * _RAW_SCALE_FACTOR).cast(
        WHOLE_NUMBER_TYPE
    )
    holdings = scan_holdings(company_data, "company_name")
    return allocate_fund_nav(holdings, raw_fund_nav(fund_data)).select(
        "fund_name",
        "company_name",
        "report_date",
        "fund_nav",
        "total_company_valuation",
        "ownership_pct",
        "company_valuation",
        pro_rata(
            scaled_valuation,
            "fund_nav",
            F.col("total_company_valuation") * _RAW_SCALE_FACTOR,
        ).alias("company_nav"),
    )


def nav_at_period_ends(
    fund_nav: DataFrame, first: date, last: date, period: str
) -> DataFrame:
    """Forward-fill each fund's latest NAV to every ``<period>_end_date``, even after the fund stops reporting."""
    series = fund_nav.filter(all_not_null(*FUND_DATE_KEY)).select(
        *FUND_DATE_KEY, "valuation_date", "nav"
    )
    return forward_fill(
        series, ["fund_name"], "report_date", first, last, period, f"{period}_end_date"
    )


def total_nav_by_strategy(
    fund_nav: DataFrame, strategies: DataFrame, first: date, last: date
) -> DataFrame:
    """Aggregate NAV by quarter end and strategy. NAV is stale if its valuation predates the quarter."""
    is_stale = F.col("valuation_date") < F.trunc("quarter_end_date", "quarter")
    return (
        nav_at_period_ends(fund_nav, first, last, "quarter")
        .join(strategies, "fund_name")
        .groupBy("quarter_end_date", "fund_strategy")
        .agg(
            F.count("*").alias("fund_count"),
            F.sum("nav").cast(GRAND_TOTAL_TYPE).alias("nav"),
            F.count_if(is_stale).alias("stale_fund_count"),
            sum_if(is_stale, "nav").cast(GRAND_TOTAL_TYPE).alias("stale_nav"),
        )
    )


def recompute_nav_excluding_same_day_cashflows(fund_nav: DataFrame) -> DataFrame:
    """Return the ``roll_forward`` rows whose NAV would change if valuations already included same-day cashflows."""
    affected = fund_nav.filter(
        all_not_null(*FUND_DATE_KEY) & (F.col("same_day_cashflow") != 0)
    )
    adjusted_nav = (F.col("nav") - F.col("same_day_cashflow")).cast(
        fund_nav.schema["nav"].dataType
    )
    return affected.select(
        *FUND_DATE_KEY,
        "valuation_date",
        "same_day_cashflow",
        "nav",
        adjusted_nav.alias("nav_if_reflected"),
    )


def report_fund_nav(
    spark: SparkSession, data_dir: str, display_headers: bool = False
) -> DataFrame:
    """Report fund NAV over time from the raw snapshot, sorted by fund and date."""
    return _format_report(
        raw_fund_nav(Snapshot(spark, data_dir).fund_data),
        FUND_DATE_KEY,
        display_headers,
    )


def report_company_nav_implied(
    spark: SparkSession, data_dir: str, display_headers: bool = False
) -> DataFrame:
    """Report company NAV by implied ownership from the raw snapshots, sorted by fund, date and company."""
    snapshot = Snapshot(spark, data_dir)
    report = raw_company_nav(snapshot.fund_data, snapshot.company_data)
    return _format_report(
        report, [*FUND_DATE_KEY, "company_name", "company_valuation"], display_headers
    )


def month_end_fund_nav(
    spark: SparkSession,
    data_dir: str,
    first: date = SERIES_START,
    last: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Forward-fill the sparse fund NAV into a month-end series, with the age of each underlying valuation."""
    return nav_at_period_ends(
        Snapshot(spark, data_dir).fund_nav, first, last, "month"
    ).select(
        "fund_name",
        "month_end_date",
        F.col("report_date").alias("nav_date"),
        "valuation_date",
        F.datediff("month_end_date", "valuation_date").alias("valuation_age_days"),
        "nav",
    )


def quarter_end_portfolio_nav(
    spark: SparkSession,
    data_dir: str,
    first: date = SERIES_START,
    last: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Report total NAV by strategy at each quarter end, and how much of it is based on stale valuations."""
    snapshot = Snapshot(spark, data_dir)
    return total_nav_by_strategy(
        snapshot.fund_nav, get_fund_strategies(snapshot.staged_funds), first, last
    )


def same_day_cashflow_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how NAV changes if valuations are assumed to already include same-day cashflows."""
    return recompute_nav_excluding_same_day_cashflows(
        Snapshot(spark, data_dir).fund_nav
    )
