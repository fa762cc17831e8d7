"""Point-in-time NAV as originally reported, and how current figures differ from it.

If ``warehouse_dir`` contains archived or landed extracts, the jobs read only the required extract dates from it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundnav.defaults import AUDIT_DATES
from fundnav.domain import FUND_DATE_KEY
from fundnav.functions.dates import utc_date
from fundnav.functions.money import GRAND_TOTAL_TYPE
from fundnav.functions.nulls import all_not_null
from fundnav.model.dimensions import get_fund_variants
from fundnav.model.fund_nav import roll_forward
from fundnav.model.staging import stage_companies, stage_funds
from fundnav.model.transactions import current_holdings, current_transactions
from fundnav.plans.archive import update_archive
from fundnav.reports.methods import compare_methods, build_ownership_terms
from fundnav.sources.extracts import (
    EXTRACT_TABLES,
    Extracts,
    timestamp_literal,
    latest_extract_as_of,
    open_extracts,
)
from fundnav.sources.tables import read_table


def _compute_nav(fund_rows: DataFrame, *group_cols: str) -> DataFrame:
    staged = stage_funds(fund_rows, group_cols).filter(
        all_not_null("fund_name", "transaction_date")
    )
    return roll_forward(current_transactions(staged, *group_cols), *group_cols)


def replay_fund_nav(fund_extracts: Extracts, as_of_dates: Sequence[date]) -> DataFrame:
    """Recompute fund NAV for each as-of date, using only the latest extract available on that date.

    Rows missing from that extract stay deleted and later restatements are ignored. NAV is computed once per
    extract, even if several dates resolve to it.
    """
    extract_by_date = {
        day: latest_extract_as_of(fund_extracts.sizes, day) for day in as_of_dates
    }
    matched_dates = F.array(
        *[
            F.when(F.col("extracted_at") == timestamp_literal(ts), day)
            for day, ts in extract_by_date.items()
        ]
    )
    as_of_date = F.explode(F.array_compact(matched_dates.cast("array<date>"))).alias(
        "as_of_date"
    )
    nav = _compute_nav(fund_extracts.rows(*extract_by_date.values()), "extracted_at")
    return nav.select(
        as_of_date, *FUND_DATE_KEY, "extracted_at", "valuation_date", "nav"
    )


def replay_company_nav(
    fund_extracts: Extracts, company_extracts: Extracts, as_of_date: date
) -> DataFrame:
    """Compare both ownership methods using the latest fund and company extracts available on ``as_of_date``."""

    def read_as_of(extracts: Extracts) -> DataFrame:
        return extracts.rows(latest_extract_as_of(extracts.sizes, as_of_date))

    staged_funds = stage_funds(read_as_of(fund_extracts))
    transactions = current_transactions(staged_funds)
    holdings = current_holdings(
        stage_companies(read_as_of(company_extracts)), "company_name"
    )
    terms = build_ownership_terms(
        holdings,
        transactions,
        get_fund_variants(staged_funds),
        roll_forward(transactions),
    )
    return compare_methods(holdings, terms)


def find_nav_revisions(fund_data: DataFrame, fund_extracts: Extracts) -> DataFrame:
    """Find NAV differences between the snapshot and the latest extract, for the funds and dates that extract covers."""
    latest_extract = max(fund_extracts.sizes, default=None)
    reported_through = utc_date(timestamp_literal(latest_extract))
    reported = _compute_nav(fund_extracts.rows(latest_extract))
    joined = reported.select(*FUND_DATE_KEY, F.col("nav").alias("reported_nav")).join(
        _compute_nav(fund_data).select(
            *FUND_DATE_KEY, F.col("nav").alias("current_nav")
        ),
        FUND_DATE_KEY,
        "full",
    )
    status = (
        F.when(F.isnull("current_nav"), "withdrawn")
        .when(F.isnull("reported_nav"), "added")
        .otherwise("revised")
    )
    return (
        joined.withColumn(
            "was_reported",
            F.count("reported_nav").over(Window.partitionBy("fund_name")) > 0,
        )
        .filter(F.col("was_reported") & (F.col("report_date") <= reported_through))
        .filter(~F.col("reported_nav").eqNullSafe(F.col("current_nav")))
        .withColumn(
            "difference",
            (F.col("current_nav") - F.col("reported_nav")).cast(GRAND_TOTAL_TYPE),
        )
        .withColumn("status", status)
        .drop("was_reported")
    )


def nav_as_known_at(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: Sequence[date] = AUDIT_DATES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reproduce fund NAV as it was reported at past dates, from the retained extracts."""
    return replay_fund_nav(
        open_extracts(spark, data_dir, "fund_extracts", warehouse_dir), as_of_dates
    )


def archived_nav_as_known_at(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: Sequence[date] = AUDIT_DATES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Archive new extracts and reproduce past fund NAV from the archive, which is retained longer than the source files."""
    return nav_as_known_at(
        spark,
        data_dir,
        as_of_dates,
        update_archive(spark, data_dir, warehouse_dir).root,
    )


def company_nav_as_known_at(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = AUDIT_DATES[-1],
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reproduce company NAV by both methods as it was reported at a past date, from the retained extracts."""
    extracts = [
        open_extracts(spark, data_dir, table, warehouse_dir) for table in EXTRACT_TABLES
    ]
    return replay_company_nav(*extracts, as_of_date)


def published_nav_revisions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every fund NAV that was added, withdrawn or revised since the last retained extract."""
    extracts = open_extracts(spark, data_dir, "fund_extracts", warehouse_dir)
    return find_nav_revisions(read_table(spark, data_dir, "fund_data"), extracts)
