"""Reconcile each fund's NAV against the sum of its commitment-scaled holdings, and analyse the breaks.

A reconciliation has one row per fund and date, so per-fund window partitions are bounded by the number of dates.
The jobs read the warehouse marts if they exist, and fall back to the raw snapshots otherwise.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import FUND_DATE_KEY, TOLERANCE
from fundnav.functions.money import SCALED_TYPE
from fundnav.model.fund_nav import get_nav_by_fund_date
from fundnav.operators.timeline import ordered_window, cumulative_window
from fundnav.reports.marts import Model, load_report_model
from fundnav.sources.warehouse import overwrite_table


def reconcile(
    fund_nav: DataFrame, company_nav: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compute ``residual`` (fund NAV minus total company NAV) and a status for every fund and date in either input."""
    company_totals = company_nav.groupBy(FUND_DATE_KEY).agg(
        F.count("*").alias("company_rows"),
        F.sum("investor_company_nav").alias("company_nav_total"),
    )
    status = (
        F.when(F.col("company_rows") == 0, "fund only")
        .when(F.isnull("fund_nav"), "companies only")
        .when(F.abs("residual") <= tolerance, "agrees")
        .otherwise("differs")
    )
    return (
        get_nav_by_fund_date(fund_nav)
        .join(company_totals, FUND_DATE_KEY, "full")
        .fillna({"company_rows": 0})
        .withColumn(
            "residual",
            (F.col("fund_nav") - F.col("company_nav_total")).cast(SCALED_TYPE),
        )
        .withColumn("status", status)
    )


def _select_residuals(reconciliation: DataFrame) -> DataFrame:
    return reconciliation.select(*FUND_DATE_KEY, "residual").filter(
        F.isnotnull("residual")
    )


def compute_residual_trends(
    reconciliation: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare each residual with the fund's previous one, and count the consecutive dates on which it widened."""
    date_window = ordered_window(["fund_name"], "report_date")
    running_window = cumulative_window(["fund_name"], "report_date")
    is_widening = F.abs("residual") - F.abs("previous_residual") > tolerance
    last_non_widening_position = F.max(
        F.when(~F.col("is_widening"), F.col("position"))
    ).over(running_window)
    return (
        _select_residuals(reconciliation)
        .withColumns(
            {
                "previous_date": F.lag("report_date").over(date_window),
                "previous_residual": F.lag("residual").over(date_window),
                "position": F.row_number().over(date_window).cast("long"),
            }
        )
        .withColumn("residual_change", F.col("residual") - F.col("previous_residual"))
        .withColumn("is_widening", is_widening.eqNullSafe(True))
        .withColumn("widening_streak", F.col("position") - last_non_widening_position)
        .drop("position")
    )


def group_consecutive_breaks(
    reconciliation: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return one row per run of consecutive breaks (gaps and islands), with its peak residual and resolution date."""
    is_break = F.abs("residual") > tolerance
    peak_sort_key = F.struct(
        (-F.abs("residual")).alias("size"), "report_date", "residual"
    )
    return (
        _select_residuals(reconciliation)
        .withColumns(
            {
                "agreements_so_far": F.count_if(~is_break).over(
                    cumulative_window(["fund_name"], "report_date")
                ),
                "next_date": F.lead("report_date").over(
                    ordered_window(["fund_name"], "report_date")
                ),
            }
        )
        .filter(is_break)
        .groupBy("fund_name", "agreements_so_far")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.count("*").alias("break_count"),
            F.min(peak_sort_key)["report_date"].alias("peak_date"),
            F.min(peak_sort_key)["residual"].alias("peak_residual"),
            F.max_by("next_date", "report_date").alias("resolved_date"),
        )
        .drop("agreements_so_far")
    )


def get_reconciliation(model: Model, tolerance: Decimal = TOLERANCE) -> DataFrame:
    return reconcile(model.fund_nav, model.company_nav_values, tolerance)


def reconcile_nav(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Reconcile each fund's NAV with its commitment-scaled company values, and store the residuals."""
    reconciliation = get_reconciliation(
        load_report_model(spark, data_dir, warehouse_dir), tolerance
    )
    return overwrite_table(reconciliation, "audit/reconciliation", warehouse_dir)


def residual_trend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Store each fund's residual over time, so that widening breaks can be detected early."""
    trend = compute_residual_trends(
        get_reconciliation(
            load_report_model(spark, data_dir, warehouse_dir), tolerance
        ),
        tolerance,
    )
    return overwrite_table(trend, "audit/residual_trend", warehouse_dir)


def break_episodes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Group consecutive reconciliation breaks into episodes, with their length, peak residual and resolution date."""
    return group_consecutive_breaks(
        get_reconciliation(
            load_report_model(spark, data_dir, warehouse_dir), tolerance
        ),
        tolerance,
    )
