"""Fund NAV: the latest valuation plus subsequent calls and distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fundnav.domain import CASHFLOW_TYPES, FUND_DATE_KEY, NAV_TYPES, VALUATION
from fundnav.functions.dates import date_key
from fundnav.functions.keys import surrogate_key
from fundnav.functions.money import TOTAL_TYPE, zero_if_null
from fundnav.functions.nulls import all_not_null
from fundnav.model.transactions import amount_if_type, is_type
from fundnav.operators.timeline import cumulative_window


def roll_forward(
    transactions: DataFrame, *group_cols: str, total_type: DecimalType = TOTAL_TYPE
) -> DataFrame:
    """Compute each fund's NAV on every date with a valuation or cashflow, starting at its first valuation.

    ``transactions`` must contain only current versions, so a fund has at most three rows per day and its window
    size is bounded by the number of dates. Each valuation is forward-filled together with the running cashflow
    total before its date; subtracting that from the current running total gives the cashflows since the valuation.
    A new valuation therefore supersedes all earlier cashflows, while same-day cashflows are added to it.

    Commitments are excluded from NAV, and distributions are negative in the input. Null dates sort last.
    """
    fund_keys = [*group_cols, "fund_name"]
    running_window = cumulative_window(fund_keys, F.asc_nulls_last("report_date"))
    daily_totals = (
        transactions.filter(is_type(*NAV_TYPES))
        .repartition(*fund_keys)
        .groupBy(*fund_keys, F.col("transaction_date").alias("report_date"))
        .agg(
            F.max(amount_if_type(VALUATION)).alias("valuation"),
            zero_if_null(F.sum(amount_if_type(*CASHFLOW_TYPES)))
            .cast(total_type)
            .alias("flow"),
        )
        .withColumn("flow_to_date", F.sum("flow").over(running_window))
    )
    valuation_struct = F.when(
        F.col("valuation").isNotNull(),
        F.struct("report_date", "valuation", "flow", "flow_to_date"),
    )
    flows_since_valuation = (
        F.col("flow_to_date") - F.col("anchor.flow_to_date") + F.col("anchor.flow")
    )
    return (
        daily_totals.withColumn(
            "anchor", F.last(valuation_struct, ignorenulls=True).over(running_window)
        )
        .filter(F.col("anchor").isNotNull())
        .select(
            *fund_keys,
            "report_date",
            F.col("anchor.report_date").alias("valuation_date"),
            F.col("anchor.valuation").alias("valuation_amount"),
            F.col("anchor.flow").alias("same_day_cashflow"),
            flows_since_valuation.cast(total_type).alias("cashflows_since_valuation"),
            (F.col("anchor.valuation") + flows_since_valuation)
            .cast(total_type)
            .alias("nav"),
        )
    )


def build_fund_nav_fact(fund_nav: DataFrame) -> DataFrame:
    """Build the fact table from the output of ``roll_forward``, adding surrogate and date keys."""
    return fund_nav.select(
        surrogate_key(*FUND_DATE_KEY).alias("fund_nav_key"),
        surrogate_key("fund_name").alias("fund_key"),
        "fund_name",
        date_key("report_date").alias("report_date_key"),
        "report_date",
        "valuation_date",
        "valuation_amount",
        "cashflows_since_valuation",
        "nav",
    )


def get_nav_by_fund_date(fund_nav: DataFrame) -> DataFrame:
    """Return the NAV as ``fund_nav`` for each non-null fund and date. Null join keys never match a holding."""
    return fund_nav.filter(all_not_null(*FUND_DATE_KEY)).select(
        *FUND_DATE_KEY, F.col("nav").alias("fund_nav")
    )
