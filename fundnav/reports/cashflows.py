"""Investor cashflow reports: quarterly flows, NAV bridge, capital accounts and IRR."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.defaults import STATEMENT_DATE
from fundnav.domain import (
    CALL,
    CASHFLOW_TYPES,
    COMMITMENT,
    DISTRIBUTION,
    EARLIEST_DATE,
    FUND_TRANSACTION_TYPES,
    NAV_TYPES,
    VALUATION,
)
from fundnav.functions.dates import quarter_label
from fundnav.functions.money import GRAND_TOTAL_TYPE, TOTAL_TYPE, ratio, sum_if
from fundnav.functions.nulls import all_not_null
from fundnav.functions.returns import internal_rate_of_return
from fundnav.model.dimensions import get_fund_strategies
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import amount_if_type, filter_complete_figures, is_type
from fundnav.operators.timeline import ordered_window, cumulative_window
from fundnav.session import spread


def _sum_by_type(transaction_type: str) -> Column:
    return sum_if(is_type(transaction_type), "transaction_amount")


def closing_navs(fund_nav: DataFrame, as_of_date: date) -> DataFrame:
    """Return each fund's latest ``nav`` on or before ``as_of_date``, excluding null fund names."""
    nav_to_date = fund_nav.filter(
        all_not_null("fund_name") & (F.col("report_date") <= F.lit(as_of_date))
    )
    return nav_to_date.groupBy("fund_name").agg(
        F.max_by("nav", "report_date").alias("nav")
    )


def cashflows_by_quarter(transactions: DataFrame, strategies: DataFrame) -> DataFrame:
    """Aggregate commitments, calls and distributions by strategy and quarter, with year-to-date net cashflow."""
    ytd_window = cumulative_window(["fund_strategy", "year"], "quarter")
    return (
        filter_complete_figures(transactions, COMMITMENT, *CASHFLOW_TYPES)
        .join(strategies, "fund_name")
        .groupBy(
            "fund_strategy", F.trunc("transaction_date", "quarter").alias("quarter")
        )
        .agg(
            F.count_distinct("fund_name").alias("fund_count"),
            _sum_by_type(COMMITMENT).alias("commitments"),
            _sum_by_type(CALL).alias("calls"),
            _sum_by_type(DISTRIBUTION).alias("distributions"),
        )
        .withColumns(
            {
                "year": F.year("quarter"),
                "net_cashflow": F.col("calls") + F.col("distributions"),
            }
        )
        .select(
            "fund_strategy",
            quarter_label("quarter").alias("calendar_quarter_label"),
            "fund_count",
            *[
                F.col(name).cast(GRAND_TOTAL_TYPE)
                for name in ("commitments", "calls", "distributions", "net_cashflow")
            ],
            F.sum("net_cashflow")
            .over(ytd_window)
            .cast(GRAND_TOTAL_TYPE)
            .alias("net_cashflow_ytd"),
        )
    )


def build_valuation_bridge(transactions: DataFrame) -> DataFrame:
    """Decompose each valuation into the previous valuation, calls, distributions and a residual ``revaluation``.

    A cashflow on a valuation date belongs to the period starting on that date, consistent with fund NAV.
    """
    valuation_first_window = cumulative_window(
        ["fund_name"], "transaction_date", ~is_type(VALUATION)
    )
    period_window = ordered_window(["fund_name"], "opening_date")
    rolled_forward_value = (
        F.col("opening_valuation") + F.col("calls") + F.col("distributions")
    )
    return (
        filter_complete_figures(transactions, *NAV_TYPES)
        .withColumn(
            "opening_date",
            F.max(F.when(is_type(VALUATION), F.col("transaction_date"))).over(
                valuation_first_window
            ),
        )
        .filter(all_not_null("opening_date"))
        .groupBy("fund_name", "opening_date")
        .agg(
            F.max(amount_if_type(VALUATION)).alias("opening_valuation"),
            _sum_by_type(CALL).cast(TOTAL_TYPE).alias("calls"),
            _sum_by_type(DISTRIBUTION).cast(TOTAL_TYPE).alias("distributions"),
        )
        .withColumn("closing_date", F.lead("opening_date").over(period_window))
        .withColumn(
            "closing_valuation", F.lead("opening_valuation").over(period_window)
        )
        .filter(all_not_null("closing_date"))
        .select(
            "fund_name",
            "closing_date",
            "opening_date",
            "opening_valuation",
            "calls",
            "distributions",
            (F.col("closing_valuation") - rolled_forward_value)
            .cast(GRAND_TOTAL_TYPE)
            .alias("revaluation"),
            "closing_valuation",
        )
    )


def compute_capital_accounts(
    transactions: DataFrame, fund_nav: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute committed, paid-in, distributed and unfunded capital, NAV and TVPI per fund as of ``as_of_date``."""
    accounts = (
        filter_complete_figures(transactions, *FUND_TRANSACTION_TYPES)
        .filter(F.col("transaction_date") <= F.lit(as_of_date))
        .groupBy("fund_name")
        .agg(
            _sum_by_type(COMMITMENT).cast(TOTAL_TYPE).alias("committed"),
            _sum_by_type(CALL).cast(TOTAL_TYPE).alias("paid_in"),
            (-_sum_by_type(DISTRIBUTION)).cast(TOTAL_TYPE).alias("distributed"),
        )
        .withColumn(
            "unfunded", (F.col("committed") - F.col("paid_in")).cast(GRAND_TOTAL_TYPE)
        )
    )
    value_multiple = F.when(
        F.col("paid_in") > 0, ratio(F.col("distributed") + F.col("nav"), "paid_in")
    )
    return accounts.join(
        closing_navs(fund_nav, as_of_date), "fund_name", "left"
    ).withColumn("value_multiple", value_multiple)


def compute_fund_irr(
    transactions: DataFrame, fund_nav: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute each fund's internal rate of return through ``as_of_date``, using its NAV then as the terminal value.

    Cashflows are netted per day before ``collect_list``, which bounds each array by the number of days since 1990.
    """
    cashflows = (
        filter_complete_figures(transactions, *CASHFLOW_TYPES)
        .filter(F.col("transaction_date").between(EARLIEST_DATE, as_of_date))
        .repartition("fund_name")
        .groupBy(
            "fund_name", F.datediff(F.lit(as_of_date), "transaction_date").alias("days")
        )
        .agg(
            F.count("*").alias("count"),
            (-F.sum("transaction_amount")).cast("double").alias("amount"),
        )
        .groupBy("fund_name")
        .agg(
            F.sum("count").alias("cashflow_count"),
            F.sort_array(F.collect_list(F.struct("days", "amount"))).alias("flows"),
        )
    )
    irr = internal_rate_of_return(F.col("flows"), F.col("nav").cast("double"))
    funds = (
        closing_navs(fund_nav, as_of_date)
        .join(cashflows, "fund_name", "left")
        .fillna({"cashflow_count": 0})
    )
    return spread(funds).select(
        "fund_name",
        "cashflow_count",
        F.col("nav").alias("closing_nav"),
        F.round(irr, 10).alias("irr"),
    )


def quarterly_cashflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commitments, calls and distributions by strategy and quarter, with year-to-date net flow."""
    snapshot = Snapshot(spark, data_dir)
    return cashflows_by_quarter(
        snapshot.transactions, get_fund_strategies(snapshot.staged_funds)
    )


def nav_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each new fund valuation as the previous one plus calls, distributions and revaluation."""
    return build_valuation_bridge(Snapshot(spark, data_dir).transactions)


def capital_accounts(
    spark: SparkSession, data_dir: str, statement_date: date = STATEMENT_DATE
) -> DataFrame:
    """Report each fund's capital account: committed, paid in, distributed, unfunded, NAV and value multiple."""
    snapshot = Snapshot(spark, data_dir)
    return compute_capital_accounts(
        snapshot.transactions, snapshot.fund_nav, statement_date
    )


def fund_irr(
    spark: SparkSession, data_dir: str, statement_date: date = STATEMENT_DATE
) -> DataFrame:
    """Compute each fund's internal rate of return from the investor's dated cashflows and closing NAV."""
    snapshot = Snapshot(spark, data_dir)
    return compute_fund_irr(snapshot.transactions, snapshot.fund_nav, statement_date)
