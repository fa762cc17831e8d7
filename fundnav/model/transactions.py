"""Restatement handling: the two transaction facts, and the deduplicated records used by all downstream models.

The row with the highest ``transaction_index`` is a transaction's current version. Ties are broken by highest amount
and then by lowest company name, so results do not depend on row order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.domain import (
    CALL,
    COMMITMENT,
    COMPANY_FIGURE_KEY,
    COMPANY_GRAIN,
    DISTRIBUTION,
    FUND_DATE_KEY,
    FUND_FIGURE_KEY,
    FUND_GRAIN,
    HOLDING_KEY,
    HOLDING_DATE_KEY,
    VALUATION,
)
from fundnav.functions.keys import surrogate_key
from fundnav.functions.money import TOTAL_TYPE, zero_if_null
from fundnav.functions.nulls import all_not_null
from fundnav.operators.skew import SkewProfile, aggregate_by_key
from fundnav.operators.timeline import ordered_window
from fundnav.operators.versions import (
    flag_top_ranked,
    rank_by_highest,
    deduplicate_by_rank,
    rank_by_lowest,
)


def is_type(*types: str) -> Column:
    return F.col("transaction_type").isin(*types)


def amount_if_type(*types: str) -> Column:
    """Return the amount if the transaction type is one of ``types``, otherwise null."""
    return F.when(is_type(*types), F.col("transaction_amount"))


def fund_precedence() -> list[Column]:
    return rank_by_highest("transaction_index", "transaction_amount")


def company_precedence() -> list[Column]:
    return fund_precedence() + rank_by_lowest("company_name")


def fund_transaction_fact(staged_funds: DataFrame) -> DataFrame:
    """Build the fund transaction fact: all versions, with the current one flagged and one measure per type.

    Filter on ``is_latest_restatement`` before summing. ``reported_nav`` is a semi-additive balance and must not be
    summed across dates.
    """
    versions = staged_funds.drop("fund_size", "fund_strategy", "country", "region")
    return flag_top_ranked(
        versions,
        FUND_FIGURE_KEY,
        fund_precedence(),
        "is_latest_restatement",
        ["fund_name"],
    ).select(
        surrogate_key(*FUND_GRAIN).alias("fund_transaction_key"),
        surrogate_key("fund_name").alias("fund_key"),
        "fund_name",
        "transaction_date_key",
        "transaction_date",
        "transaction_type",
        "transaction_index",
        "is_latest_restatement",
        "transaction_amount",
        amount_if_type(COMMITMENT).alias("commitment_amount"),
        amount_if_type(CALL).alias("call_amount"),
        amount_if_type(DISTRIBUTION).alias("distribution_amount"),
        amount_if_type(VALUATION).alias("reported_nav"),
    )


def company_valuation_fact(staged_companies: DataFrame) -> DataFrame:
    """Build the company valuation fact: all versions, with the current one flagged.

    Values are gross, covering the holding fund's entire stake. They must be scaled to the investor's share
    before being summed across funds. Rows are clustered by fund, so aggregating by fund and date shuffles very
    little data, and the names and keys repeated in every report compress well.
    """
    versions = staged_companies.drop("sector", "country", "region")
    return flag_top_ranked(
        versions,
        COMPANY_FIGURE_KEY,
        company_precedence(),
        "is_latest_restatement",
        ["fund_name"],
    ).select(
        surrogate_key(*COMPANY_GRAIN).alias("company_transaction_key"),
        surrogate_key("fund_name").alias("fund_key"),
        surrogate_key("company_id").alias("company_key"),
        "fund_name",
        "company_id",
        "company_name",
        "transaction_date_key",
        "transaction_date",
        "transaction_type",
        "transaction_index",
        "is_latest_restatement",
        F.col("transaction_amount").alias("gross_holding_value"),
        amount_if_type(VALUATION).alias("reported_value"),
    )


def current_transactions(fund_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the index and amount of the current version of each fund transaction, per ``group_cols`` group."""
    versions = fund_df.select(*group_cols, *FUND_GRAIN, "transaction_amount")
    return deduplicate_by_rank(
        versions, [*group_cols, *FUND_FIGURE_KEY], fund_precedence()
    )


def filter_complete_figures(transactions: DataFrame, *types: str) -> DataFrame:
    """Return the transactions of the given types that have a non-null fund, date and amount."""
    columns = [*FUND_FIGURE_KEY, "transaction_amount"]
    return transactions.filter(is_type(*types) & all_not_null(*columns)).select(columns)


def compute_total_commitments(fund_df: DataFrame) -> DataFrame:
    """Return ``commitment_amount`` per non-null fund name with a commitment row. Null amounts count as zero."""
    commitments = fund_df.filter(is_type(COMMITMENT) & all_not_null("fund_name"))
    total = zero_if_null(F.sum("transaction_amount")).cast(TOTAL_TYPE)
    return commitments.groupBy("fund_name").agg(total.alias("commitment_amount"))


def get_holding_versions(
    company_df: DataFrame, *extra_cols: str, amount: str = "transaction_amount"
) -> DataFrame:
    """Return the valuations with a non-null fund and date, as ``report_date`` and ``company_valuation``."""
    return (
        company_df.filter(is_type(VALUATION))
        .select(
            *HOLDING_KEY,
            F.col("transaction_date").alias("report_date"),
            F.col(amount).alias("company_valuation"),
            *extra_cols,
        )
        .filter(all_not_null(*FUND_DATE_KEY))
    )


class HoldingScan(NamedTuple):
    """Valuations read directly from files, so that a consumer can sample them cheaply and choose its own partitioning.

    ``ranking`` orders the versions for deduplication; without it, all rows are treated as current. ``heat`` is an
    optional precomputed skew profile that avoids sampling again.
    """

    rows: DataFrame
    ranking: list[Column] | None = None
    heat: SkewProfile | None = None

    def current(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the current versions in ``df``, a subset of ``rows``. ``keys`` must group by fund, company and date."""
        return (
            deduplicate_by_rank(df, keys, self.ranking).drop("transaction_index")
            if self.ranking
            else df
        )


def scan_holdings(company_df: DataFrame, *attributes: str) -> HoldingScan:
    """Return the equivalent of ``current_holdings`` as a ``HoldingScan``, with deduplication deferred."""
    ranking = rank_by_highest(
        "transaction_index", "company_valuation"
    ) + rank_by_lowest(*attributes)
    return HoldingScan(
        get_holding_versions(company_df, "transaction_index", *attributes), ranking
    )


def current_holdings(company_df: DataFrame, *attributes: str) -> DataFrame:
    """Return the current valuation per fund, company and date. Null company ids are grouped as one company.

    The ``attributes``, such as the name, come from the top-ranked row. They only break ties between equal values,
    so jobs that do not output them can skip reading those columns. Rows are colocated by fund, except for hot keys.
    """
    scan = scan_holdings(company_df, *attributes)
    return aggregate_by_key(
        scan.rows, ["fund_name"], lambda df: scan.current(df, HOLDING_DATE_KEY)
    )


def build_report_calendar(holdings: DataFrame) -> DataFrame:
    """Return the dates on which each fund reports holdings, with their ``previous_date`` and ``next_date``."""
    date_window = ordered_window(["fund_name"], "report_date")
    return (
        holdings.select(FUND_DATE_KEY)
        .distinct()
        .withColumns(
            {
                "previous_date": F.lag("report_date").over(date_window),
                "next_date": F.lead("report_date").over(date_window),
            }
        )
    )
