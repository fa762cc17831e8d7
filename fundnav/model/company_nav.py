"""Company NAV: gross valuations scaled to the investor's share, by two methods.

Method 1 derives ownership from commitments, so its total can be reconciled with the fund's NAV. Method 2
implies ownership from that NAV, so it always reconciles and cannot detect a reconciliation break.

Both compute a small lookup table of scaling terms per fund and date, then join it to the holdings once. Holdings
passed as a ``HoldingScan`` are deduplicated, aggregated and joined with a single shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundnav.domain import COMMITMENT, FUND_DATE_KEY, HOLDING_DATE_KEY
from fundnav.functions.dates import date_key
from fundnav.functions.keys import surrogate_key
from fundnav.functions.money import TOTAL_TYPE, pro_rata, ratio
from fundnav.functions.nulls import all_not_null
from fundnav.model.fund_nav import get_nav_by_fund_date
from fundnav.model.transactions import HoldingScan, is_type
from fundnav.operators.joins import (
    DATE_BUCKET,
    join_lookup,
    join_colocated,
    with_date_bucket,
)
from fundnav.operators.skew import profile_skew, route_by_skew
from fundnav.operators.timeline import total_as_of

Holdings = DataFrame | HoldingScan
_JoinFunction = Callable[[DataFrame, DataFrame], DataFrame]

_FUND_BUCKET_KEYS = ["fund_name", DATE_BUCKET]


def with_cumulative_commitments(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``cumulative_commitment_amount``: the sum of the fund's current commitments through ``report_date``."""
    total_col = "cumulative_commitment_amount"
    commitments = transactions.filter(is_type(COMMITMENT)).select(
        "fund_name",
        F.col("transaction_date").alias("report_date"),
        F.col("transaction_amount").alias(total_col),
    )
    totals = total_as_of(
        df,
        commitments.filter(all_not_null(*FUND_DATE_KEY)),
        ["fund_name"],
        "report_date",
        total_col,
    )
    return totals.withColumn(total_col, F.col(total_col).cast(TOTAL_TYPE))


def with_terms(holdings: DataFrame, terms: DataFrame) -> DataFrame:
    """Join holdings to ``terms`` on fund and date, keeping a fund's consecutive reports colocated."""
    return join_lookup(holdings, terms, FUND_DATE_KEY, day="report_date")


def _join_terms_colocated(holdings: DataFrame, terms: DataFrame) -> DataFrame:
    return join_colocated(holdings, terms, _FUND_BUCKET_KEYS, "report_date")


def with_skew_profile(scan: HoldingScan) -> HoldingScan:
    """Eagerly sample the holdings for skew, so that both methods can reuse the same profile."""
    return scan._replace(
        heat=profile_skew(with_date_bucket(scan.rows, "report_date"), _FUND_BUCKET_KEYS)
    )


def _join_scan(
    scan: HoldingScan,
    terms: DataFrame,
    sort_cols: list[str],
    colocated_join: _JoinFunction,
    skew_join: _JoinFunction,
) -> DataFrame:
    """Partition by fund and date bucket, deduplicate in ``sort_cols`` order and apply ``colocated_join``.

    Buckets too large for one task use the equivalent ``skew_join``, which can split them across tasks.
    """
    dedup_keys = [*_FUND_BUCKET_KEYS, *sort_cols]
    return route_by_skew(
        with_date_bucket(scan.rows, "report_date"),
        _FUND_BUCKET_KEYS,
        ordinary=lambda df, lookup: colocated_join(
            scan.current(df, dedup_keys), lookup
        ).drop(DATE_BUCKET),
        hot=lambda df, lookup: skew_join(
            scan.current(df.drop(DATE_BUCKET), HOLDING_DATE_KEY),
            lookup.drop(DATE_BUCKET),
        ),
        lookups=[with_date_bucket(terms, "report_date")],
        heat=scan.heat,
    )


def compute_commitment_terms(
    holdings: DataFrame, transactions: DataFrame, funds: DataFrame
) -> DataFrame:
    """Return cumulative commitments and fund size for each row of ``funds`` and each date it has holdings."""
    fund_dates = with_cumulative_commitments(
        holdings.select(FUND_DATE_KEY).distinct(), transactions
    )
    return fund_dates.join(funds.select("fund_name", "fund_size"), "fund_name")


def commitment_value() -> Column:
    return pro_rata("company_valuation", "cumulative_commitment_amount", "fund_size")


def scale_by_commitments(
    holdings: Holdings, transactions: DataFrame, funds: DataFrame
) -> DataFrame:
    """Method 1: multiply each valuation by the cumulative commitments as of its date, divided by fund size.

    Holdings of unknown funds are dropped, and those of a fund with several rows in ``funds`` are duplicated.
    Valuations before the first commitment are kept with a NAV of 0 and flagged.
    """
    if isinstance(holdings, HoldingScan):
        terms = compute_commitment_terms(holdings.rows, transactions, funds)
        joined = _join_scan(
            holdings,
            terms,
            ["company_id", "report_date"],
            _join_terms_colocated,
            with_terms,
        )
    else:
        joined = with_terms(
            holdings, compute_commitment_terms(holdings, transactions, funds)
        )
    return joined.withColumns(
        {
            "ownership_pct": ratio("cumulative_commitment_amount", "fund_size"),
            "investor_company_nav": commitment_value(),
            "is_pre_commitment_valuation": F.col("cumulative_commitment_amount") == 0,
        }
    )


def compute_gross_totals(holdings: DataFrame) -> DataFrame:
    """Return ``total_company_valuation`` per fund and date, including the plug; null if all values are null."""
    return holdings.groupBy(FUND_DATE_KEY).agg(
        F.sum("company_valuation").alias("total_company_valuation")
    )


def compute_implied_terms(holdings: DataFrame, fund_nav: DataFrame) -> DataFrame:
    """Return fund NAV and gross total, in the same decimal type, for each fund and date that has both."""
    total = F.col("total_company_valuation").cast(fund_nav.schema["nav"].dataType)
    terms = compute_gross_totals(holdings).join(
        get_nav_by_fund_date(fund_nav), FUND_DATE_KEY
    )
    return terms.withColumn("total_company_valuation", total)


def implied_value() -> Column:
    return pro_rata("company_valuation", "fund_nav", "total_company_valuation")


def _join_implied_terms(holdings: DataFrame, fund_nav: DataFrame) -> DataFrame:
    return with_terms(holdings, compute_implied_terms(holdings, fund_nav))


def _join_implied_terms_colocated(
    holdings: DataFrame, fund_nav: DataFrame
) -> DataFrame:
    total_col = "total_company_valuation"
    report_window = Window.partitionBy(*_FUND_BUCKET_KEYS, "report_date")
    with_totals = holdings.withColumn(
        total_col, F.sum("company_valuation").over(report_window)
    )
    joined = _join_terms_colocated(
        with_totals, with_date_bucket(get_nav_by_fund_date(fund_nav), "report_date")
    )
    return joined.withColumn(
        total_col, F.col(total_col).cast(fund_nav.schema["nav"].dataType)
    )


def allocate_fund_nav(holdings: Holdings, fund_nav: DataFrame) -> DataFrame:
    """Method 2: allocate the fund's NAV pro rata to the gross valuations of the same date.

    Holdings on dates without a fund NAV are dropped. Rounding remainders are not redistributed.
    """
    if isinstance(holdings, HoldingScan):
        sort_cols = ["report_date", "company_id"]
        joined = _join_scan(
            holdings,
            fund_nav,
            sort_cols,
            _join_implied_terms_colocated,
            _join_implied_terms,
        )
    else:
        joined = _join_implied_terms(holdings, fund_nav)
    return joined.withColumns(
        {
            "ownership_pct": ratio("fund_nav", "total_company_valuation"),
            "investor_company_nav": implied_value(),
        }
    )


def _build_holding_fact(holdings: DataFrame, *measures: str) -> DataFrame:
    return holdings.select(
        surrogate_key(*HOLDING_DATE_KEY).alias("company_nav_key"),
        surrogate_key("fund_name").alias("fund_key"),
        surrogate_key("company_id").alias("company_key"),
        "fund_name",
        "company_id",
        "company_name",
        date_key("report_date").alias("report_date_key"),
        "report_date",
        *measures,
    )


def build_company_nav_fact(scaled: DataFrame) -> DataFrame:
    """Build the fact table from the output of ``scale_by_commitments``, adding surrogate and date keys."""
    return _build_holding_fact(
        scaled,
        "fund_size",
        "cumulative_commitment_amount",
        "ownership_pct",
        "company_valuation",
        "investor_company_nav",
        "is_pre_commitment_valuation",
    )


def build_implied_nav_fact(allocated: DataFrame) -> DataFrame:
    """Build the fact table from the output of ``allocate_fund_nav``, adding surrogate and date keys."""
    return _build_holding_fact(
        allocated,
        "fund_nav",
        "total_company_valuation",
        "ownership_pct",
        "company_valuation",
        "investor_company_nav",
    )
