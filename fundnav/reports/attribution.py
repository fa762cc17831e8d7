"""Root-cause attribution of reconciliation breaks between a fund's NAV and its holdings.

Each break is decomposed into components that sum exactly to its residual:

- ``duplicated_fund``: holdings counted more than once because the fund has conflicting attributes;
- ``stale_fund_size``: ownership computed from the current fund size instead of the point-in-time size;
- ``omitted_holdings``: companies missing from the report but present in the adjacent reports;
- ``timing_lag``: cashflows included in the NAV but not yet in the holdings, a NAV based on an older
  valuation than the holdings, or a commitment booked after the report date;
- ``rounding``: differences explained by rounding company values to whole units;
- ``valuation_scope``: the remainder, such as cash, fees and liabilities not reflected in any holding.
"""

from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import FUND_DATE_KEY, TOLERANCE
from fundnav.functions.money import SCALED_TYPE, zero_if_null, pro_rata
from fundnav.history.dimensions import build_fund_history, with_historic_size
from fundnav.model.company_nav import (
    compute_gross_totals,
    scale_by_commitments,
    with_cumulative_commitments,
)
from fundnav.model.snapshot import Snapshot
from fundnav.quality.gaps import find_omitted_holdings
from fundnav.reports.reconciliation import reconcile
from fundnav.session import ZSTD_PARQUET_OPTIONS, materialize, materialize_all
from fundnav.sources.tables import read_table

CAUSES = [
    "timing_lag",
    "valuation_scope",
    "omitted_holdings",
    "stale_fund_size",
    "duplicated_fund",
    "rounding",
]

# Relative error allowed for an omitted holding, whose value is imputed as the mean of its adjacent valuations.
_ESTIMATE_MARGIN = Decimal("0.15")


def build_break_evidence(
    holdings: DataFrame,
    transactions: DataFrame,
    funds: DataFrame,
    fund_nav: DataFrame,
    fund_history: DataFrame,
    tolerance: Decimal,
) -> DataFrame:
    """Return one row per break, enriched with the fund and report date attributes needed for attribution."""
    reconciled = reconcile(
        fund_nav, scale_by_commitments(holdings, transactions, funds), tolerance
    )
    breaks = materialize(reconciled.filter(F.abs("residual") > tolerance))
    previous_col = "previous_valuation"
    next_col = "next_valuation"
    imputed_value = (
        F.coalesce(previous_col, next_col) + F.coalesce(next_col, previous_col)
    ) / 2
    omitted_totals = (
        find_omitted_holdings(holdings)
        .groupBy(FUND_DATE_KEY)
        .agg(F.round(F.sum(imputed_value)).alias("omitted_value"))
    )
    fund_sizes = funds.groupBy("fund_name").agg(
        F.max("fund_size").alias("fund_size"), F.count("*").alias("variants")
    )
    return (
        with_cumulative_commitments(breaks, transactions)
        .join(fund_sizes, "fund_name")
        .join(compute_gross_totals(holdings), FUND_DATE_KEY)
        .join(
            fund_nav.select(
                *FUND_DATE_KEY, "valuation_date", "cashflows_since_valuation"
            ),
            FUND_DATE_KEY,
        )
        .join(omitted_totals, FUND_DATE_KEY, "left")
        .join(
            with_historic_size(breaks.select(FUND_DATE_KEY), fund_history),
            FUND_DATE_KEY,
            "left",
        )
    )


def _pro_rata_share(gross_amount: Column | str, fund_size: Column) -> Column:
    return zero_if_null(
        pro_rata(gross_amount, "cumulative_commitment_amount", fund_size)
    )


def _best_fit_subset(target: Column, estimate_cols: list[str]) -> Column:
    """Select the subset of estimates whose sum is closest to ``target``, breaking ties by smallest subset.

    The ``rest`` field of the returned struct holds the unexplained remainder.
    """
    candidates = []
    for mask in product([0, 1], repeat=len(estimate_cols)):
        components = [
            F.col(name) if is_selected else F.lit(0).cast(SCALED_TYPE)
            for name, is_selected in zip(estimate_cols, mask)
        ]
        remainder = target - sum(components)
        aliased_components = [
            component.alias(name) for name, component in zip(estimate_cols, components)
        ]
        sort_keys = [F.abs(remainder).alias("miss"), F.lit(sum(mask)).alias("used")]
        candidates.append(
            F.struct(*sort_keys, remainder.alias("rest"), *aliased_components)
        )
    return F.least(*candidates)


def attribute_breaks(evidence: DataFrame, tolerance: Decimal) -> DataFrame:
    """Allocate each residual across ``CAUSES`` and report the largest component as ``main_cause``.

    An estimate is applied only if it brings the residual closer to zero, alone or combined with the others.
    """
    latest_size = F.col("fund_size")
    historic_size = F.when(
        F.col("historic_fund_size") != 0, F.col("historic_fund_size")
    ).otherwise(latest_size)
    deduplicated_nav = _pro_rata_share("total_company_valuation", latest_size)
    estimates_df = evidence.withColumns(
        {
            "duplicated_fund": zero_if_null(
                F.when(
                    F.col("variants") > 1, deduplicated_nav - F.col("company_nav_total")
                )
            ),
            "size": _pro_rata_share("total_company_valuation", historic_size)
            - deduplicated_nav,
            "omitted": _pro_rata_share("omitted_value", historic_size),
            "cashflows": F.col("cashflows_since_valuation").cast(SCALED_TYPE),
            "rounding_limit": F.abs(_pro_rata_share("company_rows", historic_size)) / 2
            + 2 * tolerance,
        }
    ).withColumn(
        "fit",
        _best_fit_subset(
            F.col("residual") - F.col("duplicated_fund"),
            ["size", "omitted", "cashflows"],
        ),
    )

    has_timing_lag = (F.col("valuation_date") < F.col("report_date")) | (
        F.col("cumulative_commitment_amount") == 0
    )
    remainder_cause = (
        F.when(F.col("fit.miss") <= F.col("rounding_limit"), "rounding")
        .when(has_timing_lag, "timing_lag")
        .when(
            F.col("fit.miss") <= F.abs("fit.omitted") * _ESTIMATE_MARGIN,
            "omitted_holdings",
        )
        .otherwise("valuation_scope")
    )
    estimates_by_cause = {
        "timing_lag": F.col("fit.cashflows"),
        "omitted_holdings": F.col("fit.omitted"),
        "stale_fund_size": F.col("fit.size"),
        "duplicated_fund": F.col("duplicated_fund"),
    }

    def build_cause_column(cause: str) -> Column:
        remainder = zero_if_null(
            F.when(F.col("cause_of_rest") == cause, F.col("fit.rest"))
        )
        return (
            (remainder + estimates_by_cause.get(cause, 0))
            .cast(SCALED_TYPE)
            .alias(cause)
        )

    largest_component = F.greatest(
        *[
            F.struct(F.abs(cause).alias("size"), F.lit(cause).alias("cause"))
            for cause in CAUSES
        ]
    )
    return (
        estimates_df.withColumn("cause_of_rest", remainder_cause)
        .select(*FUND_DATE_KEY, "residual", *map(build_cause_column, CAUSES))
        .withColumn("main_cause", largest_component["cause"])
    )


def break_cause_attribution(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Attribute each reconciliation break to its likely causes."""
    snapshot = Snapshot(spark, data_dir)
    holdings, fund_nav = materialize_all(
        snapshot.holding_values, snapshot.fund_nav, **ZSTD_PARQUET_OPTIONS
    )
    fund_history = build_fund_history(read_table(spark, data_dir, "fund_extracts"))
    evidence = build_break_evidence(
        holdings,
        snapshot.transactions,
        snapshot.funds,
        fund_nav,
        fund_history,
        tolerance,
    )
    return attribute_breaks(evidence, tolerance)
