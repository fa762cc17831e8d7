"""Holdings reports: period-over-period changes, approximate counts and valuation quantiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import (
    FUND_DATE_KEY,
    HOLDING_KEY,
    HOLDING_DATE_KEY,
    UNKNOWN,
    VALUATION,
)
from fundnav.functions.dates import quarter_end
from fundnav.functions.money import zero_if_null
from fundnav.functions.nulls import all_not_null
from fundnav.functions.text import nullify
from fundnav.model.dimensions import company_profiles, is_plug
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import is_type, build_report_calendar
from fundnav.operators.joins import join_lookup
from fundnav.operators.subtotals import with_subtotals

COUNT_LEVELS = {
    "year_sector": ["calendar_year", "sector"],
    "year": ["calendar_year"],
    "sector": ["sector"],
    "total": [],
}
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8% and uses at most 16 kB.
_SKETCH_BITS = 14

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def compute_holding_changes(holdings: DataFrame) -> DataFrame:
    """Compute each company's opening and closing value between a fund's consecutive reports.

    Each valuation is stacked into two rows: the closing value of one period and the opening value of the next.
    Grouping by period then pairs the opening and closing values, which avoids a self-join on the holdings.
    """
    valuations = holdings.filter(all_not_null("company_id", "company_valuation"))
    value = F.col("company_valuation")
    null_value = F.lit(None)
    column_names = ["previous_date", "report_date", "opening_value", "closing_value"]
    closing_row = [F.col("previous_date"), F.col("report_date"), null_value, value]
    opening_row = [F.col("report_date"), F.col("next_date"), value, null_value]
    movement = (
        F.when(F.isnull("opening_value"), "new")
        .when(F.isnull("closing_value"), "dropped")
        .otherwise("held")
    )
    return (
        join_lookup(valuations, build_report_calendar(valuations), FUND_DATE_KEY)
        .select(
            *HOLDING_KEY,
            F.stack(F.lit(2), *closing_row, *opening_row).alias(*column_names),
        )
        .filter(all_not_null("previous_date", "report_date"))
        .groupBy(*HOLDING_DATE_KEY, "previous_date")
        .agg(
            F.max("opening_value").alias("opening_value"),
            F.max("closing_value").alias("closing_value"),
        )
        .withColumns(
            {
                "value_change": zero_if_null("closing_value")
                - zero_if_null("opening_value"),
                "movement": movement,
            }
        )
    )


def estimate_company_counts(staged_companies: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct company and fund counts at each of ``COUNT_LEVELS``.

    HyperLogLog sketches are built once per year and sector, then merged for the subtotals.
    """
    valuations = staged_companies.filter(
        is_type(VALUATION) & ~is_plug() & all_not_null(*HOLDING_KEY, "transaction_date")
    )
    sector = F.coalesce(nullify(F.col("sector"), [""]), F.lit(UNKNOWN))
    sketches = valuations.groupBy(
        F.year("transaction_date").alias("calendar_year"), sector.alias("sector")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("company_id", _SKETCH_BITS).alias("companies"),
        F.hll_sketch_agg(F.xxhash64("fund_name"), _SKETCH_BITS).alias("funds"),
    )
    measures = [
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("company_count"),
        F.hll_sketch_estimate(F.hll_union_agg("funds")).alias("fund_count"),
    ]
    return with_subtotals(sketches, [], COUNT_LEVELS, measures)


def estimate_valuation_quantiles(holdings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Approximate the ``QUANTILES`` of gross valuations by sector and quarter by merging per-task sketches."""
    valuations = holdings.filter(
        ~is_plug() & all_not_null("company_id", "company_valuation")
    )
    approx_quantiles = F.percentile_approx(
        "company_valuation", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_lookup(
            valuations,
            profiles.select("company_id", "sector").fillna(UNKNOWN),
            ["company_id"],
        )
        .groupBy("sector", quarter_end("report_date").alias("quarter_end_date"))
        .agg(F.count("*").alias("valuation_count"), approx_quantiles.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def holding_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each holding changed between a fund's consecutive reports: new, dropped or held."""
    return compute_holding_changes(Snapshot(spark, data_dir).holding_values)


def approx_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many companies and funds report per sector and year, with subtotals, for dashboards."""
    return estimate_company_counts(Snapshot(spark, data_dir).staged_companies)


def approx_valuation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of holding sizes per sector and quarter, as a baseline for new valuations."""
    snapshot = Snapshot(spark, data_dir)
    return estimate_valuation_quantiles(
        snapshot.holdings, company_profiles(snapshot.staged_companies)
    )
