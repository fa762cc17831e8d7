"""The investor's look-through exposure by company, sector and region across all funds.

Values are scaled to the investor's share of each fund before aggregation, and are never summed across dates.
The jobs read the warehouse marts if they exist, and otherwise fall back to the raw snapshots.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundnav.domain import FUND_DATE_KEY, UNKNOWN
from fundnav.functions.dates import is_quarter_end
from fundnav.functions.money import TOTAL_TYPE, pro_rata, ratio, sum_if
from fundnav.functions.nulls import all_not_null
from fundnav.model.dimensions import (
    company_profiles,
    get_plug_ids,
    filter_real_companies,
)
from fundnav.model.fund_nav import get_nav_by_fund_date
from fundnav.operators.joins import join_lookup
from fundnav.operators.subtotals import with_subtotals
from fundnav.operators.timeline import ordered_window, cumulative_window
from fundnav.reports.marts import Model, load_report_model
from fundnav.session import materialize

ROLLUP_LEVELS = {
    "total": [],
    "sector": ["sector"],
    "region": ["region"],
    "region_country": ["region", "country"],
    "sector_region": ["sector", "region"],
}

_RANKING_BUCKETS = 256


def exposure_by_company(company_nav: DataFrame) -> DataFrame:
    """Sum Method 1 NAV by company and date, with total, unscaled and pre-commitment fund counts."""
    return company_nav.groupBy("company_id", "report_date").agg(
        F.min("company_name").alias("company_name"),
        F.sum("investor_company_nav").alias("exposure"),
        F.count("*").alias("fund_count"),
        F.count_if(F.isnull("investor_company_nav")).alias("unscaled_fund_count"),
        F.count_if("is_pre_commitment_valuation").alias("pre_commitment_fund_count"),
    )


def rank_top_exposures(exposure: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` positive exposures per quarter end, with their share of total positive exposure.

    Companies are first ranked within hash buckets, so only each bucket's top rows reach the single task per date.
    The date total is summed from the subtotal on each bucket's first row, so the input is scanned only once.
    """
    rank_order = [F.desc("exposure"), "company_id"]
    date_keys = ["report_date"]
    bucket_keys = ["report_date", "bucket"]
    ranked_df = (
        exposure.filter(is_quarter_end("report_date") & (F.col("exposure") > 0))
        .withColumn("bucket", F.pmod(F.xxhash64("company_id"), F.lit(_RANKING_BUCKETS)))
        .withColumn(
            "bucket_rank", F.row_number().over(ordered_window(bucket_keys, *rank_order))
        )
        .withColumn("subtotal", F.sum("exposure").over(Window.partitionBy(bucket_keys)))
        .filter(F.col("bucket_rank") <= count)
        .withColumn(
            "exposure_rank", F.row_number().over(ordered_window(date_keys, *rank_order))
        )
        .withColumn(
            "total",
            F.sum(F.when(F.col("bucket_rank") == 1, F.col("subtotal"))).over(
                Window.partitionBy(date_keys)
            ),
        )
    )
    return ranked_df.filter(F.col("exposure_rank") <= count).select(
        "report_date",
        "exposure_rank",
        "company_id",
        "company_name",
        "fund_count",
        "exposure",
        ratio("exposure", "total").alias("share"),
        ratio(
            F.sum("exposure").over(cumulative_window(["report_date"], "exposure_rank")),
            "total",
        ).alias("cumulative_share"),
    )


def roll_up_exposure(company_nav: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate quarter-end NAV, excluding plugs, at each of ``ROLLUP_LEVELS``, with its share of the date's total.

    NAV is pre-aggregated per company, so each level can count companies without a distinct count.
    """
    company_totals = (
        company_nav.filter(is_quarter_end("report_date"))
        .groupBy("report_date", "company_id")
        .agg(F.sum("investor_company_nav").alias("value"))
        .filter(all_not_null("value"))
    )
    companies = join_lookup(
        company_totals,
        profiles.filter(~F.col("is_plug")).fillna(UNKNOWN),
        ["company_id"],
    )
    measures = [F.sum("value").alias("exposure"), F.count("*").alias("company_count")]
    rollup_df = materialize(
        with_subtotals(companies, ["report_date"], ROLLUP_LEVELS, measures)
    )
    date_totals = rollup_df.filter(F.col("level") == "total").select(
        "report_date", F.col("exposure").alias("total")
    )
    return (
        join_lookup(rollup_df, date_totals, ["report_date"])
        .withColumn("share", ratio("exposure", "total"))
        .drop("total")
    )


def compute_plug_shares(
    holdings: DataFrame, fund_nav: DataFrame, plug_ids: DataFrame
) -> DataFrame:
    """Compute the plug's share of gross valuation per fund and report date, and its pro rata share of fund NAV."""
    flagged_holdings = join_lookup(
        holdings, plug_ids.withColumn("is_plug", F.lit(True)), ["company_id"], "left"
    )
    report_totals = flagged_holdings.groupBy(FUND_DATE_KEY).agg(
        F.sum("company_valuation").cast(TOTAL_TYPE).alias("total_company_valuation"),
        sum_if(F.col("is_plug"), "company_valuation")
        .cast(TOTAL_TYPE)
        .alias("plug_valuation"),
    )
    return report_totals.join(
        get_nav_by_fund_date(fund_nav), FUND_DATE_KEY, "left"
    ).withColumns(
        {
            "plug_share": ratio("plug_valuation", "total_company_valuation"),
            "plug_nav": pro_rata(
                "plug_valuation", "fund_nav", "total_company_valuation"
            ),
        }
    )


def get_company_exposure(model: Model) -> DataFrame:
    return filter_real_companies(
        exposure_by_company(model.unambiguous_company_nav), model.companies
    )


def company_exposure(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the investor's exposure to each company, excluding plugs, across all funds that hold it.

    Funds with conflicting attributes are excluded to avoid double counting.
    """
    return get_company_exposure(load_report_model(spark, data_dir, warehouse_dir))


def top_exposures(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Rank the largest single-company exposures at each quarter end, with their share of the portfolio."""
    return rank_top_exposures(company_exposure(spark, data_dir, warehouse_dir), count)


def exposure_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Break down quarter-end look-through NAV by sector, region and country, with subtotals."""
    model = load_report_model(spark, data_dir, warehouse_dir)
    return roll_up_exposure(model.implied_nav_values, company_profiles(model.companies))


def plug_exposure(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each fund's balancing plug share, which is excluded from look-through exposure."""
    model = load_report_model(spark, data_dir, warehouse_dir)
    return compute_plug_shares(
        model.holding_values, model.fund_nav, get_plug_ids(model.companies)
    )
