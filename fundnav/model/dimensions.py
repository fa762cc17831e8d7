"""The fund, company and date dimensions.

An entity with conflicting attributes gets one dimension row per variant. This is deliberate: it makes the
uniqueness checks fail, whereas picking one variant would hide the conflict.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.domain import COMMITMENT, PLUG_NAME, UNKNOWN
from fundnav.functions.dates import date_key, quarter_end, quarter_label, year_end
from fundnav.functions.keys import surrogate_key
from fundnav.functions.money import TOTAL_TYPE, ratio
from fundnav.functions.nulls import all_not_null
from fundnav.functions.text import nullify
from fundnav.model.transactions import amount_if_type
from fundnav.operators.joins import join_lookup, union_all

FUND_ATTRIBUTES = ["fund_size", "fund_strategy", "country", "region"]
COMPANY_ATTRIBUTES = ["company_name", "sector", "country", "region"]

_SATURDAY = 5


def activity_date_aggregates() -> list[Column]:
    """Return aggregate expressions for the first and latest transaction dates."""
    return [
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("latest_transaction_date"),
    ]


def is_plug() -> Column:
    """Return whether the company name is that of the balancing plug; never null."""
    return F.col("company_name").eqNullSafe(PLUG_NAME)


def get_fund_variants(staged_funds: DataFrame) -> DataFrame:
    """Return the distinct attribute sets per non-null fund name: the fund dimension rows without measures."""
    return (
        staged_funds.filter(all_not_null("fund_name"))
        .select("fund_name", *FUND_ATTRIBUTES)
        .distinct()
    )


def fund_dimension(staged_funds: DataFrame) -> DataFrame:
    """Build the fund dimension with attributes, total commitment, current ownership and activity dates.

    The total commitment sums all versions, so a restated commitment is double-counted. Company NAV does not use it.
    """
    activity = staged_funds.groupBy("fund_name").agg(
        F.sum(amount_if_type(COMMITMENT)).cast(TOTAL_TYPE).alias("commitment_amount"),
        *activity_date_aggregates(),
    )
    return join_lookup(get_fund_variants(staged_funds), activity, ["fund_name"]).select(
        surrogate_key("fund_name").alias("fund_key"),
        "fund_name",
        *FUND_ATTRIBUTES,
        "commitment_amount",
        ratio("commitment_amount", "fund_size").alias("ownership_pct"),
        "first_transaction_date",
        "latest_transaction_date",
    )


def company_dimension(staged_companies: DataFrame) -> DataFrame:
    """Build the company dimension across all funds, with a plug flag and the number of funds that ever held each."""
    valid_companies = staged_companies.filter(all_not_null("company_id"))
    variants = valid_companies.select("company_id", *COMPANY_ATTRIBUTES).distinct()
    activity = valid_companies.groupBy("company_id").agg(
        F.count_distinct("fund_name").alias("holding_fund_count"),
        *activity_date_aggregates(),
    )
    return join_lookup(variants, activity, ["company_id"]).select(
        surrogate_key("company_id").alias("company_key"),
        "company_id",
        *COMPANY_ATTRIBUTES,
        is_plug().alias("is_other_assets"),
        "holding_fund_count",
        "first_transaction_date",
        "latest_transaction_date",
    )


def date_dimension(*staged: DataFrame) -> DataFrame:
    """Build a daily date dimension covering the full calendar years spanned by the tables' transaction dates."""
    dates = union_all(df.select("transaction_date") for df in staged)
    date_range = dates.agg(
        F.trunc(F.min("transaction_date"), "year").alias("first"),
        year_end(F.max("transaction_date")).alias("last"),
    )
    days = date_range.select(
        F.explode(F.sequence(F.unix_date("first"), F.unix_date("last"))).alias("number")
    )
    day = F.col("calendar_date")
    return days.select(F.date_from_unix_date("number").alias("calendar_date")).select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("calendar_quarter"),
        F.month(day).alias("calendar_month"),
        F.dayofmonth(day).alias("day_of_month"),
        F.monthname(day).alias("month_name"),
        F.dayname(day).alias("day_name"),
        F.substring_index(day.cast("string"), "-", 2).alias("calendar_month_label"),
        quarter_label(day).alias("calendar_quarter_label"),
        F.trunc(day, "month").alias("month_start_date"),
        F.last_day(day).alias("month_end_date"),
        F.trunc(day, "quarter").alias("quarter_start_date"),
        quarter_end(day).alias("quarter_end_date"),
        F.trunc(day, "year").alias("year_start_date"),
        year_end(day).alias("year_end_date"),
        (day == F.last_day(day)).alias("is_month_end"),
        (day == quarter_end(day)).alias("is_quarter_end"),
        (day == year_end(day)).alias("is_year_end"),
        (F.weekday(day) >= _SATURDAY).alias("is_weekend"),
    )


def get_unambiguous_funds(funds: DataFrame) -> DataFrame:
    """Return the name and size of each fund that has exactly one row in the fund dimension."""
    sizes = funds.groupBy("fund_name").agg(
        F.count("*").alias("variants"), F.max("fund_size").alias("fund_size")
    )
    return sizes.filter(F.col("variants") == 1).drop("variants")


def get_fund_strategies(staged_funds: DataFrame) -> DataFrame:
    """Return one strategy per fund, so that reports count a fund with conflicting attributes only once."""
    strategy = F.coalesce(F.min("fund_strategy"), F.lit(UNKNOWN)).alias("fund_strategy")
    return (
        staged_funds.select("fund_name", "fund_strategy")
        .distinct()
        .groupBy("fund_name")
        .agg(strategy)
    )


def company_profiles(staged_companies: DataFrame) -> DataFrame:
    """Return one row per company id, with its minimum non-empty sector, region and country, and a plug flag."""
    category_cols = ["sector", "region", "country"]
    return (
        staged_companies.filter(all_not_null("company_id"))
        .groupBy("company_id", *category_cols)
        .agg(F.max(is_plug()).alias("is_plug"))
        .groupBy("company_id")
        .agg(
            *[F.min(nullify(F.col(name), [""])).alias(name) for name in category_cols],
            F.max("is_plug").alias("is_plug"),
        )
    )


def get_plug_ids(company_data: DataFrame) -> DataFrame:
    """Return the company ids ever used for the plug. Most funds share one id, but some use their own."""
    return (
        company_data.filter(is_plug() & all_not_null("company_id"))
        .select("company_id")
        .distinct()
    )


def filter_real_companies(df: DataFrame, company_data: DataFrame) -> DataFrame:
    """Return the rows whose ``company_id`` is neither null nor a plug id."""
    return join_lookup(
        df.filter(all_not_null("company_id")),
        get_plug_ids(company_data),
        ["company_id"],
        "anti",
    )
