"""Detect conflicting, orphaned and implausible fund and company records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.functions.money import TOTAL_TYPE, zero_if_null
from fundnav.functions.nulls import all_not_null
from fundnav.functions.text import lower_ascii
from fundnav.model.dimensions import (
    COMPANY_ATTRIBUTES,
    FUND_ATTRIBUTES,
    activity_date_aggregates,
)
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import compute_total_commitments
from fundnav.operators.joins import join_lookup


def count_conflicting_names(company_rows: DataFrame) -> DataFrame:
    """Return the company IDs that have multiple names, with ``distinct_name_count``. Null IDs form one group."""
    counts = company_rows.groupBy("company_id").agg(
        F.count_distinct("company_name").alias("distinct_name_count")
    )
    return counts.filter(F.col("distinct_name_count") > 1)


def count_conflicting_ids(company_rows: DataFrame) -> DataFrame:
    """Return the company names shared by multiple IDs, with ``distinct_id_count``."""
    by_name = company_rows.filter(all_not_null("company_name")).groupBy("company_name")
    return by_name.agg(
        F.count_distinct("company_id").alias("distinct_id_count")
    ).filter(F.col("distinct_id_count") > 1)


def list_conflicting_names(company_rows: DataFrame) -> DataFrame:
    """Like ``count_conflicting_names``, but also return the names, which are deduplicated before being collected."""
    names = (
        company_rows.select("company_id", "company_name")
        .filter(all_not_null("company_name"))
        .distinct()
    )
    names_by_id = names.groupBy("company_id").agg(
        F.count("*").alias("distinct_name_count"),
        F.sort_array(F.collect_list("company_name")).alias("company_names"),
    )
    return names_by_id.filter(F.col("distinct_name_count") > 1)


def find_attribute_conflicts(
    df: DataFrame, entity_key: str, attributes: list[str]
) -> DataFrame:
    """Return each attribute for which an entity has multiple values, counting null as a value.

    ``dissenting_rows`` counts the rows that differ from the most frequent value: a few suggest a data entry error,
    many a real change. Rows are aggregated to distinct attribute combinations before unpivoting.
    """
    variants = (
        df.filter(all_not_null(entity_key)).groupBy(entity_key, *attributes).count()
    )
    string_variants = variants.withColumns(
        {name: F.col(name).cast("string") for name in attributes}
    )
    return (
        string_variants.unpivot([entity_key, "count"], attributes, "attribute", "value")
        .groupBy(entity_key, "attribute", "value")
        .agg(F.sum("count").alias("rows"))
        .groupBy(entity_key, "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.max("rows")).alias("dissenting_rows"),
        )
        .filter(F.col("value_count") > 1)
    )


def find_orphan_funds(fund_rows: DataFrame, company_rows: DataFrame) -> DataFrame:
    """Return the fund names that appear only in company rows, each with its likely match among the known funds.

    A known name is suggested if it differs only in leading or trailing spaces and ASCII letter case.
    """
    fund_names = (
        fund_rows.select("fund_name").filter(all_not_null("fund_name")).distinct()
    )
    normalized_name = lower_ascii(F.trim("fund_name")).alias("loose_name")
    suggestions = fund_names.groupBy(normalized_name).agg(
        F.min("fund_name").alias("likely_fund_name")
    )
    referenced_funds = company_rows.groupBy("fund_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("company_id").alias("company_count"),
        *activity_date_aggregates()
    )
    orphans = referenced_funds.join(fund_names, "fund_name", "anti").select(
        "*", normalized_name
    )
    return join_lookup(orphans, suggestions, ["loose_name"], "left").drop("loose_name")


def find_implausible_ownership(
    staged_funds: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each fund and size for which current commitments imply undefined, non-positive or at least 100% ownership."""
    sizes = (
        staged_funds.select("fund_name", "fund_size")
        .filter(all_not_null("fund_name"))
        .distinct()
    )
    size = F.col("fund_size")
    committed = F.col("commitment_amount")
    problem = (
        F.when(size.isNull(), "missing_size")
        .when(size <= 0, "zero_or_negative_size")
        .when(committed <= 0, "no_commitment")
        .when(committed >= size, "whole_fund_or_more")
    )
    return (
        join_lookup(
            sizes, compute_total_commitments(transactions), ["fund_name"], "left"
        )
        .withColumn("commitment_amount", zero_if_null(committed).cast(TOTAL_TYPE))
        .withColumn("problem", problem)
        .filter(all_not_null("problem"))
    )


def assert_duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the company IDs that have more than one name."""
    return list_conflicting_names(Snapshot(spark, data_dir).company_data)


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain failed uniqueness checks by listing the conflicting attributes of each fund and company."""
    snapshot = Snapshot(spark, data_dir)
    funds = find_attribute_conflicts(
        snapshot.staged_funds, "fund_name", FUND_ATTRIBUTES
    )
    companies = find_attribute_conflicts(
        snapshot.staged_companies, "company_id", COMPANY_ATTRIBUTES
    )
    conflicts = funds.withColumn("dimension", F.lit("dim_fund")).unionByName(
        companies.withColumn("dimension", F.lit("dim_company")),
        allowMissingColumns=True,
    )
    return conflicts.select(
        "dimension",
        "fund_name",
        "company_id",
        "attribute",
        "value_count",
        "row_count",
        "dissenting_rows",
    )


def orphan_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the funds that report companies but are not in the fund snapshot, so company NAV drops them."""
    snapshot = Snapshot(spark, data_dir)
    return find_orphan_funds(snapshot.fund_data, snapshot.company_data)


def implausible_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the funds whose size or commitment makes ownership undefined or at least 100%."""
    snapshot = Snapshot(spark, data_dir)
    return find_implausible_ownership(snapshot.staged_funds, snapshot.transactions)
