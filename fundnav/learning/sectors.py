"""Impute missing sectors so that exposure by sector is complete.

The features are the words in a company's name and, because funds specialise by industry, the funds that hold it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.defaults import HOLDOUT_START
from fundnav.functions.nulls import all_not_null
from fundnav.functions.text import nullify
from fundnav.model.dimensions import is_plug
from fundnav.model.snapshot import Snapshot
from fundnav.operators.joins import join_lookup
from fundnav.operators.naive_bayes import classify
from fundnav.session import materialize


def build_company_features(company_rows: DataFrame) -> DataFrame:
    """Return distinct (id, feature) rows: one per word in any of a company's names and one per fund holding it."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("company_name", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    features = F.array_append(words, F.concat(F.lit("held by "), "fund_name"))
    features_df = company_rows.select(
        F.col("company_id").alias("id"), F.explode(features).alias("feature")
    )
    return features_df.filter(all_not_null("feature")).distinct()


def impute_sectors(staged_companies: DataFrame, learn_before: date) -> DataFrame:
    """Predict a sector for each non-plug company outside the training set.

    Labelled companies first seen before ``learn_before`` form the training set. Newer ones serve as a holdout set.
    """
    mentions = materialize(
        staged_companies.filter(all_not_null("company_id"))
        .groupBy("company_id", "company_name", "fund_name", "sector")
        .agg(F.min("transaction_date").alias("first_seen"))
    )
    sector = F.min(nullify(F.col("sector"), [""]))
    companies = materialize(
        mentions.groupBy(F.col("company_id").alias("id"))
        .agg(
            sector.alias("known_sector"),
            F.when(F.min("first_seen") < F.lit(learn_before), sector).alias("label"),
            F.max(is_plug()).alias("is_plug"),
        )
        .filter(~F.col("is_plug"))
    )
    # Add a null-feature row so that companies with no name or holder still get a prediction.
    features_df = build_company_features(mentions).unionByName(
        companies.filter(F.isnull("label")).select("id"), True
    )
    examples = materialize(
        join_lookup(features_df, companies.select("id", "label"), ["id"])
    )
    predictions = classify(
        examples.filter(all_not_null("label")),
        examples.filter(F.isnull("label")).drop("label"),
    )
    return (
        companies.drop("label")
        .join(predictions, "id")
        .select(
            F.col("id").alias("company_id"),
            "known_sector",
            F.col("label").alias("predicted_sector"),
        )
    )


def sector_imputation(
    spark: SparkSession, data_dir: str, learn_before: date = HOLDOUT_START
) -> DataFrame:
    """Predict sectors for unlabelled and holdout companies from their names and the funds that hold them."""
    return impute_sectors(Snapshot(spark, data_dir).staged_companies, learn_before)
