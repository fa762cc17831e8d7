"""Predict which newly reported fund valuations are likely to be restated.

A logistic regression combines three signals available when a valuation is first reported: the fund's
restatement history, whether it is a year-end figure subject to audit, and whether the amount is a round
estimate or an exact figure.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundnav.defaults import HOLDOUT_END, HOLDOUT_START
from fundnav.domain import VALUATION
from fundnav.functions.dates import is_quarter_end, year_end
from fundnav.functions.nulls import all_not_null
from fundnav.model.transactions import is_type
from fundnav.operators.timeline import ordered_window
from fundnav.operators.versions import rank_by_lowest
from fundnav.session import materialize
from fundnav.sources.tables import read_table

_VALUATION_KEY = ["fund_name", "transaction_date"]
_FEATURES = [
    "track_record",
    "is_year_end",
    "is_quarter_end",
    "is_whole",
    "is_round_thousand",
]

# Smoothing pseudo-counts: a fund with no history gets a prior restatement rate of 1 in 8.
_PRIOR_RESTATED, _PRIOR_KEPT = 0.5, 3.5


def build_restatement_examples(fund_data: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per valuation with the ``was_restated`` label and features from its first version.

    ``track_record`` uses only the fund's earlier valuations dated before ``cutoff``, never the row's own label.
    """
    first_version = F.min(
        F.struct(*rank_by_lowest("transaction_index"), "transaction_amount")
    )
    valuations = (
        fund_data.filter(is_type(VALUATION))
        .filter(all_not_null(*_VALUATION_KEY))
        .groupBy(_VALUATION_KEY)
        .agg(
            (F.min("transaction_index") < F.max("transaction_index"))
            .eqNullSafe(True)
            .alias("was_restated"),
            first_version["transaction_amount"].alias("amount"),
        )
    )
    history_window = ordered_window(["fund_name"], "transaction_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    known_label = F.when(
        F.col("transaction_date") < F.lit(cutoff), F.col("was_restated")
    )
    restated = F.count_if(known_label).over(history_window)
    unchanged = F.count_if(~known_label).over(history_window)
    return valuations.select(
        *_VALUATION_KEY,
        "was_restated",
        F.round(
            F.log((restated + _PRIOR_RESTATED) / (unchanged + _PRIOR_KEPT)), 2
        ).alias("track_record"),
        (F.col("transaction_date") == year_end("transaction_date")).alias(
            "is_year_end"
        ),
        is_quarter_end("transaction_date").alias("is_quarter_end"),
        (F.col("amount") % 1).eqNullSafe(0).alias("is_whole"),
        (F.col("amount") % 1000).eqNullSafe(0).alias("is_round_thousand"),
    )


def predict_restatements(fund_data: DataFrame, start: date, end: date) -> DataFrame:
    """Predict the ``risk`` of each valuation dated from ``start`` to ``end``, training on earlier valuations.

    The features have low cardinality, so the model is fitted on aggregated counts and the cost per iteration is
    independent of data size. If either class is missing from the training set, the risk is the smoothed base rate.
    """
    examples = materialize(
        build_restatement_examples(
            fund_data.filter(F.col("transaction_date") <= F.lit(end)), start
        )
    )
    is_train = F.col("transaction_date") < F.lit(start)
    label = F.col("was_restated").cast("int").alias("label")
    train_counts = materialize(
        examples.filter(is_train).groupBy(*_FEATURES, label).count()
    )
    by_label = dict(train_counts.groupBy("label").sum("count").collect())
    scoring_df = examples.filter(~is_train)
    if len(by_label) < 2:
        base_rate = (by_label.get(1, 0) + _PRIOR_RESTATED) / (
            sum(by_label.values()) + _PRIOR_RESTATED + _PRIOR_KEPT
        )
        return scoring_df.select(
            *_VALUATION_KEY, "was_restated", F.lit(base_rate).alias("risk")
        )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        assembler.transform(train_counts)
    )
    predictions = model.transform(assembler.transform(scoring_df))
    return predictions.select(
        *_VALUATION_KEY, "was_restated", vector_to_array("probability")[1].alias("risk")
    )


def restatement_risk(
    spark: SparkSession,
    data_dir: str,
    first: date = HOLDOUT_START,
    last: date = HOLDOUT_END,
) -> DataFrame:
    """Predict the restatement risk of each fund valuation in a period and include the actual outcome."""
    return predict_restatements(read_table(spark, data_dir, "fund_data"), first, last)
