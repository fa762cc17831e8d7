"""A naive Bayes classifier whose model is a DataFrame.

Training is an aggregation and prediction is a join, so the number of distinct features can grow with the data:
the model never has to fit on one machine, and no feature is dropped or subject to hash collisions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundnav.operators.joins import join_lookup
from fundnav.operators.versions import (
    rank_by_highest,
    deduplicate_by_rank,
    rank_by_lowest,
)
from fundnav.session import materialize


def classify(
    training: DataFrame, unlabelled: DataFrame, smoothing: float = 5.0
) -> DataFrame:
    """Return (id, label) rows with the most likely label for each unlabelled id, or null if ``training`` is empty.

    ``training`` holds distinct (id, feature, label) rows and ``unlabelled`` distinct (id, feature) rows. Each
    feature's label counts are smoothed with ``smoothing`` pseudo-counts distributed by the label priors. A label
    never seen with a feature therefore needs no row, and among labels with no evidence only the most
    frequent can be predicted. As a result, each id is scored against a few labels rather than all of them.
    """
    labels = materialize(
        training.groupBy("label").agg(F.count_distinct("id").alias("examples"))
    )
    total, top_label = labels.agg(
        F.sum("examples"), F.min_by("label", F.struct(-F.col("examples"), "label"))
    ).first()
    prior = F.col("examples") / F.lit(total).cast("long")
    weights = join_lookup(
        training.groupBy("feature", "label").count(), labels, ["label"]
    ).select(
        "feature",
        "label",
        F.log1p(F.col("count") / (smoothing * prior)).alias("weight"),
    )
    fallback = F.lit(top_label).cast(training.schema["label"].dataType).alias("label")
    evidence = join_lookup(unlabelled, weights, ["feature"]).drop("feature")
    scores = (
        evidence.unionByName(
            unlabelled.select("id", fallback, F.lit(0.0).alias("weight"))
        )
        .groupBy("id", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    # Round so that floating-point summation order cannot decide a tie.
    ranking = rank_by_highest(
        F.round(F.col("weight") + F.log(prior), 9)
    ) + rank_by_lowest("label")
    return deduplicate_by_rank(
        join_lookup(scores, labels, ["label"], "left"), ["id"], ranking
    ).select("id", "label")
