"""Forecast a holding's next valuation while its fund's report is outstanding.

Private valuations are smoothed, so quarterly growth is autocorrelated. The model regresses next-quarter
log growth on the previous two quarters' growth, with a per-sector drift term.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.defaults import FORECAST_FIT_DATE, STATEMENT_DATE
from fundnav.domain import HOLDING_KEY
from fundnav.functions.dates import is_quarter_end, quarter_end, quarter_index
from fundnav.functions.nulls import all_not_null
from fundnav.model.dimensions import is_plug
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import current_holdings
from fundnav.operators.timeline import ordered_window
from fundnav.session import materialize

# Clip quarterly log growth to this magnitude; larger values are more likely unit errors than real trends.
_MAX_GROWTH = 0.5

_TREND_FEATURES = ["last_growth", "earlier_growth"]
_SECTOR_HASH_BUCKETS = 256


def build_growth_examples(holdings: DataFrame) -> DataFrame:
    """Return each positive quarter-end valuation of a non-plug company with its lagged and next-quarter growth.

    Features use only the current and earlier quarters to avoid target leakage.
    """
    quarter_window = ordered_window(HOLDING_KEY, "quarter")

    def valuation_at(offset: int) -> Column:
        is_contiguous = (
            F.lead("quarter", offset).over(quarter_window) == F.col("quarter") + offset
        )
        return F.when(
            is_contiguous, F.lead("company_valuation", offset).over(quarter_window)
        )

    def clipped_log_growth(start_column: str, end_column: str) -> Column:
        growth = F.log(
            F.col(end_column).cast("double") / F.col(start_column).cast("double")
        )
        return F.when(
            F.abs(growth) > _MAX_GROWTH, F.signum(growth) * _MAX_GROWTH
        ).otherwise(growth)

    return (
        holdings.filter(all_not_null("company_id"))
        .filter(
            is_quarter_end("report_date")
            & ~is_plug()
            & (F.col("company_valuation") > 0)
        )
        .withColumn("quarter", quarter_index("report_date"))
        .withColumns(
            {
                "two_before": valuation_at(-2),
                "one_before": valuation_at(-1),
                "one_after": valuation_at(1),
            }
        )
        .select(
            *HOLDING_KEY,
            F.col("report_date").alias("base_date"),
            F.col("company_valuation").alias("base_valuation"),
            F.col("one_after").alias("actual_valuation"),
            "sector",
            F.isnull("one_before").alias("is_new"),
            clipped_log_growth("one_before", "company_valuation").alias("last_growth"),
            clipped_log_growth("two_before", "one_before").alias("earlier_growth"),
            clipped_log_growth("company_valuation", "one_after").alias("next_growth"),
        )
        .fillna(0.0, _TREND_FEATURES)
    )


def fit_growth_model(train_df: DataFrame) -> PipelineModel:
    """Fit the regression in one pass using the normal equations. Model size is independent of the sector count."""
    hasher = FeatureHasher(
        numFeatures=_SECTOR_HASH_BUCKETS, inputCols=["sector"], outputCol="sector_slots"
    )
    assembler = VectorAssembler(
        inputCols=[*_TREND_FEATURES, "is_new", "sector_slots"], outputCol="features"
    )
    regression = LinearRegression(
        labelCol="next_growth", solver="normal", regParam=1e-4
    )
    return Pipeline(stages=[hasher, assembler, regression]).fit(train_df)


def forecast_valuations(
    holdings: DataFrame, fit_through: date, last_target: date
) -> DataFrame:
    """Predict each holding's next valuation at every quarter end from ``fit_through`` until ``last_target``.

    Training excludes valuations after ``fit_through``. If the training set is empty, the forecast is zero growth.
    """
    examples = materialize(
        build_growth_examples(
            holdings.filter(F.col("report_date") <= F.lit(last_target))
        )
    )
    target_date = quarter_end("base_date", 1)
    train_df = examples.filter(
        all_not_null("next_growth") & (target_date <= F.lit(fit_through))
    )
    scoring_df = examples.filter(
        (F.col("base_date") >= F.lit(fit_through)) & (target_date <= F.lit(last_target))
    )
    if train_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        predictions = fit_growth_model(train_df).transform(scoring_df)
    forecast = (F.col("base_valuation") * F.exp("prediction")).alias(
        "predicted_valuation"
    )
    return predictions.select(
        *HOLDING_KEY, "base_date", "base_valuation", "actual_valuation", forecast
    )


def valuation_forecast(
    spark: SparkSession,
    data_dir: str,
    fit_through: date = FORECAST_FIT_DATE,
    last_target: date = STATEMENT_DATE,
) -> DataFrame:
    """Predict each holding's next quarter-end valuation and include the actual value where available."""
    holdings = current_holdings(
        Snapshot(spark, data_dir).staged_companies, "company_name", "sector"
    )
    return forecast_valuations(holdings, fit_through, last_target)
