"""Type 2 slowly changing dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundnav.functions.nulls import all_not_null
from fundnav.operators.timeline import ordered_window, cumulative_window


def get_consistent_observations(
    df: DataFrame, key: str, attributes: list[str], time_col: str
) -> DataFrame:
    """Return each key's attributes per ``valid_from`` time, skipping times at which its rows conflict."""
    variants = (
        df.filter(all_not_null(key))
        .select(key, F.col(time_col).alias("valid_from"), *attributes)
        .distinct()
    )
    observations = variants.groupBy(key, "valid_from").agg(
        F.count("*").alias("variants"), F.min(F.struct(*attributes)).alias("seen")
    )
    return observations.filter(F.col("variants") == 1).select(
        key, "valid_from", "seen.*"
    )


def compute_scd2_changes(
    observed: DataFrame, open_rows: DataFrame | None, key: str, attributes: list[str]
) -> DataFrame:
    """Return the history rows that new observations insert or close, given the currently open rows.

    An observation opens a new version if it differs from the previous one. All observations must be later than
    those that produced the open rows. Each key has one row per observation, so its window partition is small.
    """
    timeline = observed.withColumn("version", F.lit(None).cast("int"))
    if open_rows is not None:
        timeline = timeline.unionByName(open_rows.select(timeline.columns))
    by_time = ordered_window([key], "valid_from")
    cumulative = cumulative_window([key], "valid_from")
    is_existing = F.isnotnull("version")
    state = F.struct(*attributes)
    return (
        timeline.withColumn("is_change", ~state.eqNullSafe(F.lag(state).over(by_time)))
        .filter("is_change")
        .withColumns(
            {
                "number": F.coalesce(F.first("version").over(cumulative), F.lit(1))
                + F.row_number().over(by_time)
                - 1,
                "valid_to": F.lead("valid_from").over(by_time),
            }
        )
        .filter(~is_existing | F.isnotnull("valid_to"))
        .select(
            key, F.col("number").alias("version"), *attributes, "valid_from", "valid_to"
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
