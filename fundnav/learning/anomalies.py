"""Anomaly detection for valuations, relative to their own history and their peer group.

Each valuation's log change from its holding's baseline is compared with the changes in the same sector and
quarter. The score is the absolute z-score within that peer group. An unchanged valuation is scored by how
rarely its peers stay unchanged.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.domain import HOLDING_KEY, HOLDING_DATE_KEY
from fundnav.functions.dates import quarter_index
from fundnav.functions.money import ratio
from fundnav.functions.nulls import all_not_null
from fundnav.model.dimensions import is_plug
from fundnav.model.snapshot import Snapshot
from fundnav.model.transactions import current_holdings
from fundnav.operators.joins import join_lookup
from fundnav.operators.timeline import ordered_window, cumulative_window

# Changes up to a doubling or halving are typical; larger ones are excluded from the peer mean and variance.
_TYPICAL_LOG_CHANGE = math.log(2)

# A unit error is off by at least this many orders of magnitude, plus or minus a typical change.
_UNIT_ERROR_DIGITS = 2

# A valuation is stale if the probability of its peers staying unchanged for as many consecutive reports is at most this.
_STALE_PROBABILITY = 0.1

# Peer statistics are shrunk towards a prior worth this many observations, so that small groups have stable estimates.
_PRIOR_MOVES = 10
_PRIOR_SPREAD = 0.1
_PRIOR_REPEAT_RATE = 0.01


def _log_ratio(value: Column | str, baseline: Column | str) -> Column:
    """Return the log of the absolute ratio, or null if either value is 0 or null."""
    return F.log(F.abs(ratio(value, baseline)))


def with_baselines(valuations: DataFrame) -> DataFrame:
    """Add ``baseline``, the holding's previous value, and ``repeats``, the number of consecutive unchanged reports.

    A value far from the median of its neighbouring reports (up to two on each side) is a spike, and that median
    replaces it as a baseline. Otherwise the valid report after an error would look as anomalous as the error itself.
    Of two middle values, the one closer to the current value is used. Spike detection needs at least two neighbours.
    """
    window = ordered_window(HOLDING_KEY, "report_date")
    value = F.col("company_valuation")
    neighbours = F.sort_array(
        F.array_compact(
            F.array(*[F.lead(value, offset).over(window) for offset in (-2, -1, 1, 2)])
        )
    )
    median_low, median_high = (
        F.get("around", F.shiftright(F.size("around") - shift, 1)) for shift in (1, 0)
    )
    closest_median = F.when(
        F.abs(value - median_low) <= F.abs(value - median_high), median_low
    ).otherwise(median_high)
    is_spike = (value != 0) & ~ratio(value, "median").between(
        math.exp(-_TYPICAL_LOG_CHANGE), math.exp(_TYPICAL_LOG_CHANGE)
    )
    replacement = F.when(is_spike, F.col("median"))
    position = F.row_number().over(window)
    has_changed = ~value.eqNullSafe(F.lag(value).over(window))
    return (
        valuations.withColumns(
            {
                "around": neighbours,
                "position": position,
                "remarked_at": F.when(has_changed, position),
            }
        )
        .withColumn("median", F.when(F.size("around") > 1, closest_median))
        .select(
            *valuations.columns,
            F.coalesce(
                F.lag(F.coalesce(replacement, value)).over(window), replacement
            ).alias("baseline"),
            (
                F.col("position")
                - F.max("remarked_at").over(
                    cumulative_window(HOLDING_KEY, "report_date")
                )
            ).alias("repeats"),
        )
    )


def score_valuations(holdings: DataFrame, threshold: float) -> DataFrame:
    """Compute an ``anomaly_score`` per non-plug valuation, with an ``anomaly`` label at or above ``threshold``.

    The labels are ``unit_slip``, ``sign_flip``, ``stale_mark``, ``write_off`` and ``unusual_move``.
    """
    value = F.col("company_valuation")
    log_change = F.col("move")
    peer_key = ["sector", "quarter"]
    valuations = holdings.filter(
        ~is_plug() & all_not_null("company_id", "company_valuation")
    ).drop("company_name")
    changes = with_baselines(valuations).withColumns(
        {"move": _log_ratio(value, "baseline"), "quarter": quarter_index("report_date")}
    )
    is_repeat = (value != 0) & (F.col("repeats") > 0)
    typical_change = F.when(F.abs(log_change) <= _TYPICAL_LOG_CHANGE, log_change)
    weight = F.count(typical_change) / (F.count(typical_change) + _PRIOR_MOVES)
    peer_stats = changes.groupBy(peer_key).agg(
        (weight * F.coalesce(F.avg(typical_change), F.lit(0))).alias("peer_move"),
        F.sqrt(
            weight * F.coalesce(F.var_pop(typical_change), F.lit(0))
            + (1 - weight) * _PRIOR_SPREAD**2
        ).alias("spread"),
        F.count("baseline").alias("peer_count"),
        F.count_if(is_repeat).alias("peer_repeats"),
    )
    smoothed_peer_repeats = (
        F.col("peer_repeats") - 1 + _PRIOR_MOVES * _PRIOR_REPEAT_RATE
    )
    repeat_rate = smoothed_peer_repeats / (F.col("peer_count") - 1 + _PRIOR_MOVES)

    exponent = F.round(log_change / math.log(10))
    is_unit_error = (F.abs(exponent) >= _UNIT_ERROR_DIGITS) & (
        F.abs(log_change - exponent * math.log(10)) <= _TYPICAL_LOG_CHANGE
    )
    is_sign_flip = F.signum(value) * F.signum("baseline") < 0
    is_write_off = (value == 0) & (F.col("baseline") != 0)
    score = F.greatest(
        F.lit(0.0),
        F.abs(log_change - F.col("peer_move")) / F.col("spread"),
        # A sign flip changes the value by twice its magnitude, which the absolute ratio does not capture.
        F.when(is_sign_flip, F.greatest(2 / F.col("spread"), F.lit(threshold))),
        F.when(
            is_repeat,
            threshold
            * F.col("repeats")
            * F.log(repeat_rate)
            / math.log(_STALE_PROBABILITY),
        ),
        F.when(is_write_off, threshold),
    )
    label = (
        F.when(F.col("anomaly_score") < threshold, None)
        .when(is_unit_error, "unit_slip")
        .when(is_sign_flip, "sign_flip")
        .when(is_repeat, "stale_mark")
        .when(is_write_off, "write_off")
        .otherwise("unusual_move")
    )
    scored = join_lookup(changes, peer_stats, peer_key).withColumn(
        "anomaly_score", F.round(score, 3)
    )
    return scored.select(
        *HOLDING_DATE_KEY,
        "company_valuation",
        F.col("baseline").alias("baseline_valuation"),
        F.round(log_change, 6).alias("log_change"),
        F.round("peer_move", 6).alias("peer_log_change"),
        "anomaly_score",
        label.alias("anomaly"),
    )


def valuation_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Score company valuations for anomalies such as unit errors, sign flips and stale marks."""
    holdings = current_holdings(
        Snapshot(spark, data_dir).staged_companies, "company_name", "sector"
    )
    return score_valuations(holdings, threshold)
