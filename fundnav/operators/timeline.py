"""As-of joins and forward fill for sparse time series.

These operators sort each key's rows in a window, so their input must already be reduced to a few rows per key and
day. Window size is then bounded by the date range, however skewed the raw data is. None of them uses a range
join, which would pair every point of a key with every event.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundnav.functions.money import zero_if_null
from fundnav.operators.joins import union_all


def ordered_window(keys: list[str], *order_by: Column | str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def cumulative_window(keys: list[str], *order_by: Column | str) -> WindowSpec:
    """Return a window whose frame runs from each key's first row through the current row."""
    return ordered_window(keys, *order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _union_points_and_events(
    points: DataFrame, events: DataFrame, keys: list[str], day: str
) -> DataFrame:
    """Union points and events. Ordering by ``_is_point`` sorts events before points on the same day."""
    payload = [name for name in events.columns if name not in (*keys, day)]
    return union_all(
        [
            points.withColumn("_is_point", F.lit(True)),
            events.select(
                *keys,
                day,
                F.struct(*payload).alias("_event"),
                F.lit(False).alias("_is_point"),
            ),
        ]
    )


def latest_as_of(
    points: DataFrame, events: DataFrame, keys: list[str], day: str
) -> DataFrame:
    """As-of join each point to its key's latest event on or before its date, with nulls if there is none.

    An event with a null date is treated as older than every point.
    """
    latest = F.last("_event", ignorenulls=True).over(
        cumulative_window(keys, day, "_is_point")
    )
    merged = _union_points_and_events(points, events, keys, day).withColumn(
        "_event", latest
    )
    return merged.filter("_is_point").select(*points.columns, "_event.*")


def total_as_of(
    points: DataFrame, events: DataFrame, keys: list[str], day: str, amount: str
) -> DataFrame:
    """Add to each point the running total of ``amount`` over its key's events on or before its date, or 0 if none."""
    total = F.sum(f"_event.{amount}").over(cumulative_window(keys, day, "_is_point"))
    merged = _union_points_and_events(points, events, keys, day).withColumn(
        amount, zero_if_null(total)
    )
    return merged.filter("_is_point").select(*points.columns, amount)


def nearest(
    points: DataFrame, events: DataFrame, keys: list[str], day: str, max_days: int
) -> DataFrame:
    """Join each point to its key's nearest event within ``max_days``, dropping points that have none.

    Ties go to the earlier event.
    """
    dated_event = F.when(
        ~F.col("_is_point"), F.struct(F.col(day).alias("day"), "_event")
    )
    merged = _union_points_and_events(points, events, keys, day).withColumns(
        {
            "_before": F.last(dated_event, ignorenulls=True).over(
                cumulative_window(keys, day, "_is_point")
            ),
            "_after": F.last(dated_event, ignorenulls=True).over(
                cumulative_window(keys, F.desc(day), "_is_point")
            ),
        }
    )
    later_is_closer = F.datediff("_after.day", day) < F.datediff(day, "_before.day")
    closest = F.when(later_is_closer, F.col("_after")).otherwise(
        F.coalesce("_before", "_after")
    )
    return (
        merged.filter("_is_point")
        .withColumn("_closest", closest)
        .filter(F.abs(F.datediff("_closest.day", day)) <= max_days)
        .select(*points.columns, "_closest._event.*")
    )


def forward_fill(
    series: DataFrame,
    keys: list[str],
    day: str,
    start_date: date,
    end_date: date,
    period: str,
    output_col: str,
) -> DataFrame:
    """Forward-fill each row to every ``month`` or ``quarter`` end until the key's next row.

    The period end is added as ``output_col``. Each row generates only the period ends it covers between
    ``start_date`` and ``end_date``, so no join to a calendar table is needed.
    """
    months = {"month": 1, "quarter": 3}[period]
    covered_through = F.least(
        F.date_sub(F.lead(day).over(ordered_window(keys, day)), 1), F.lit(end_date)
    )
    intervals = series.filter(F.col(day) <= F.lit(end_date)).withColumns(
        {
            "_first_period": F.trunc(F.greatest(day, F.lit(start_date)), period),
            "_last_period": F.add_months(
                F.trunc(F.date_add(covered_through, 1), period), -months
            ),
        }
    )
    periods = F.sequence(
        "_first_period", "_last_period", F.make_ym_interval(months=F.lit(months))
    )
    return (
        intervals.filter(F.col("_first_period") <= F.col("_last_period"))
        .withColumn("_period", F.explode(periods))
        .select(
            *series.columns,
            F.last_day(F.add_months("_period", months - 1)).alias(output_col),
        )
    )
