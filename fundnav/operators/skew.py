"""Hot key detection, so that only skewed rows incur the cost of skew handling.

Hot keys are detected by sampling eagerly when a function is called. The sample only determines which code path a row
takes and how many partitions are used; it never affects the result.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Transform = Callable[[DataFrame], DataFrame]

# Approximate row count at or above which a key is considered hot.
HOT_KEY_MIN_ROWS = 50_000

# Target rows per task when shuffling non-hot keys. Spark would size tasks by compressed bytes, which for highly
# compressible data gives more rows than a task can sort or aggregate in memory.
ROWS_PER_TASK = 500_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50

# Hot keys are tracked by hash bucket, which caps the list at this length.
_NUM_BUCKETS = 65_536

# Up to this many hot key values are also listed in an IN filter. Unlike a hash, it allows Parquet predicate pushdown.
_MOST_NAMES = 1_000


class SkewProfile(NamedTuple):
    """Sample-based statistics for a DataFrame: its estimated row count and the hash buckets of its hot keys.

    ``names`` holds the hot keys' values in the first key column, if that is a string column and there are few enough.
    """

    row_count: float
    buckets: list[int]
    names: list[str | None]


def profile_skew(
    df: DataFrame, keys: list[str], hot_rows: int = HOT_KEY_MIN_ROWS
) -> SkewProfile:
    """Sample ``df`` to detect hot keys. This triggers a scan, so reuse the profile for the same data and keys."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
    sample = df.select(keys).sample(fraction=fraction, seed=0)
    is_string = sample.dtypes[0][1] == "string"
    name = F.col(keys[0]) if is_string else F.lit("")
    # A null grouping key would cost each task an extra memory page.
    key_counts = sample.groupBy(
        F.xxhash64(*keys).alias("hash"),
        F.coalesce(name, F.lit("")).alias("name"),
        name.isNull().alias("is_null"),
    ).count()
    is_hot = F.col("count") >= min(_SAMPLES_PER_HOT_KEY, hot_rows) / 2
    sample_size, buckets, hot_keys = key_counts.agg(
        F.sum("count"),
        F.collect_set(F.when(is_hot, F.pmod("hash", F.lit(_NUM_BUCKETS)))),
        F.slice(
            F.collect_set(F.when(is_hot, F.struct("name", "is_null"))),
            1,
            _MOST_NAMES + 1,
        ),
    ).first()
    names = (
        [None if row.is_null else row.name for row in hot_keys]
        if is_string and len(hot_keys) <= _MOST_NAMES
        else []
    )
    return SkewProfile((sample_size or 0) / fraction, buckets, names)


def _null_safe_isin(column: str, values: list[str | None]) -> Column:
    """Return an ``isin`` predicate that is never null, so every row satisfies either it or its negation."""
    is_listed = F.col(column).isNotNull() & F.col(column).isin(
        [value for value in values if value is not None]
    )
    return is_listed | F.col(column).isNull() if None in values else is_listed


def _repartition_by_keys(
    df: DataFrame, keys: list[str], row_count: float, in_ranges: bool
) -> DataFrame:
    repartition = df.repartitionByRange if in_ranges else df.repartition
    if row_count <= ROWS_PER_TASK:
        return repartition(*keys)
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return repartition(num_partitions, *keys)


def route_by_skew(
    df: DataFrame,
    keys: list[str],
    ordinary: Callable[..., DataFrame],
    hot: Callable[..., DataFrame],
    hot_rows: int = HOT_KEY_MIN_ROWS,
    in_ranges: bool = False,
    lookups: Sequence[DataFrame] = (),
    heat: SkewProfile | None = None,
) -> DataFrame:
    """Route all rows of each key through one of two equivalent transforms and union the results.

    ``ordinary`` receives its rows already partitioned by ``keys``, with a partition count that scales with the row
    count. ``in_ranges`` selects range partitioning. Each transform also receives ``lookups`` as extra arguments,
    filtered to the rows that may match its keys; the key columns must have the same types there. ``heat`` is a
    precomputed skew profile; if it is omitted, ``df`` is sampled.
    """
    row_count, buckets, names = heat or profile_skew(df, keys, hot_rows)
    if not buckets:
        return ordinary(_repartition_by_keys(df, keys, row_count, in_ranges), *lookups)
    in_hot_bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS)).isin(buckets)
    is_hot = _null_safe_isin(keys[0], names) & in_hot_bucket if names else in_hot_bucket
    partitioned = _repartition_by_keys(df.filter(~is_hot), keys, row_count, in_ranges)
    ordinary_result = ordinary(
        partitioned, *[lookup.filter(~is_hot) for lookup in lookups]
    )
    # Filter lookups by hash bucket only, so that both paths can still reuse the shuffles that compute them.
    return ordinary_result.unionByName(
        hot(df.filter(is_hot), *[lookup.filter(in_hot_bucket) for lookup in lookups])
    )


def aggregate_by_key(
    df: DataFrame,
    keys: list[str],
    aggregates: Transform,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Run a chain of aggregations that each group by at least ``keys``, with a single shuffle for non-hot keys.

    Hot keys are not repartitioned first, so each step partially aggregates their rows before shuffling them.
    """
    return route_by_skew(df, keys, aggregates, aggregates, hot_rows)
