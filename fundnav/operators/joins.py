"""Joins and unions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Width of the date buckets that a join on ``day`` shuffles by. Also bounds how many dates each row is compared with.
_DAYS_PER_BUCKET = 2048

# Name of the column added by ``with_date_bucket``.
DATE_BUCKET = "_span"


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    day: str | None = None,
) -> DataFrame:
    """Join a lookup table to a large, possibly heavily skewed DataFrame on null-safe keys.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. No broadcast is forced: Spark broadcasts the lookup
    if it is small enough, and otherwise splits the skewed partitions of ``df``. It does neither if ``how``
    is ``full``, in which case the keys are null for rows found only in the lookup.

    Adaptive query execution can split a partition only if both sides of the join come directly from a shuffle. A
    lookup that was just aggregated on the same keys would skip its shuffle, leaving a hot key in a single task.
    A null-safe comparison hashes differently from a grouping, which forces both shuffles unless one side
    is itself the result of a lookup join on the same keys.

    ``day`` names a date column in ``keys``. The shuffle then partitions by multi-year date bucket instead of by day.
    Rows that repeat the same names across dates stay adjacent and compress far better, including in written files.
    """
    if how == "inner":
        # Spark greatly overestimates a derived lookup and underestimates Parquet input, so it would broadcast
        # ``df``. A left join prevents that, and is not optimised to an inner join because this filter reads both sides.
        joined = join_lookup(
            df, lookup.withColumn("_found", F.lit(True)), keys, "left", day
        )
        return joined.filter(f"(`{keys[0]}`, _found) <=> (`{keys[0]}`, true)").drop(
            "_found"
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    terms = [
        _same_date_sql(key, alias) if key == day else f"`{key}` <=> `{alias}`"
        for key, alias in aliases.items()
    ]
    join_condition = F.expr(" AND ".join(terms))
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _date_bucket_sql(day: str) -> str:
    return f"(unix_date(`{day}`) div {_DAYS_PER_BUCKET})"


def _same_date_sql(left: str, right: str) -> str:
    """Return SQL for null-safe date equality, written so that Spark shuffles by date bucket only."""
    return f"{_date_bucket_sql(left)} <=> {_date_bucket_sql(right)} AND coalesce(datediff(`{left}`, `{right}`), 0) = 0"


def with_date_bucket(df: DataFrame, day: str) -> DataFrame:
    """Add the ``DATE_BUCKET`` column, the index of the multi-year bucket that contains ``day``."""
    return df.withColumn(DATE_BUCKET, F.expr(_date_bucket_sql(day)))


def join_colocated(
    df: DataFrame, lookup: DataFrame, keys: list[str], day: str
) -> DataFrame:
    """Inner join on ``keys`` and ``day``, shuffling only the lookup. ``df`` is already partitioned by ``keys`` alone.

    Skewed partitions cannot be split here, so there must be no hot keys. Null keys never match.
    """
    aliases = {key: f"_lookup_{key}" for key in (*keys, day)}
    terms = [
        *[f"`{key}` = `{aliases[key]}`" for key in keys],
        f"datediff(`{day}`, `{aliases[day]}`) = 0",
    ]
    renamed = lookup.withColumnsRenamed(aliases).hint("merge")
    return df.join(renamed, F.expr(" AND ".join(terms))).drop(*aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
