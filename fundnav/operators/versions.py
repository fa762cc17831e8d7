"""Skew-tolerant deduplication: select or flag the top-ranked row for each key.

A ranking is a list of columns that sort the preferred row first. Build one by concatenating ``rank_by_highest``
and ``rank_by_lowest`` terms: ``rank_by_highest("version") + rank_by_lowest("name")``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundnav.operators.skew import HOT_KEY_MIN_ROWS, route_by_skew
from fundnav.session import materialize, spread


def rank_by_highest(*columns: Column | str) -> list[Column]:
    """Return ranking terms that sort each numeric column descending, nulls last."""
    return [
        term for column in columns for term in (F.isnull(column), F.negative(column))
    ]


def rank_by_lowest(*columns: Column | str) -> list[Column]:
    """Return ranking terms that sort each column ascending, nulls last."""
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return [term for value in values for term in (value.isNull(), value)]


def deduplicate_by_rank(
    df: DataFrame, keys: list[str], ranking: list[Column]
) -> DataFrame:
    """Return the top-ranked row for each key, treating null keys as equal. The other columns break remaining ties.

    Uses an aggregation rather than a window: partial aggregation reduces each key to one row per task before the
    shuffle, so a hot key costs no more than any other.
    """
    payload = [name for name in df.columns if name not in keys]
    terms = [term.alias(f"_term_{position}") for position, term in enumerate(ranking)]
    top_ranked = df.groupBy(keys).agg(F.min(F.struct(*terms, *payload)).alias("_best"))
    return top_ranked.select(
        [name if name in keys else f"_best.{name}" for name in df.columns]
    )


def flag_top_ranked(
    df: DataFrame,
    keys: list[str],
    ranking: list[Column],
    flag_col: str,
    cluster_by: list[str] | None = None,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Add ``flag_col``, which is true for exactly one top-ranked row per key, even among exact duplicates.

    Non-hot keys use a single window. A hot key would overload one task there, so it takes a separate path. The
    window's shuffle can partition by ``cluster_by``, a subset of ``keys``, to colocate rows that later steps combine.
    A hot cluster is partitioned by the full key instead.
    """

    def flag_ordinary(ordinary_df: DataFrame) -> DataFrame:
        return flag_top_ranked_with_window(ordinary_df, keys, ranking, flag_col)

    def flag_hot(hot_df: DataFrame) -> DataFrame:
        if cluster_by:
            return flag_top_ranked(hot_df, keys, ranking, flag_col, hot_rows=hot_rows)
        return _flag_top_ranked_by_row_id(hot_df, keys, ranking, flag_col)

    return route_by_skew(df, cluster_by or keys, flag_ordinary, flag_hot, hot_rows)


def flag_top_ranked_with_window(
    df: DataFrame, keys: list[str], ranking: list[Column], flag_col: str
) -> DataFrame:
    """Window-only variant of ``flag_top_ranked`` for data known to have no hot keys."""
    return df.withColumn(
        flag_col, F.row_number().over(Window.partitionBy(keys).orderBy(ranking)) == 1
    )


def _flag_top_ranked_by_row_id(
    df: DataFrame, keys: list[str], ranking: list[Column], flag_col: str
) -> DataFrame:
    """Assign row ids, aggregate to each key's top-ranked id, and join back on that id, which cannot be skewed.

    The ids are materialized first, so both sides of the join and any retried task see the same values.
    """
    with_ids = materialize(
        spread(df).withColumn("_row", F.monotonically_increasing_id())
    )
    top_ids = deduplicate_by_rank(with_ids, keys, ranking).select(
        "_row", F.lit(True).alias(flag_col)
    )
    return with_ids.join(top_ids, "_row", "left").fillna({flag_col: False}).drop("_row")
