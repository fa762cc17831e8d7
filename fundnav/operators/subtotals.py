"""Aggregation at several named levels in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_subtotals(
    df: DataFrame, keys: list[str], levels: dict[str, list[str]], measures: list[Column]
) -> DataFrame:
    """Aggregate by ``keys`` plus each level's columns. ``level`` holds the level name; rolled-up columns are null."""
    columns = list(dict.fromkeys(name for names in levels.values() for name in names))

    def grouping_id(names: list[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in names
        )

    level = F.coalesce(
        *[
            F.when(F.grouping_id() == grouping_id(names), label)
            for label, names in levels.items()
        ]
    )
    grouped = df.groupingSets(
        [[*keys, *names] for names in levels.values()], *keys, *columns
    )
    totals = grouped.agg(level.alias("level"), *measures)
    leading_cols = [*keys, "level"]
    return totals.select(
        *leading_cols, *[name for name in totals.columns if name not in leading_cols]
    )
