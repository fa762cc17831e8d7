"""Null-check predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the columns are non-null.

    Unlike ``DataFrame.dropna``, this is pushed down to the Parquet scan. It also matches the filters that
    Spark infers from joins, so two branches of a plan can still reuse the same shuffle exchange.
    """
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
