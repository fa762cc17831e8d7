"""Surrogate keys and checksums."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: str) -> Column:
    """Hash the natural key into a non-null surrogate key that needs no lookup and is stable across tables and runs.

    Each value is length-prefixed, so neither embedded separators nor nulls can make two different keys
    serialize to the same string.
    """
    parts = [
        f"coalesce(octet_length(string(`{name}`)) || ':' || string(`{name}`), '-')"
        for name in columns
    ]
    return F.md5(F.expr(" || ".join(parts)))


def rows_checksum(*columns: Column | str) -> Column:
    """Aggregate rows into an order-independent checksum string that reflects their values and duplicate counts."""
    # xxhash64 skips nulls, so without the null flags a value could shift to an adjacent column undetected.
    return F.sum(
        F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38,0)")
    ).cast("string")
