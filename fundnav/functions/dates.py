"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def date_key(date_col: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def quarter_end(date_col: Column | str, offset: int = 0) -> Column:
    """Return the last day of the date's calendar quarter, or of the quarter ``offset`` quarters later."""
    return F.last_day(F.add_months(F.trunc(date_col, "quarter"), 2 + 3 * offset))


def year_end(date_col: Column | str) -> Column:
    return F.last_day(F.add_months(F.trunc(date_col, "year"), 11))


def is_quarter_end(date_col: str) -> Column:
    return F.col(date_col) == quarter_end(date_col)


def quarter_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar quarter."""
    return F.year(date_col) * 4 + F.quarter(date_col)


def quarter_label(date_col: Column | str) -> Column:
    """Format the date as a quarter label such as ``2023-Q3``."""
    return F.concat(
        F.year(date_col).cast("string"), F.lit("-Q"), F.quarter(date_col).cast("string")
    )
