"""Exact decimal arithmetic. All casts and divisions round half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WHOLE_NUMBER_TYPE = DecimalType(18, 0)
MONEY_TYPE = DecimalType(18, 2)
RAW_MONEY_TYPE = DecimalType(18, 4)
TOTAL_TYPE = DecimalType(20, 2)
RAW_TOTAL_TYPE = DecimalType(24, 4)
GRAND_TOTAL_TYPE = DecimalType(38, 2)
SCALED_TYPE = DecimalType(38, 6)
VERSION_TYPE = DecimalType(10, 6)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that match ``condition``. Returns 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, _to_column(amount))))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two decimals, rounding once to six decimal places. Returns null if the denominator is 0.

    Spark derives the scale of a quotient from its operands. With a maximum-precision numerator that scale
    is exactly six, which avoids double rounding.
    """
    denominator = _to_column(denominator)
    return (
        _to_column(numerator).cast(DecimalType(38, 4))
        / F.when(denominator != 0, denominator)
    ).cast(SCALED_TYPE)


def pro_rata(value: Column | str, part: Column | str, total: Column | str) -> Column:
    """Compute ``value * part / total``, rounding once to six decimal places. Returns null if ``total`` is 0.

    The product is exact as long as the combined scale of ``value`` and ``part`` is at most four.
    """
    return divide(_to_column(value) * _to_column(part), total)
