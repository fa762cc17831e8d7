"""Pseudonymize dates with a one-to-one mapping that is consistent across date formats."""

from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundnav.llm.feistel import let, permute_with_cycle_walking

_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_YEAR = r"(?!0000)\d{4}"

# Formats are tried in order, and the first one that parses to a valid date is used.
_DATE_FORMAT_PATTERNS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "M/d/yyyy": rf"{_DAY}/{_DAY}/{_YEAR}",
    "d/M/yyyy": rf"{_DAY}/{_DAY}/{_YEAR}",
    "d MMMM yyyy": rf"{_DAY} {_MONTH_PATTERN} {_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} {_DAY}, {_YEAR}",
}
DATE_PATTERN = "|".join(dict.fromkeys(_DATE_FORMAT_PATTERNS.values()))

# Dates are permuted within fixed eras of _ERA_YEARS years, such as 1900 to 2099.
_ERA_YEARS, _ERA_START = 200, 1900


def _days_with_same_ambiguity(month: Column, day: Column) -> Column:
    """Return the days of a leap year, as MMDD integers, in the same day/month ambiguity class as the given day.

    05/03 could be in May or March, while 05/05 and 17/03 are unambiguous. Each class is permuted separately, and
    swapping month and day gives the same index in the mirrored class, so the pseudonym is consistent under either
    interpretation.
    """
    leap_year_dates = [date(2000, 1, 1) + timedelta(offset) for offset in range(366)]
    day_over_12 = [100 * dt.month + dt.day for dt in leap_year_dates if dt.day > 12]
    day_eq_month = [101 * month_number for month_number in range(1, 13)]
    day_gt_month, day_lt_month = zip(
        *[
            (100 * low + high, 100 * high + low)
            for low, high in combinations(range(1, 13), 2)
        ]
    )
    day_over_12, day_eq_month, day_gt_month, day_lt_month = (
        F.expr(f"array{tuple(month_days)}")
        for month_days in (day_over_12, day_eq_month, day_gt_month, day_lt_month)
    )
    return (
        F.when(day > 12, day_over_12)
        .when(day == month, day_eq_month)
        .when(day > month, day_gt_month)
        .otherwise(day_lt_month)
    )


def _pseudonymize_day(original_date: Column, secret: Column) -> Column:
    era_start = F.year(original_date) - F.pmod(
        F.year(original_date) - _ERA_START, F.lit(_ERA_YEARS)
    )
    start_year = F.greatest(era_start, F.lit(1))
    end_year = F.least(era_start + _ERA_YEARS, F.lit(10_000))

    def permute_within_class(month_days: Column) -> Column:
        def decode_date(digits: Column) -> Column:
            year = (start_year + digits[0]).cast("int")
            month_day = month_days[digits[1].cast("int")]
            return F.make_date(year, (month_day / 100).cast("int"), F.lit(1)) + (
                month_day % 100 - 1
            )

        def is_valid_date(digits: Column) -> Column:
            """Check that the digits encode a valid date.

            Only 29 February can be invalid, by rolling over into March, so an era has fewer invalid dates than years.
            """
            return F.day(decode_date(digits)) == month_days[digits[1].cast("int")] % 100

        day_index = (
            F.array_position(
                month_days, 100 * F.month(original_date) + F.day(original_date)
            )
            - 1
        )
        digits = F.array(F.year(original_date) - start_year, day_index)
        radices = F.array(end_year - start_year, F.size(month_days))
        return let(
            permute_with_cycle_walking(
                digits, radices, F.concat(secret, start_year), is_valid_date, _ERA_YEARS
            ),
            decode_date,
        )

    return let(
        _days_with_same_ambiguity(F.month(original_date), F.day(original_date)),
        permute_within_class,
    )


def date_pseudonym(value: Column, secret: Column) -> Column:
    """Return a pseudonymized date in the same format as ``value``, or null if it is not a valid date."""
    parse_attempts = [
        F.when(value.rlike(f"^{pattern}$"), F.try_to_date(value, fmt))
        for fmt, pattern in _DATE_FORMAT_PATTERNS.items()
    ]

    def pseudonymize_first_valid(parsed_dates: Column) -> Column:
        def format_pseudonym(parsed_date: Column) -> Column:
            formatted_dates = let(
                _pseudonymize_day(parsed_date, secret),
                lambda new_date: F.array(
                    *[F.date_format(new_date, fmt) for fmt in _DATE_FORMAT_PATTERNS]
                ),
            )
            return F.when(
                F.isnotnull(parsed_date),
                formatted_dates[F.array_position(parsed_dates, parsed_date) - 1],
            )

        return let(F.get(F.filter(parsed_dates, F.isnotnull), 0), format_pseudonym)

    return let(F.array(*parse_attempts), pseudonymize_first_valid)
