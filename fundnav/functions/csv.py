"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs malformed quoting, parses numbers leniently and reports no line numbers. The raw
table must account for every delivered line, so lines are split and cast here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_INTEGER_PATTERN = r"-?[0-9]+(?:\.0+)?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = r"[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def split_lines(content: Column | str) -> Column:
    """Split file content on line feeds, removing at most one trailing carriage return per line."""
    return F.split(
        F.replace(F.concat(content, F.lit("\n")), F.lit("\r\n"), F.lit("\n")), "\n"
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def count_data_lines(content: Column | str) -> Column:
    """Count the non-empty lines after the header."""
    # The prefix makes the header non-empty, so that it always counts as exactly one line.
    lines = split_lines(F.concat(F.lit("#"), content))
    return (F.size(F.array_remove(lines, "")) - 1).cast("long")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Returns null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = _full_match(
        line, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Returns null if the value is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DecimalType):
        return F.when(_full_match(text, _NUMBER_PATTERN), text).try_cast(data_type)
    if isinstance(data_type, LongType):
        return F.when(
            _full_match(text, _INTEGER_PATTERN), F.substring_index(text, ".", 1)
        ).try_cast(data_type)
    if isinstance(data_type, DateType):
        reordered = F.concat_ws("-", F.reverse(F.split(text, "/")))
        iso = F.when(_full_match(text, _ISO_DATE_PATTERN), text).when(
            _full_match(text, _DAY_FIRST_DATE_PATTERN), reordered
        )
        return iso.try_cast(data_type)
    raise TypeError(f"CSV deliveries cannot hold {data_type.simpleString()} columns.")
