"""Tests that compare column expressions with expected values in plain Python."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from fundnav.functions.csv import count_data_lines, parse_value, split_fields, unquote
from fundnav.functions.dates import quarter_end, utc_date
from fundnav.functions.keys import surrogate_key
from fundnav.functions.money import VERSION_TYPE, pro_rata
from fundnav.functions.text import normalise_name
from tests.compare import values


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column ``x`` and maps each input to its result."""

    def evaluate_expression(expression, inputs, input_type="string") -> dict:
        df = spark.createDataFrame([(value,) for value in inputs], f"x {input_type}")
        return dict(values(df.withColumn("result", expression), "x", "result"))

    return evaluate_expression


def test_pro_rata_rounds_once_half_away_from_zero(spark):
    rng = random.Random(0)
    denominators = [20_000, -20_000, 3, 7, 20_000_000_000_001, 19_999_999_999_999]
    rows = [
        (
            Decimal(rng.choice([1, -3, 10**9, 10**14 - 1])),
            Decimal(rng.randint(-99, 99)) / 100,
            Decimal(denominator),
        )
        for denominator in denominators * 100
    ]
    df = spark.createDataFrame(
        rows, "value decimal(18,0), part decimal(20,2), whole decimal(18,0)"
    )
    for value, numerator, denominator, result in df.select(
        "*", pro_rata("value", "part", "whole")
    ).collect():
        exact = Fraction(value) * Fraction(numerator) / Fraction(denominator) * 10**6
        assert Fraction(result) * 10**6 == int(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_surrogate_keys_do_not_collide_on_delimiters_or_nulls(spark):
    pairs = [
        ("a-b", "c"),
        ("a", "b-c"),
        ("", None),
        (None, ""),
        (None, None),
        ("-", None),
        ("1:a", ""),
        ("", "1:a"),
    ]
    df = spark.createDataFrame(pairs * 2, "a string, b string")
    keys = values(df.withColumn("key", surrogate_key("a", "b")), "key")
    assert None not in keys and len(set(keys)) == len(pairs)


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        datetime(2024, 3, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 4, 1, tzinfo=UTC),
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC))
    assert evaluate(utc_date("x"), timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }


def test_quarter_end(evaluate):
    expected = {
        date(2024, 2, 29): date(2023, 12, 31),
        date(2024, 12, 31): date(2024, 9, 30),
        None: None,
    }
    assert evaluate(quarter_end("x", -1), expected, "date") == expected


def test_name_normalisation_is_ascii_only(evaluate):
    expected = {"  Twin   WORKS ": "twin works", "ÉCLAIR\t SA": "Éclair\t sa"}
    assert evaluate(normalise_name("x"), expected) == expected


def test_csv_fields_are_split_strictly(evaluate):
    # Synthetic CSV lines, some deliberately malformed.
    expected = {
        "a,, b ,": ("a", None, " b ", None),
        '"a,b","","say ""hi""",""""': ("a,b", None, 'say "hi"', '"'),
        '"' + 'x""' * 50_000 + '"': ('x"' * 50_000,),
        'a"b,c': None,
        '"a"b,c': None,
        '"open,c': None,
        ' "a"': None,
        '"a"\r': None,
    }
    assert (
        evaluate(F.transform(split_fields(F.col("x")), unquote), expected) == expected
    )


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            VERSION_TYPE,
            {
                "-0.0000005": Decimal("-0.000001"),
                "0" * 50 + "7": 7,
                "1." + "4" * 60: Decimal("1.444444"),
            },
            [
                "9999.9999995",
                "1" * 50,
                "+1",
                "1.",
                ".5",
                "1e3",
                " 1",
                "1\r",
                "1,0",
                "NaN",
                "٣",
            ],
        ),
        (
            LongType(),
            {"42.0": 42, "-007": -7, "9223372036854775807": 2**63 - 1},
            ["42.5", "9223372036854775808"],
        ),
        (
            DateType(),
            {
                "2024-02-29": date(2024, 2, 29),
                "01/02/2024": date(2024, 2, 1),
                "0001-01-01": date(1, 1, 1),
            },
            [
                "2023-02-29",
                "12/31/2024",
                "2024-2-9",
                "2024-02-09 ",
                "2024-02-09T00",
                "0000-01-01",
                "2024",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(evaluate, data_type, accepted, refused):
    assert evaluate(
        parse_value(F.col("x"), data_type), [*accepted, *refused]
    ) == accepted | dict.fromkeys(refused)


def test_data_line_count_excludes_header_and_empty_lines(evaluate):
    expected = {
        "": 0,
        "h": 0,
        "\na": 1,
        "h\r\na\r\n\r\n\nb": 2,
        "h\n\r": 0,
        "h\n\r\r\n \n": 2,
    }
    assert evaluate(count_data_lines("x"), expected) == expected
