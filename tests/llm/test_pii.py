"""All keys, numbers, addresses and dates in this module are synthetic test data."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from fundnav.llm.feistel import permute
from fundnav.llm.jobs import SECRET_CONFIG_KEY, pseudonymized_documents
from fundnav.llm.pii import pseudonymize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_table
from tests.llm.plain_pii import (
    DATE_FORMATS,
    feistel,
    passes_luhn,
    reference_pseudonymize,
    build_iban,
    append_luhn_digit,
)

NUMERIC_DATES = {
    "2021-03-17": "%Y-%m-%d",
    "17.03.2021": "%d.%m.%Y",
    "03/17/2021": "%m/%d/%Y",
    "17/03/2021": "%d/%m/%Y",
}
VARIABLE_WIDTH_DATES = {
    "March 17, 2021": "%B %d, %Y",
    "17 March 2021": "%d %B %Y",
    "3/17/2021": "%m/%d/%Y",
}
VALID_PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "6011 0009 9013 9420 007",
    ],
    "account": ["4111111111111112"],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ],
    "ssn": ["123-45-6789", "899-99-9999", "001-01-0001"],
    "ipv4": ["192.0.2.17", "255.255.255.255"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958"],
    "email": [
        "jo.doe7@example.com",
        "JO.DOE7@EXAMPLE.COM",
        "zoë@example.org",
        "jo" * 99 + "@" + "a." * 12 + "org",
    ],
    "hex_key": [
        "0123456789abcdef" * 2,
        "0123456789ABCDEF" * 2,
        "0123456789abcdef" * 16,
        "a1" * 10_000,
    ],
    "date": [
        *NUMERIC_DATES,
        *VARIABLE_WIDTH_DATES,
        "1899-12-31",
        "0001-01-01",
        "9999-12-31",
        "2000-02-29",
    ],
}
INVALID_PII_VALUES = [
    "2021-02-30",
    "0000-12-31",
    "300.1.1.1",
    "1.2.3.4.5",
    "666-12-3456",
    "123-00-4567",
    "GB00WEST12345698765432",
]
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    *INVALID_PII_VALUES,
    "version 2.0",
    "3.14159265358979",
    "a@b",
    "7" * 100_000,
    "a" * 100_000 + "@ 1",
]
PII_FREE_TEXTS += ["2021 2022 2023 2024", "\ufdd1GB00WEST12345698765432"]
LONG_TEXT = "filler " * 100_000 + "123-45-6789 192.0.2.17, then 123-45-6789."


def strip_non_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def format_mask(text: str) -> str:
    return re.sub(r"\w", "x", text)


def random_pii_value(rng: random.Random) -> str:
    def fill_digits(template: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    iban_templates = [
        "BE #### #### ####",
        "NO #### #### ###",
        "DE #### #### #### #### ##",
        "GB WEST #### #### #### ##",
    ]
    iban_templates += [
        "ES #### #### #### #### ####",
        "MT MALT #### #### #### MTLC AST0 01S",
        "DE##################",
    ]
    card_templates = [
        "4### #### #### ###",
        "52##-####-####-###",
        "37## ###### ####",
        "4##############",
    ]
    other_templates = [
        "4##-#1-##1#",
        "1##.#.1#.24#",
        "+1 (2##) ###-####",
        "(3##) ###-####",
        "+44 20 7### ####",
        "+447#########",
    ]
    account = fill_digits(rng.choice(iban_templates))
    day = date(1700, 1, 1) + timedelta(rng.randrange(200_000))
    values = [
        build_iban(account[:2], account[2:]),
        append_luhn_digit(fill_digits(rng.choice(card_templates))),
    ]
    return rng.choice(
        [
            *values,
            fill_digits(rng.choice(other_templates)),
            day.strftime(rng.choice(DATE_FORMATS)),
        ]
    )


@pytest.fixture(scope="module")
def results(spark):
    texts = [
        *(
            f"See {value}. Or not."
            for values in VALID_PII_VALUES.values()
            for value in values
        ),
        *PII_FREE_TEXTS,
        LONG_TEXT,
    ]
    return {
        row.text: row
        for row in pseudonymize(
            documents(spark, enumerate(texts)), "test key"
        ).collect()
    }


@pytest.fixture(scope="module")
def new(results):
    return {
        v: results[f"See {v}. Or not."].findings[0].pseudonym
        for values in VALID_PII_VALUES.values()
        for v in values
    }


def test_feistel_network_is_an_invertible_keyed_permutation(spark):
    radices = [7, 10, 3]
    numbers = [list(number) for number in product(*map(range, radices))]
    numbers_df = spark.createDataFrame(
        [(number,) for number in numbers], "number array<int>"
    )
    permuted_df = numbers_df.select(
        [
            permute(numbers_df.number, F.lit(radices), F.lit(secret))
            for secret in ("one", "other")
        ]
    )
    first_permutation, second_permutation = zip(*permuted_df.collect())
    assert (
        sorted(first_permutation) == sorted(second_permutation) == numbers
        and sum(a == b for a, b in zip(first_permutation, second_permutation)) < 10
    )
    assert [
        feistel(number, radices, "one", sign=-1) for number in first_permutation
    ] == numbers


@pytest.mark.parametrize("kind", VALID_PII_VALUES)
def test_replaces_value_in_place_and_preserves_format(results, new, kind):
    for value in VALID_PII_VALUES[kind]:
        row = results[f"See {value}. Or not."]
        assert (
            row.findings == [(kind, new[value])]
            and row.pseudonymized == f"See {new[value]}. Or not."
        )
        assert new[value] != value and (
            value in VARIABLE_WIDTH_DATES
            or format_mask(new[value]) == format_mask(value)
        )


def test_pseudonyms_preserve_validity(new):
    assert all(
        passes_luhn(new[value]) for value in VALID_PII_VALUES["card"]
    ) and not passes_luhn(new["4111111111111112"])
    iban = new["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", new[value])
        for value in VALID_PII_VALUES["ssn"]
    )
    assert all(
        ipaddress.ip_address(new[value]).version == 4
        for value in VALID_PII_VALUES["ipv4"]
    )
    assert re.fullmatch(
        r"[a-z]{2}\.[a-z]{3}\d@example\.com", new["jo.doe7@example.com"]
    )
    assert new["+44 20 7946 0958"].startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats_and_documents(results, new):
    for kind in ("card", "iban", "email", "hex_key"):
        assert (
            len(
                {
                    new[value].replace(" ", "").lower()
                    for value in VALID_PII_VALUES[kind][:2]
                }
            )
            == 1
        )
    assert strip_non_digits(new["+1 (202) 555-0143"]) == "1" + strip_non_digits(
        new["202-555-0143"]
    )
    assert (
        len(
            {
                datetime.strptime(new[value], fmt)
                for value, fmt in (NUMERIC_DATES | VARIABLE_WIDTH_DATES).items()
            }
        )
        == 1
    )
    assert results[LONG_TEXT].pseudonymized == re.sub(
        r"123-45-6789|192\.0\.2\.17", lambda match: new[match[0]], LONG_TEXT
    )


def test_values_next_to_years_amounts_and_uppercase_words_match_reference(spark):
    rng = random.Random(7)
    texts = []
    injected_values = []
    for _ in range(300):
        injected_values.append([random_pii_value(rng) for _ in range(3)])
        context_tokens = [
            [
                rng.randint(1950, 2030),
                rng.randint(2, 999),
                "EUR",
                "IBAN",
                "2 BANK",
                "\ufdd2",
            ]
            for _ in range(6)
        ]
        prefixes, suffixes = (
            map(rng.choice, side) for side in (context_tokens[:3], context_tokens[3:])
        )
        texts.append(
            " and ".join(
                f"{left} {value} {right}"
                for left, value, right in zip(prefixes, injected_values[-1], suffixes)
            )
        )
    table = (
        pseudonymize(documents(spark, enumerate(texts)), "test key")
        .toArrow()
        .sort_by("doc_id")
    )
    for text, values, actual in zip(
        texts, injected_values, table["pseudonymized"].to_pylist()
    ):
        assert actual == reference_pseudonymize(text, "test key") and not any(
            value in actual for value in values
        )
        for value in values:
            text = text.replace(value, reference_pseudonymize(value, "test key"))
        assert actual == text


def test_date_mapping_is_one_to_one_and_consistent_across_formats(spark):
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(1_500)]
    formats = {
        "{:%Y-%m-%d}": "%Y-%m-%d",
        "{:%d/%m/%Y}": "%d/%m/%Y",
        "{0.month}/{0.day}/{0.year}": "%m/%d/%Y",
    }
    texts = [" ".join(map(template.format, days)) for template in formats] + [
        "+49 30 901820",
        "+49 30 901820 24 hours",
    ]
    *date_texts, phone_only, phone_with_suffix = (
        row[-2]
        for row in pseudonymize(documents(spark, enumerate(texts)), "key").collect()
    )
    mapped_dates = [
        [datetime.strptime(day, fmt) for day in text.split()]
        for text, fmt in zip(date_texts, formats.values())
    ]
    assert mapped_dates[0] == mapped_dates[1] == mapped_dates[2] and len(
        set(mapped_dates[0])
    ) == len(days)
    assert phone_with_suffix.startswith(phone_only) and phone_only != texts[-2]


def test_invalid_values_and_pii_free_texts_are_unchanged(results):
    assert all(
        (results[text].pseudonymized, results[text].findings) == (text, [])
        for text in PII_FREE_TEXTS
    )


def test_job_replaces_all_sample_pii_and_preserves_other_text(spark, medium_dir):
    pii_pattern = r"[\w.]+@[\w.]+\w|\d{16}|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|(?i:[0-9a-f]{40})"
    session_with_key = spark.newSession()
    session_with_key.conf.set(SECRET_CONFIG_KEY, "test key")
    rows_by_id = {
        row.doc_id: row
        for row in pseudonymized_documents(session_with_key, medium_dir).collect()
    }
    for doc in read_sample_table(medium_dir, "documents"):
        row, pii_values = rows_by_id[doc["doc_id"]], re.findall(
            pii_pattern, doc["text"]
        )
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert re.sub(pii_pattern, "", row.text) == re.sub(pii_pattern, "", doc["text"])
    assert set(
        pseudonymized_documents(spark, medium_dir, fallback_key="other key").collect()
    ) != set(rows_by_id.values())
    with pytest.raises(ValueError, match=SECRET_CONFIG_KEY):
        pseudonymized_documents(spark, medium_dir)
