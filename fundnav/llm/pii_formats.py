"""PII types and their detection patterns, validators and format-preserving pseudonymization."""

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundnav.llm.feistel import keyed_hash, let, permute
from fundnav.llm.pii_dates import DATE_PATTERN, date_pseudonym

# During detection, one of these Unicode noncharacters is inserted before each value with a valid checksum.
MARKERS = "".join(map(chr, range(0xFDD1, 0xFDF0)))
MARKER_PATTERN = f"[{MARKERS[0]}-{MARKERS[-1]}]"


class PiiKind(NamedTuple):
    """A PII type. ``pseudonym(value, secret)`` returns the replacement for a ``pattern`` match, or null if it is invalid.

    A type with a ``checksum`` is tried at every position, even inside other matches. A value with a valid checksum
    takes precedence over any match that starts earlier, unless that match's pattern allows ``MARKER_PATTERN`` there.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]
    checksum: Callable[[Column], Column] | None = None


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    return F.array_join(
        F.zip_with(
            F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
        ),
        "",
    )


def _extract_digits(value: Column) -> Column:
    return find_all(value, r"\d").cast("array<int>")


def _permute_digits(value: Column, secret: Column) -> Column:
    """Permute only the digits, so a number maps to the same digits regardless of its separators."""
    return replace_matches(
        value,
        r"\d",
        permute(
            _extract_digits(value), F.array_repeat(F.lit(10), F.length(value)), secret
        ),
    )


def _luhn_residue(value: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(_extract_digits(value)),
        lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _pseudonymize_long_number(value: Column, secret: Column) -> Column:
    """Pseudonymize a number, preserving its first digit (the industry identifier) and its Luhn residue."""
    first_digit = F.substring(value, 1, 1)
    middle = _permute_digits(
        F.substring(value, 2, F.length(value) - 2), F.concat(secret, first_digit)
    )

    def append_check_digit(payload: Column) -> Column:
        return F.concat(
            payload,
            F.pmod(
                _luhn_residue(value) - _luhn_residue(F.concat(payload, F.lit("0"))),
                F.lit(10),
            ),
        )

    return let(F.concat(first_digit, middle), append_check_digit)


def _passes_luhn(value: Column) -> Column:
    return _luhn_residue(value) == 0


def _pseudonymize_card(value: Column, secret: Column) -> Column:
    return F.when(_passes_luhn(value), _pseudonymize_long_number(value, secret))


def _pseudonymize_account(value: Column, secret: Column) -> Column:
    """Pseudonymize a card-length number that fails the Luhn check, such as an account number or a mistyped card."""
    return F.when(~_passes_luhn(value), _pseudonymize_long_number(value, secret))


def _mod_97(text: Column) -> Column:
    numbers = F.transform(find_all(text, r"\w"), lambda char: F.conv(char, 36, 10))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda remainder, number: F.concat(remainder, number).cast("int") % 97,
    )


def _passes_mod_97(value: Column) -> Column:
    return _mod_97(F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))) == 1


def _pseudonymize_iban(value: Column, secret: Column) -> Column:
    """Pseudonymize an IBAN, preserving the country code and any letters and recomputing the check digits."""
    country = F.substring(value, 1, 2)
    bban = F.substr(value, F.lit(5))

    def format_iban(new_bban: Column) -> Column:
        return F.format_string(
            "%s%02d%s",
            country,
            98 - _mod_97(F.concat(new_bban, country, F.lit("00"))),
            new_bban,
        )

    new_bban = _permute_digits(bban, F.concat(secret, country))
    return F.when(_passes_mod_97(value), let(new_bban, format_iban))


def _pseudonymize_ssn(value: Column, secret: Column) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 001-899 except 666, and nonzero group and serial numbers."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(permute(digits, F.lit([898, 99, 9999]), secret), format_ssn)
    )


# Number of digits in the shortest phone number, excluding the preserved prefix.
_PHONE_CORE_DIGITS = 6


def _pseudonymize_phone(value: Column, secret: Column) -> Column:
    """Pseudonymize a phone number, preserving a leading 1 for North America or else the two digits after a plus sign.

    In many countries the end of a number is ambiguous. Each digit after the core therefore depends only on the digits
    before it, so a number keeps the same pseudonym even if the match also captures unrelated trailing digits.
    """
    prefix = F.regexp_extract(value, r"^(?:\+[2-9]\D*\d|\+1|1(?=(?:\D*\d){10}))?", 0)
    suffix = F.substr(value, F.length(prefix) + 1)

    def permute_phone_digits(digits: Column) -> Column:
        def shift_digit(digit: Column, index: Column) -> Column:
            return (
                digit
                + keyed_hash(secret, F.slice(digits, 1, index).cast("array<string>"))
            ) % 10

        core = permute(
            F.slice(digits, 1, _PHONE_CORE_DIGITS),
            F.lit([10] * _PHONE_CORE_DIGITS),
            secret,
        )
        return F.concat(
            core,
            F.slice(
                F.transform(digits, shift_digit), _PHONE_CORE_DIGITS + 1, F.size(digits)
            ),
        )

    return F.concat(
        prefix,
        replace_matches(
            suffix, r"\d", let(_extract_digits(suffix), permute_phone_digits)
        ),
    )


def _pseudonymize_ipv4(value: Column, secret: Column) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's digit count: 0-9, 10-99 or 100-255."""

    def permute_octets(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
        )
        radices = F.transform(
            octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
        )
        permuted = permute(
            F.zip_with(octets, lower_bounds, lambda octet, low: octet - low),
            radices,
            secret,
        )
        new_octets = F.zip_with(
            permuted, lower_bounds, lambda digit, low: (digit + low).cast("string")
        )
        return F.when(F.array_max(octets) <= 255, F.array_join(new_octets, "."))

    return let(F.split(value, r"\.").cast("array<int>"), permute_octets)


def _pseudonymize_email(value: Column, secret: Column) -> Column:
    """Pseudonymize an email address, preserving the domain, punctuation and case. Non-ASCII letters also map to A-Z."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    alnum_pattern = r"[\p{L}\p{N}]"

    def get_alphabet(char: Column) -> Column:
        letters = F.when(char == F.lower(char), string.ascii_lowercase).otherwise(
            string.ascii_uppercase
        )
        return F.when(char.between("0", "9"), string.digits).otherwise(letters)

    def permute_chars(chars: Column) -> Column:
        radices = F.transform(chars, lambda char: F.length(get_alphabet(char)))
        digits = F.zip_with(
            chars, radices, lambda char, radix: F.ascii(F.lower(char)) % radix
        )
        tweak = F.lower(
            F.concat(F.regexp_replace(local_part, r"\p{Alnum}", ""), domain)
        )
        permuted = permute(digits, radices, F.concat(secret, tweak)).cast("array<int>")
        return F.zip_with(
            chars,
            permuted,
            lambda char, digit: F.substring(get_alphabet(char), digit + 1, 1),
        )

    return F.concat_ws(
        "@",
        replace_matches(
            local_part,
            alnum_pattern,
            let(find_all(local_part, alnum_pattern), permute_chars),
        ),
        domain,
    )


def _pseudonymize_hex_key(value: Column, secret: Column) -> Column:
    digits = F.transform(find_all(value, "."), lambda char: F.conv(char, 16, 10))
    permuted = F.array_join(
        F.transform(
            permute(digits, F.array_repeat(F.lit(16), F.length(value)), secret), F.hex
        ),
        "",
    )
    case_matched = let(
        permuted,
        lambda upper: F.when(value == F.upper(value), upper).otherwise(F.lower(upper)),
    )
    return F.when(value.rlike(r"\d") & value.rlike(r"\D"), case_matched)


def _with_boundaries(pattern: str, not_before: str = r"\p{Alnum}|\.\d") -> str:
    """Wrap the pattern in lookarounds so it does not match inside a longer word or decimal number."""
    return rf"(?<!\p{{Alnum}})(?<!\d\.)(?:{pattern})(?!{not_before})"


# Country codes grouped by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Calling codes grouped by the usual length of the national number.
_CALLING_CODES_BY_LENGTH = {
    8: "45 47 65 852",
    9: "27 31 33 34 40 41 48 61 351 380 420 421",
    10: "1 7 30 44 52 90 91",
    11: "86",
}


def _build_pattern_by_length(
    prefixes_by_length: dict[int, str], build_suffix: Callable[[int], str]
) -> str:
    return "|".join(
        f"(?:{'|'.join(prefixes.split())}){build_suffix(length)}"
        for length, prefixes in prefixes_by_length.items()
    )


_SEPARATOR_PATTERN = f"[ -]{MARKER_PATTERN}?"
_KNOWN_IBAN_PATTERN = _build_pattern_by_length(
    _IBAN_COUNTRIES_BY_LENGTH,
    lambda length: rf"\d\d(?:(?:{_SEPARATOR_PATTERN})?[A-Z\d]){{{length - 4}}}",
)
_GENERIC_IBAN_PATTERN = rf"\w{{4}}(?:[A-Z\d]{{11,30}}|(?:{_SEPARATOR_PATTERN}[A-Z\d]{{4}}){{3,7}}(?: \d{{1,3}})?)"

# Grouped digits are card candidates if they start with a card network prefix and are not the tail of another value.
_CARD_PREFIX_PATTERN = r"(?=2[2-7]|[3-6])(?!(?<=\d[-/])\d{4} )\d{4}"
_CARD_GROUPS_PATTERN = rf"(?:{_SEPARATOR_PATTERN}\d{{4}}){{3}}"
_LONG_NUMBER_PATTERN = _with_boundaries(
    r"\d{13,19}|(?!(?:19|20)\d\d )\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
)

_NEXT_DIGIT_PATTERN = r"(?:[ ()-]{0,2}\d)"
_NANP_PHONE_PATTERN = (
    r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![-/]\d\d[-/]\d)"
)
_KNOWN_PHONE_PATTERN = _build_pattern_by_length(
    _CALLING_CODES_BY_LENGTH, lambda length: f"{_NEXT_DIGIT_PATTERN}{{{length}}}"
)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_LOCAL_PART_CHAR_PATTERN = rf"[\p{{L}}\p{{N}}._%+\-{MARKER_PATTERN}]"

# Order matters: if several types match a value, the first one that validates it is used.
PII_KINDS = (
    PiiKind(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR_PATTERN}){_LOCAL_PART_CHAR_PATTERN}++@[\p{{L}}\d-][\p{{L}}\d.-]*\.\p{{L}}+",
        _pseudonymize_email,
    ),
    PiiKind("hex_key", _with_boundaries(r"\p{XDigit}{32,}+"), _pseudonymize_hex_key),
    PiiKind(
        "iban",
        _with_boundaries(
            rf"(?=[A-Z]{{2}}\d\d)(?:{_KNOWN_IBAN_PATTERN}|{_GENERIC_IBAN_PATTERN})"
        ),
        _pseudonymize_iban,
        _passes_mod_97,
    ),
    PiiKind(
        "card",
        _with_boundaries(
            rf"{_CARD_PREFIX_PATTERN}(?:{_CARD_GROUPS_PATTERN}|[ -]\d{{6}}{_SEPARATOR_PATTERN}\d{{4,5}})"
        ),
        _pseudonymize_card,
        _passes_luhn,
    ),
    PiiKind(
        "card",
        _with_boundaries(rf"{_CARD_PREFIX_PATTERN}{_CARD_GROUPS_PATTERN}[ -]\d{{3}}"),
        _pseudonymize_card,
        _passes_luhn,
    ),
    PiiKind("card", _LONG_NUMBER_PATTERN, _pseudonymize_card),
    PiiKind("account", _LONG_NUMBER_PATTERN, _pseudonymize_account),
    PiiKind("ssn", _with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiKind(
        "ipv4",
        _with_boundaries(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        _pseudonymize_ipv4,
    ),
    PiiKind(
        "phone",
        _with_boundaries(
            rf"{_NANP_PHONE_PATTERN}|\+(?:{_KNOWN_PHONE_PATTERN}|[1-9]{_NEXT_DIGIT_PATTERN}{{7,14}})"
        ),
        _pseudonymize_phone,
    ),
    PiiKind(
        "date", _with_boundaries(DATE_PATTERN, not_before=r"\.?\d"), date_pseudonym
    ),
)
