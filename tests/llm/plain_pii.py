"""Pure-Python reference for pseudonymizing numbers and dates, using a brute-force search over word spans."""

import calendar
import hashlib
import re
from datetime import date, datetime

IBAN_LENGTHS = {"BE": 16, "NO": 15, "DE": 22, "GB": 22, "ES": 24, "MT": 31}
DATE_FORMATS = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y", "%d %B %Y"]


def sha256(*parts) -> str:
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()


def feistel(
    digits: list[int], radices: list[int], secret: str, sign: int = 1
) -> list[int]:
    """Apply the mixed-radix Feistel network, or its inverse when ``sign`` is -1."""
    state = list(digits)
    for round_index in range(10)[::sign]:
        digest = sha256(secret, round_index, *state[1 - round_index % 2 :: 2])
        for i in range(round_index % 2, len(state), 2):
            state[i] = (state[i] + sign * int(sha256(digest, i)[:15], 16)) % radices[i]
    return state


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall(r"\d", text)]


def replace_digits(text: str, digits: list[int]) -> str:
    remaining = iter(digits)
    return re.sub(r"\d", lambda _: str(next(remaining)), text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


def append_luhn_digit(payload: str) -> str:
    return next(
        payload + digit for digit in "0123456789" if passes_luhn(payload + digit)
    )


def build_iban(country: str, account: str) -> str:
    number = int(
        "".join(str(int(char, 36)) for char in f"{account}{country}00".replace(" ", ""))
    )
    return f"{country}{98 - number % 97:02}{account}"


def encrypt_digits(text: str, secret: str) -> str:
    return replace_digits(text, feistel(extract_digits(text), [10] * len(text), secret))


def iban(value: str, secret: str) -> str | None:
    country, account = value[:2], value[4:]
    if re.fullmatch(r"[A-Z\d ]+", value) and len(
        value.replace(" ", "")
    ) == IBAN_LENGTHS.get(country):
        if value == build_iban(country, account):
            return build_iban(country, encrypt_digits(account, secret + country))


def card(value: str, secret: str) -> str | None:
    pattern = r"\d{13,19}|(2[2-7]|[3-6]\d)\d\d(([ -]\d{4}){3}( \d{3})?| \d{6} \d{5})"
    if re.fullmatch(pattern, value) and passes_luhn(value):
        return append_luhn_digit(
            value[0] + encrypt_digits(value[1:-1], secret + value[0])
        )


def ssn(value: str, secret: str) -> str | None:
    if re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value):
        areas, (area, group, serial) = [n for n in range(1, 900) if n != 666], map(
            int, value.split("-")
        )
        area, group, serial = feistel(
            [areas.index(area), group - 1, serial - 1], [898, 99, 9999], secret
        )
        return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"


def ipv4(value: str, secret: str) -> str | None:
    if (
        re.fullmatch(r"\d+(\.\d+){3}", value)
        and max(octets := list(map(int, value.split(".")))) < 256
    ):
        domains = [
            next(
                domain
                for domain in (range(10), range(10, 100), range(100, 256))
                if o in domain
            )
            for o in octets
        ]
        encrypted = feistel(
            [domain.index(octet) for domain, octet in zip(domains, octets)],
            list(map(len, domains)),
            secret,
        )
        return ".".join(str(domain[i]) for domain, i in zip(domains, encrypted))


def phone(value: str, secret: str) -> str | None:
    if re.fullmatch(r"(\+1 )?\(\d{3}\) \d{3}-\d{4}|\+44( ?\d){10}", value):
        country_code = extract_digits(value)[:-10]
        national_number = extract_digits(value)[-10:]
        suffix = [
            (national_number[i] + int(sha256(secret, *national_number[:i])[:15], 16))
            % 10
            for i in range(6, 10)
        ]
        return replace_digits(
            value,
            country_code + feistel(national_number[:6], [10] * 6, secret) + suffix,
        )


def pseudonymize_date(original: date, secret: str) -> date:
    month_days = [
        (month, day + 1)
        for month in range(1, 13)
        for day in range(calendar.monthrange(2000, month)[1])
    ]
    ambiguous_ascending = [
        (month, day) for month, day in month_days if month < day <= 12
    ]
    domains = [
        [pair for pair in month_days if pair[1] > 12],
        ambiguous_ascending,
        [pair[::-1] for pair in ambiguous_ascending],
    ]
    days = next(
        (domain for domain in domains if (original.month, original.day) in domain),
        [(n, n) for n in range(1, 13)],
    )
    start_year = original.year - (original.year - 1900) % 200
    years = range(max(start_year, 1), min(start_year + 200, 10_000))
    state = [years.index(original.year), days.index((original.month, original.day))]
    while True:
        state = feistel(state, [len(years), len(days)], f"{secret}{years[0]}")
        if days[state[1]] != (2, 29) or calendar.isleap(years[state[0]]):
            return date(years[state[0]], *days[state[1]])


def written_date(value: str, secret: str) -> str | None:
    for date_format in DATE_FORMATS:
        try:
            pseudonym = pseudonymize_date(
                datetime.strptime(value, date_format).date(), secret
            )
        except ValueError:
            continue
        return pseudonym.strftime(
            date_format.replace("%d ", f"{pseudonym.day} ").replace(
                "%Y", f"{pseudonym.year:04}"
            )
        )


def reference_pseudonymize(text: str, key: str) -> str:
    """Pseudonymize valid PII in single-spaced text, matching higher-confidence types and shorter spans first."""
    words, matched_indices = text.split(" "), set()
    pseudonymizers = {
        "iban": iban,
        "card": card,
        "ssn": ssn,
        "ipv4": ipv4,
        "phone": phone,
        "date": written_date,
    }
    spans = [
        (start, stop)
        for start in range(len(words))
        for stop in range(start + 1, min(start + 9, len(words)) + 1)
    ]
    for pii_type, pseudonymizer in pseudonymizers.items():
        for start, stop in spans:
            if matched_indices.isdisjoint(range(start, stop)) and (
                pseudonym := pseudonymizer(
                    " ".join(words[start:stop]), f"{key}|{pii_type}|"
                )
            ):
                words[start:stop] = pseudonym.split(" ")
                matched_indices.update(range(start, stop))
    return " ".join(words)
