"""Generators for random input tables with many ties, duplicates, nulls and conflicting values.

All data is synthetic, including the deliberately corrupted CSV text.
"""

import random
from datetime import date, timedelta

from tests.rows import (
    at,
    company_row,
    csv_line,
    csv_text,
    extract_rows,
    fund_row,
    landing_file,
    manifest_entry,
)

FUND_NAMES = [
    "Alder",
    "alder ",
    "Birch, L.P.",
    'Cedar "II"',
    "Érable",
    "ｚelkova",
    "𝒴ew",
    "",
    "Fir",
    "Gum",
    "Hazel",
    "Ivy",
]
FUND_SIZES = [
    1000,
    1000,
    3,
    7000.5,
    0,
    None,
    -50,
    2_000_000,
    1000,
    1000,
    64_000_000_000,
    1000,
]
QUARTER_ENDS = [
    date(year, month, 1) - timedelta(1)
    for year in (2023, 2024, 2025)
    for month in (1, 4, 7, 10)
][:10]
EDGE_CASE_DATES = [
    None,
    date(1989, 12, 31),
    date(1990, 1, 1),
    date(2024, 2, 29),
    date(2025, 4, 1),
    date(2025, 4, 2),
]
AMOUNTS = [
    100,
    100,
    200,
    300,
    10.5,
    -10.5,
    0.005,
    -0.005,
    0.0049,
    0,
    -100,
    33.3333,
    98765432109.8765,
    None,
]
TRANSACTION_INDEXES = [1, 1, 1, 1, 2, 2, 1.000021, 7, 0, -1.5, None]
LOCATIONS = ["USA", " usa ", "N/A", "", " France ", "\tFrance", " France", None]
COMPANY_NAMES = [
    "Other Assets",
    "other assets",
    "Twin  Works ",
    "twin works",
    "Ｔwin",
    "𝒯win",
    " ",
    None,
]
EXTRACT_TIMES = [
    at(12, 31, 23, 2023),
    at(4, 1, 0, 2024),
    at(4, 1, 5, 2024),
    at(9, 30, 23, 2024),
    at(12, 31, 1, 2024),
]
CORRUPTION_TOKENS = [
    '"',
    '""',
    ",",
    "x",
    " ",
    "\r",
    "-",
    ".",
    "1e3",
    "٣",
    "9" * 19,
    ".0",
]


def _perturb_row(
    rng: random.Random, row: dict, probability: float, **choices: list
) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < probability
    }


def _random_date(rng: random.Random) -> date | None:
    day = rng.choice(QUARTER_ENDS) + timedelta(
        rng.choice([0] * 12 + [-8, -7, -3, 3, 7])
    )
    return rng.choice(EDGE_CASE_DATES) if rng.random() < 0.06 else day


def _random_fund_row(rng: random.Random) -> dict:
    fund_idx = rng.randrange(len(FUND_NAMES))
    transaction_type = rng.choice(
        ["Valuation"] * 8
        + ["Commitment", "Call", "Distribution"] * 3
        + ["valuation", "Fee", None]
    )
    row = fund_row(
        transaction_type,
        _random_date(rng),
        rng.choice(AMOUNTS),
        rng.choice(TRANSACTION_INDEXES),
    )
    row |= {
        "fund_name": FUND_NAMES[fund_idx],
        "fund_size": FUND_SIZES[fund_idx],
        "country": LOCATIONS[fund_idx % len(LOCATIONS)],
    }
    row = _perturb_row(rng, row, 0.03, fund_name=[None])
    return _perturb_row(
        rng,
        row,
        0.03 * (fund_idx < 3),
        fund_size=FUND_SIZES,
        sector=["Credit", "", None],
        region=LOCATIONS,
    )


def _random_company_row(rng: random.Random) -> dict:
    fund_idx = rng.randrange(len(FUND_NAMES))
    company_id = rng.choice(
        [1, 10 + fund_idx, 30 + fund_idx, 50 + fund_idx // 2, 70 + fund_idx // 4]
    )
    row = company_row(
        company_id,
        _random_date(rng),
        rng.choice(AMOUNTS),
        rng.choice(TRANSACTION_INDEXES),
        fund_name=FUND_NAMES[fund_idx],
    )
    row |= {
        "country": LOCATIONS[company_id % len(LOCATIONS)],
        "sector": ["Energy", " Media", "N/A", " "][company_id % 4],
    }
    row |= {"company_name": "Other Assets"} if company_id == 1 else {}
    row = _perturb_row(
        rng,
        row,
        0.02,
        company_name=COMPANY_NAMES,
        sector=["Energy", None],
        region=LOCATIONS,
    )
    return _perturb_row(
        rng,
        row,
        0.03,
        fund_name=[None, " FIR"],
        company_id=[None],
        transaction_type=["Call", None],
    )


def _generate_deliveries(
    rng: random.Random, snapshot: list[dict], row_factory
) -> list[dict]:
    rows = []
    for record_id in rng.sample(range(10_000), len(snapshot) // 2):
        resent_row = _perturb_row(
            rng,
            rng.choice(snapshot),
            0.5,
            transaction_amount=AMOUNTS,
            transaction_index=TRANSACTION_INDEXES,
        )
        row = _perturb_row(
            rng, rng.choice([resent_row, row_factory(rng)]), 0.2, fund_size=FUND_SIZES
        )
        ingestion_metadata = {
            "record_id": record_id,
            "batch_id": rng.randint(1, 6),
            "extracted_at": at(
                rng.choice([4, 5, 9]), rng.choice([1, 30]), rng.choice([0, 23]), 2025
            ),
            "source_system": rng.choice(["portal", "mail"]),
        }
        rows.append(
            _perturb_row(rng, row, 0.03, fund_name=["Newcomer", " FIR"])
            | ingestion_metadata
        )
    rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _extracts(rng: random.Random, snapshot: list[dict]) -> list[dict]:
    rows = []
    for extracted_at in EXTRACT_TIMES:
        fund_updates = {
            name: {"fund_size": rng.choice(FUND_SIZES), "region": "Asia"}
            for name in rng.sample(FUND_NAMES, 4)
        }
        sampled_rows = [
            row | fund_updates.get(row["fund_name"], {})
            for row in snapshot[::2]
            if rng.random() < 0.9
        ]
        perturbed_rows = [
            _perturb_row(
                rng,
                row,
                0.05,
                transaction_amount=AMOUNTS,
                transaction_index=TRANSACTION_INDEXES,
            )
            for row in sampled_rows
        ]
        rows += extract_rows(extracted_at, *perturbed_rows)
    return rows


def _corrupt_line(rng: random.Random, line: str) -> str:
    position = rng.randrange(len(line) + 1)
    return rng.choice(
        [
            line,
            line,
            line,
            "",
            line[:position] + rng.choice(CORRUPTION_TOKENS) + line[position:],
        ]
    )


def _files(rng: random.Random, snapshots: dict[str, list[dict]]) -> list[dict]:
    files = []
    for file_id in range(40):
        table = rng.choice(list(snapshots))
        content = csv_text(
            table,
            *[
                _corrupt_line(rng, csv_line(table, row))
                for row in rng.sample(snapshots[table], 40)
            ],
        )
        content = rng.choice(
            [content] * 4
            + ["﻿" + content.replace("\n", "\r\n"), content[:-9], "\n" + content, ""]
        )
        files.append(
            landing_file(file_id, f"file_{rng.randrange(40)}.csv", table, content)
        )
    return rng.sample(files, len(files))


def _manifest(rng: random.Random, files: list[dict]) -> list[dict]:
    files_by_name = {
        file["file_name"]: file
        for file in [*files[3:], landing_file(99, "lost.csv", "fund_data", "")]
    }
    entries = [manifest_entry(file) for file in files_by_name.values()]
    entries = [
        _perturb_row(
            rng, e, 0.15, row_count=[0, None], sha256=[e["sha256"].upper(), "0", None]
        )
        for e in entries
    ]
    return entries + entries[:3]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    funds = [_random_fund_row(rng) for _ in range(400)]
    companies = [_random_company_row(rng) for _ in range(900)]
    snapshots = {
        "fund_data": funds + funds[:30],
        "company_data": companies + companies[:60],
    }
    files = _files(rng, snapshots)
    return snapshots | {
        "fund_deltas": _generate_deliveries(rng, funds, _random_fund_row),
        "company_deltas": _generate_deliveries(rng, companies, _random_company_row),
        "fund_extracts": _extracts(rng, funds),
        "company_extracts": _extracts(rng, companies),
        "landing_files": files,
        "landing_manifest": _manifest(rng, files),
    }
