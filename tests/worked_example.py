"""Test data for a three-fund portfolio, small enough to verify by hand."""

from datetime import date

from tests.rows import company_row, fund_row

MILLION = 1_000_000

# Fund sizes, in millions.
FUND_SIZES = {"Palisade": 970, "Summitvale": 250, "Ironbrook": 50}

# Fund, transaction type, index, date, amount, and expected NAV (None unless this row determines that date's NAV).
TRANSACTIONS = [
    ("Palisade", "Commitment", 1, "2020-12-31", 9_700_000, None),
    ("Palisade", "Valuation", 1, "2020-12-31", 8_000_000, None),
    ("Palisade", "Valuation", 2, "2020-12-31", 8_500_000, 8_500_000),
    ("Palisade", "Valuation", 1, "2021-03-31", 9_000_000, 9_000_000),
    ("Palisade", "Valuation", 1, "2021-06-30", 9_800_000, 9_800_000),
    ("Palisade", "Call", 1, "2021-07-15", 1_000_000, 10_800_000),
    ("Palisade", "Distribution", 1, "2021-08-11", -300_000, 10_500_000),
    ("Palisade", "Valuation", 1, "2021-09-30", 11_000_000, 11_000_000),
    ("Palisade", "Valuation", 1, "2021-12-31", 12_000_000, 12_000_000),
    ("Ironbrook", "Commitment", 1, "2020-12-31", 50_000_000, None),
    ("Ironbrook", "Valuation", 1, "2020-12-31", 50_000_000, 50_000_000),
    ("Ironbrook", "Valuation", 1, "2021-06-30", 69_000_000, None),
    ("Ironbrook", "Valuation", 1.000021, "2021-06-30", 70_000_000, 70_000_000),
    ("Ironbrook", "Valuation", 1, "2021-12-31", 71_000_000, 71_000_000),
    ("Summitvale", "Commitment", 1, "2020-12-31", 12_500_000, None),
    ("Summitvale", "Valuation", 1, "2020-12-31", 10_000_000, 10_000_000),
    ("Summitvale", "Valuation", 1, "2021-03-31", 11_000_000, 11_000_000),
    ("Summitvale", "Valuation", 1, "2021-06-30", 12_000_000, 12_000_000),
    ("Summitvale", "Distribution", 1, "2021-07-01", -1_000_000, 11_000_000),
    ("Summitvale", "Valuation", 1, "2021-09-30", 12_000_000, 12_000_000),
    ("Summitvale", "Valuation", 1, "2021-12-31", 13_500_000, None),
    ("Summitvale", "Valuation", 7, "2021-12-31", 13_000_000, 13_000_000),
]

# Each holding is a fund, company id, company name, and gross valuations in millions on each report date.
REPORT_DATES = [
    "2020-06-30",
    "2020-12-31",
    "2021-03-31",
    "2021-06-30",
    "2021-09-30",
    "2021-12-31",
]
HOLDINGS = [
    ("Palisade", 101, "Brightridge", [None, 150, 160, 175, 200, 220]),
    ("Palisade", 916, "Zephiron", [None, 200, 210, 230, 250, 270]),
    ("Palisade", 102, "Holding A", [None, 120, 130, 140, 160, 175]),
    ("Palisade", 103, "Holding B", [None, 130, 135, 150, 170, 185]),
    ("Palisade", 104, "Holding C", [None, 110, 115, 125, 140, 155]),
    ("Palisade", 105, "Holding D", [None, 120, 130, 135, 150, 165]),
    ("Palisade", 1, "Other Assets", [None, 20, 20, 25, 30, 30]),
    ("Summitvale", 201, "Axentis", [None, 15, 18, 20, 21, 23]),
    ("Summitvale", 202, "Stellarion", [None, 17, 20, 22, 23, 25]),
    ("Summitvale", 916, "Zephiron", [None, 155, 180, 192, 190, 205]),
    ("Summitvale", 1, "Other Assets", [None, 5, 6, 6, 6, 7]),
    ("Ironbrook", 301, "Solstice", [66, 47, None, None, None, 67]),
    ("Ironbrook", 1, "Other Assets", [4, 3, None, None, None, 4]),
]

FUND_ROWS = [
    fund_row(
        txn_type,
        date.fromisoformat(txn_date),
        amount,
        index,
        fund_name=fund,
        fund_size=FUND_SIZES[fund] * MILLION,
    )
    for fund, txn_type, index, txn_date, amount, _ in TRANSACTIONS
]
COMPANY_ROWS = [
    company_row(
        company_id,
        date.fromisoformat(report_date),
        valuation * MILLION,
        fund_name=fund,
        company_name=name,
    )
    for fund, company_id, name, valuations in HOLDINGS
    for report_date, valuation in zip(REPORT_DATES, valuations)
    if valuation
]
EXPECTED_FUND_NAVS = sorted(
    (fund, date.fromisoformat(txn_date), nav)
    for fund, _, _, txn_date, _, nav in TRANSACTIONS
    if nav
)
