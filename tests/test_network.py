"""Tests for fund and company network analysis, using small hand-verifiable datasets."""

from datetime import date

from fundnav.network.coinvestment import coinvestment_clusters, fund_overlap
from fundnav.network.identity import company_identity_groups, fund_rebrand_chains
from tests.compare import values
from tests.rows import Q1, Q2, Q3, Q4, company_row


def report(
    fund_name: str | None, report_date: date, *company_ids: int | None
) -> list[dict]:
    """Build the rows of a fund report, including the "Other Assets" plug that every real report has."""
    plug_row = company_row(
        1, report_date, 1, fund_name=fund_name, company_name="Other Assets"
    )
    return [
        plug_row,
        *[
            company_row(company_id, report_date, 1, fund_name=fund_name)
            for company_id in company_ids
        ],
    ]


def collect_rows(df) -> list[tuple]:
    return values(df, *df.columns)


def test_fund_links_ignore_plug_rows_and_null_keys(spark, tables):
    rows = (
        report("A", Q1, 2, 3) * 2 + report("B", Q2, 3, 4, 5) + report("C", Q3, 5, None)
    )
    data_dir = tables(
        company_data=rows
        + report("D", Q1, 6, None)
        + report(None, Q1, 2, 6)
        + report("E", Q1)
    )
    assert collect_rows(fund_overlap(spark, data_dir)) == [
        ("A", "B", 1, 2, 3, 1 / 4),
        ("B", "C", 1, 3, 1, 1 / 3),
    ]
    expected_clusters = [
        ("A", "A", 3, 4),
        ("B", "A", 3, 4),
        ("C", "A", 3, 4),
        ("D", "D", 1, 1),
    ]
    assert collect_rows(coinvestment_clusters(spark, data_dir)) == expected_clusters


def test_company_ids_are_grouped_transitively_by_normalized_name(spark, tables):
    names = {
        9: ["Oak  Ltd", "Elm"],
        5: [" oak ltd"],
        7: ["ELM", "Ash"],
        3: ["Ash", "Other Assets"],
    }
    names |= {2: [" "], 4: ["", None]}
    rows = [
        company_row(company_id, Q1, 1, company_name=name)
        for company_id in names
        for name in names[company_id]
    ]
    groups_df = company_identity_groups(spark, tables(company_data=rows))
    assert collect_rows(groups_df) == [
        (2, 2, 1),
        (4, 4, 1),
        (5, 5, 3),
        (7, 5, 3),
        (9, 5, 3),
    ]


def test_rebranded_funds_are_traced_to_original_name(spark, tables):
    rows = [
        *report("First", Q1, 2, 3, 4),
        *report("Later in the alphabet", Q1, 2, 3, 4),
        *report("Second", Q2, 2, 3, 5),
        *report("Second", Q3, 5, 6),
        *report("Second", date(2042, 6, 30), 5, 6),
        *report("Third", Q4, 5, 6),
        *report("Too different", Q2, 2, 7),
        *report("Too late", Q3, 2, 3, 4),
    ]
    chains_df = fund_rebrand_chains(spark, tables(company_data=rows))
    assert collect_rows(chains_df) == [
        ("Second", "First", 2, "First", 1),
        ("Third", "Second", 2, "First", 2),
    ]
