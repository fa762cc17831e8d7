"""Tests that gated publication detects changes by content: in-place corrections trigger a rebuild, file rewrites do not."""

from pathlib import Path

import pyarrow.parquet as pq

from fundnav.plans import publication
from fundnav.plans.archive import archive_extracts
from fundnav.plans.layers import stored_name
from fundnav.plans.publication import gated_publication
from fundnav.sources.extracts import extract_contents
from fundnav.sources.tables import read_table
from fundnav.sources.warehouse import Warehouse
from tests.compare import values
from tests.rows import Q1, arrow_table, at, company_row, extract_rows, fund_row

FUND_ROWS = extract_rows(
    at(1), fund_row("Commitment", Q1, 100), fund_row("Valuation", Q1, 5)
)


def overwrite_input_table(data_dir: str, table: str, rows: list[dict]) -> None:
    pq.write_table(
        arrow_table(table, rows), Path(data_dir, f"{table}.parquet", "part-0.parquet")
    )


def test_extract_modified_in_place_is_revalidated(spark, tables, warehouse_dir):
    invalid_rows, corrected_rows = (
        extract_rows(at(1), company_row(company_id, Q1, 50)) for company_id in (None, 2)
    )
    data_dir = tables(fund_extracts=FUND_ROWS, company_extracts=invalid_rows)
    nav_table = stored_name("fct_company_nav")
    assert values(gated_publication(spark, data_dir, warehouse_dir), "published") == [
        False
    ]

    overwrite_input_table(data_dir, "company_extracts", corrected_rows)
    assert values(gated_publication(spark, data_dir, warehouse_dir), "published") == [
        True
    ]
    assert values(
        Warehouse(spark, warehouse_dir).read(nav_table),
        "company_id",
        "investor_company_nav",
    ) == [(2, 5)]

    overwrite_input_table(data_dir, "company_extracts", invalid_rows)
    assert values(gated_publication(spark, data_dir, warehouse_dir), "published") == [
        False
    ]
    assert nav_table not in Warehouse(spark, warehouse_dir)


def test_rewritten_files_with_same_rows_are_read_once_without_rebuild(
    spark, tables, warehouse_dir, monkeypatch
):
    data_dir = tables(
        fund_extracts=FUND_ROWS,
        company_extracts=extract_rows(at(1), company_row(2, Q1, 50)),
    )
    gated_publication(spark, data_dir, warehouse_dir)
    candidate_paths = set(Path(warehouse_dir, "candidates").rglob("*"))
    rows_read = []

    def spy_extract_contents(df):
        rows_read.append(df.count())
        return extract_contents(df)

    def run_and_count_rows_read() -> int:
        rows_read.clear()
        assert values(
            gated_publication(spark, data_dir, warehouse_dir), "published"
        ) == [True]
        return sum(rows_read)

    monkeypatch.setattr(publication, "extract_contents", spy_extract_contents)
    overwrite_input_table(data_dir, "fund_extracts", FUND_ROWS[::-1])
    assert [run_and_count_rows_read(), run_and_count_rows_read()] == [3, 0]
    archive_extracts(spark, data_dir, warehouse_dir)
    assert values(
        gated_publication(spark, warehouse_dir, warehouse_dir), "published"
    ) == [True]
    assert set(Path(warehouse_dir, "candidates").rglob("*")) == candidate_paths


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark, tables):
    row_a = fund_row("Call", Q1, 1, country="Asia", region=None)
    row_b = fund_row("Call", Q1, 2)
    swapped_null_row = row_a | {"country": None, "region": "Asia"}
    variants = [
        [row_a, row_b],
        [row_b, row_a],
        [swapped_null_row, row_b],
        [row_a, row_a],
        [row_b, row_b],
    ]
    rows = [
        row
        for month, variant in enumerate(variants, 1)
        for row in extract_rows(at(month), *variant)
    ]
    checksums = extract_contents(
        read_table(spark, tables(fund_extracts=rows), "fund_extracts")
    )
    baseline, *other_checksums = map(checksums.get, sorted(checksums))
    assert baseline == other_checksums[0] and len(set(other_checksums)) == 4
