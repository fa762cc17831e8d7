"""Tests that landing files and full extracts are loaded exactly once across reruns, failures and redeliveries."""

import os
from pathlib import Path

from fundnav.crosscheck import build_crosscheck_sql
from fundnav.plans.archive import archive_extracts
from fundnav.plans.landing import (
    FILE_STATUSES,
    files_to_company_nav,
    land_fund_files,
    read_landed_rows,
    read_rejected_lines,
)
from fundnav.sources.tables import read_table
from fundnav.sources.warehouse import Warehouse
from fundnav.streaming.raw import land_company_files
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_same_table,
    connect_duckdb,
    values,
)
from tests.rows import (
    Q1,
    Q2,
    add_rows,
    at,
    company_row,
    csv_text,
    extract_rows,
    fund_row,
    landing_file,
    manifest_entry,
)
from tests.stops import stopping_after


def fund_file(file_id, file_name, *lines):
    return landing_file(file_id, file_name, "fund_data", csv_text("fund_data", *lines))


def company_file(file_id, file_name, *lines):
    return landing_file(
        file_id, file_name, "company_data", csv_text("company_data", *lines)
    )


def write_landing_file(path: Path, content: str, month: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    os.utime(path, (at(month).timestamp(),) * 2)


def test_rerun_loads_only_new_file_names(spark, tables, warehouse_dir):
    # The second data line is deliberately malformed.
    first_file = fund_file(
        1, "a.csv", fund_row("Call", Q1, 1), '"Fund,1000', "", fund_row("Call", Q1, 2)
    )
    data_dir = tables(landing_files=[first_file, company_file(2, "b.csv")])
    land_fund_files(spark, data_dir, warehouse_dir)
    later_files = [
        fund_file(3 + n, name, fund_row("Call", Q2, 3 + n))
        for n, name in enumerate(["a.csv", "b.csv", "c.csv"])
    ]
    add_rows(data_dir, "landing_files", later_files)
    with stopping_after(Warehouse, "append", "raw/fund_data"):
        land_fund_files(spark, data_dir, warehouse_dir)
    for _ in range(2):
        landed_df = land_fund_files(spark, data_dir, warehouse_dir)
        lineage = values(landed_df, "file_name", "line_number", "transaction_amount")
        assert lineage == [("a.csv", 2, 1), ("a.csv", 5, 2), ("c.csv", 2, 5)]
    rejects_df = read_rejected_lines(Warehouse(spark, warehouse_dir), "fund_data")
    assert values(rejects_df, "line_number", "reason", "raw_line") == [
        (3, "bad_quoting", '"Fund,1000')
    ]
    assert list(Path(warehouse_dir).glob("raw/fund_data/*/extract_date=2022-01-01"))


def test_loads_files_from_landing_directory(spark, tmp_path, warehouse_dir):
    landing_dir = tmp_path / "landing"
    windows_text = "﻿" + csv_text(
        "fund_data", fund_row("Call", "31/03/2021", 1, fund_name='É, "I"')
    )
    write_landing_file(
        landing_dir / "january/fund_data a+b.csv",
        windows_text.replace("\n", "\r\n"),
        month=1,
    )
    write_landing_file(
        landing_dir / "february/fund_data a+b.csv",
        csv_text("fund_data", fund_row("Call", Q1, 2)),
        month=2,
    )
    write_landing_file(
        landing_dir / "company_data_a.csv",
        csv_text("company_data", company_row(2, Q1, 3)),
        month=1,
    )
    landed_df = land_fund_files(
        spark, "unused", warehouse_dir, landing_dir=str(landing_dir)
    )
    actual = values(
        landed_df,
        "file_name",
        "extracted_at",
        "fund_name",
        "transaction_date",
        "region",
    )
    assert actual == [("fund_data a+b.csv", at(1), 'É, "I"', Q1, "Europe")]


def test_file_stream_loads_exactly_once_across_restarts(spark, tmp_path, warehouse_dir):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream():
        return values(
            land_company_files(
                spark, "unused", warehouse_dir, landing_dir=str(landing_dir)
            ),
            "company_id",
        )

    assert run_stream() == []
    write_landing_file(
        landing_dir / "company_data_a.csv",
        csv_text("company_data", company_row("42.0", Q1, 1)),
        month=2,
    )
    assert run_stream() == [42]
    write_landing_file(
        landing_dir / "again/company_data_a.csv",
        csv_text("company_data", company_row(43, Q1, 1)),
        month=3,
    )
    write_landing_file(
        landing_dir / "company_data_backdated.csv",
        csv_text("company_data", company_row(44, Q1, 1)),
        month=1,
    )
    with stopping_after(Warehouse, "append", "raw/company_data"):
        run_stream()
    assert run_stream() == [42, 44]


def test_valid_redelivery_replaces_truncated_file(spark, tables, warehouse_dir):
    funds_file = fund_file(1, "funds.csv", fund_row("Valuation", Q1, 30))
    complete_file = company_file(
        3, "companies.csv", company_row(2, Q1, 100), company_row(3, Q1, 200)
    )
    truncated_file = company_file(2, "companies.csv", company_row(2, Q1, 100))
    data_dir = tables(
        landing_files=[funds_file, truncated_file],
        landing_manifest=[*map(manifest_entry, [funds_file, complete_file])],
    )
    assert files_to_company_nav(spark, data_dir, warehouse_dir).isEmpty()
    statuses_df = Warehouse(spark, warehouse_dir).read(FILE_STATUSES)
    assert values(statuses_df, "file_id", "status") == [
        (1, "ok"),
        (2, "row_count_mismatch"),
    ]

    add_rows(data_dir, "landing_files", [complete_file])
    with stopping_after(Warehouse, "replace", "presentation/fct_fund_nav"):
        files_to_company_nav(spark, data_dir, warehouse_dir)
    nav_df = files_to_company_nav(spark, data_dir, warehouse_dir)
    assert values(nav_df, "company_id", "investor_company_nav") == [(2, 10), (3, 20)]
    assert (
        read_landed_rows(
            Warehouse(spark, warehouse_dir), "company_data", verified=True
        ).count()
        == 2
    )


def test_file_to_nav_pipeline_matches_equivalent_sql_steps(spark, messy_dir):
    nav_df = files_to_company_nav(spark, messy_dir)
    with connect_duckdb(messy_dir) as connection:
        valid_files_sql = f"SELECT min(file_id) FROM ({build_crosscheck_sql('verify_manifest')}) WHERE status = 'ok' GROUP BY file_name"
        accepted_lines_sql = f"FROM ({build_crosscheck_sql('parsed_lines')}) WHERE reason IS NULL AND file_id IN ({valid_files_sql})"
        for table in ("fund_data", "company_data"):
            connection.sql(
                f"{accepted_lines_sql} AND source_table = '{table}'"
            ).create_view(table)
        expected = (
            connection.sql(build_crosscheck_sql("fct_company_nav_implied"))
            .select(*nav_df.columns)
            .to_arrow_table()
        )
    assert expected.num_rows > 0
    assert_same_table(nav_df.toArrow(), expected)


def test_extract_archive_is_append_only_and_atomic(spark, tables, warehouse_dir):
    rows = [
        fund_row("Call", Q1, 1),
        fund_row("Call", Q1, 1),
        fund_row(None, None, None, None),
    ]
    data_dir = tables(fund_extracts=extract_rows(at(1), *rows))

    def read_archive():
        return Warehouse(spark, warehouse_dir).read("archive/fund_extracts")

    archive_extracts(spark, data_dir, warehouse_dir)
    initial_files = set(read_archive().inputFiles())
    add_rows(data_dir, "fund_extracts", extract_rows(at(1, hour=9), *rows))
    with stopping_after(Warehouse, "append", "archive/fund_extracts"):
        archive_extracts(spark, data_dir, warehouse_dir)
    assert set(read_archive().inputFiles()) == initial_files
    assert_matches_sql(
        archive_extracts(spark, data_dir, warehouse_dir), "archive_extracts", data_dir
    )
    assert set(read_archive().inputFiles()) > initial_files
    source_df = read_table(spark, data_dir, "fund_extracts")
    assert_same_rows(read_archive().select(source_df.columns), source_df)
    expected_lineage = [
        (f"part-{file_index}.parquet", row_number)
        for file_index in (0, 1)
        for row_number in (1, 2, 3)
    ]
    assert values(read_archive(), "file_name", "row_number") == expected_lineage
