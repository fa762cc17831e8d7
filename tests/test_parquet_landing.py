"""Tests for exactly-once ingestion of Parquet files, however they are split or ordered. Corrupt files are synthetic."""

import csv
import hashlib
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundnav.cli import main
from fundnav.history.dimensions import company_history_scd2
from fundnav.history.reported_nav import (
    company_nav_as_known_at,
    nav_as_known_at,
    published_nav_revisions,
)
from fundnav.history.revisions import bitemporal_fund_transactions, silent_changes
from fundnav.plans import parquet_landing
from fundnav.plans.archive import archive_extracts, update_archive
from fundnav.plans.layers import stored_name
from fundnav.plans.parquet_landing import (
    ANNOUNCED_FILES,
    land_parquet_deliveries,
    publish_deliveries,
)
from fundnav.sources.tables import read_table
from fundnav.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, values
from tests.measure import recorded_scans, recorded_stages
from tests.messy import generate_messy_tables
from tests.rows import (
    Q1,
    Q2,
    add_rows,
    arrow_table,
    at,
    company_row,
    extract_rows,
    fund_row,
)
from tests.stops import stopping_after

FUNDS = "fund_extracts"
COMPANIES = "company_extracts"


def calls(month: int, *amounts: int) -> pa.Table:
    return arrow_table(
        FUNDS,
        extract_rows(
            at(month),
            *[fund_row("Call", Q1, amount, country=None) for amount in amounts],
        ),
    )


class Sender:
    """Fake upstream source that writes files to a landing directory and maintains its manifest."""

    def __init__(self, landing_dir: Path):
        self.folder, self.entries = landing_dir, []

    def write(self, name: str, table: pa.Table) -> Path:
        (self.folder / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, self.folder / name, row_group_size=500)
        return self.folder / name

    def send(
        self, name: str, table: pa.Table, month: int = 1, **manifest_overrides
    ) -> Path:
        checksum = hashlib.sha256(self.write(name, table).read_bytes()).hexdigest()
        entry = {
            "file_name": name,
            "source_table": FUNDS,
            "extracted_at": at(month),
            "row_count": len(table),
        }
        self.entries.append(entry | {"sha256": checksum.upper()} | manifest_overrides)
        self.write("manifest.parquet", arrow_table("landing_manifest", self.entries))
        return self.folder / name


@pytest.fixture
def sender(tmp_path) -> Sender:
    return Sender(tmp_path / "landing [new]")


def read_stored_rows(
    spark, warehouse_dir: str, table: str = f"raw/{FUNDS}"
) -> list[tuple]:
    return values(
        Warehouse(spark, warehouse_dir).read(table),
        "file_name",
        "row_number",
        "transaction_amount",
    )


def test_invalid_files_are_rejected_individually_until_valid_copy_arrives(
    spark, sender, warehouse_dir
):
    def land_and_get_statuses() -> dict[str, str]:
        report_df = land_parquet_deliveries(spark, str(sender.folder), warehouse_dir)
        return {
            name.removesuffix(".parquet"): status
            for name, status in values(report_df, "file_name", "status")
        }

    for name in ("day=1/a+b {é}", "changed", "longer", "cut", "twice", "twice"):
        sender.send(f"{name}.parquet", calls(1, 5, 5))
    sender.write("changed.parquet", calls(1, 5, 6))
    sender.write("longer.parquet", calls(1, 5, 5, 5))
    (sender.folder / "cut.parquet").write_bytes(
        (sender.folder / "cut.parquet").read_bytes()[:-20]
    )
    sender.send("stray.parquet", calls(1, 5, 5), file_name="lost.parquet")
    sender.send(
        "mistyped.parquet", calls(1, 5).set_column(2, "fund_size", pa.array(["large"]))
    )
    sender.send("narrow.parquet", calls(1, 5).select(["extracted_at", "region"]))
    sender.send("unsigned.parquet", calls(1, 5), sha256=None)
    sender.send("foreign.parquet", calls(1, 5), source_table="orders")
    sender.send("empty.parquet", calls(1))
    for row_count in (1, 2):
        sender.send("disputed.parquet", calls(1, 5), row_count=row_count)

    permanent_errors = {
        "stray": "unlisted",
        "mistyped": "row_count_mismatch",
        "unsigned": "checksum_mismatch",
    }
    permanent_errors |= {
        "foreign": "unknown_table",
        "disputed": "conflicting_entries",
        "narrow": "missing_columns",
    }
    transient_errors = {
        "changed": "checksum_mismatch",
        "longer": "row_count_mismatch",
        "cut": "row_count_mismatch",
    }
    transient_errors |= {"lost": "missing"}
    valid_files = ["day=1/a+b {é}", "twice"]
    assert (
        land_and_get_statuses()
        == permanent_errors
        | transient_errors
        | dict.fromkeys([*valid_files, "empty"], "landed")
    )
    assert read_stored_rows(spark, warehouse_dir) == [
        (f"{name}.parquet", row, 5) for name in valid_files for row in (1, 2)
    ]
    missing_columns_row = (
        Warehouse(spark, warehouse_dir)
        .read(ANNOUNCED_FILES)
        .filter("status = 'missing_columns'")
        .first()
    )
    assert missing_columns_row.lacking_columns == calls(1).column_names[1:-1]

    for name in transient_errors:
        sender.write(f"{name}.parquet", calls(1, 5, 5))
    already_landed = dict.fromkeys([*valid_files, "empty"], "already_landed")
    assert land_and_get_statuses() == permanent_errors | already_landed | dict.fromkeys(
        transient_errors, "landed"
    )
    landed_files = sorted([*valid_files, *transient_errors])
    assert read_stored_rows(spark, warehouse_dir) == [
        (f"{name}.parquet", row, 5) for name in landed_files for row in (1, 2)
    ]


def test_late_file_is_appended_after_interrupted_run_without_rewrites(
    spark, tmp_path, sender, warehouse_dir
):
    def list_data_files() -> set[str]:
        return set(Warehouse(spark, warehouse_dir).read(f"raw/{FUNDS}").inputFiles())

    sender.send("first.parquet", calls(1, 1, 2))
    assert (
        main(
            [
                "land_parquet_deliveries",
                str(sender.folder),
                "--warehouse-dir",
                warehouse_dir,
                "--show",
                "0",
            ]
        )
        == 0
    )
    initial_files = list_data_files()
    late_sender = Sender(tmp_path / "later")
    late_sender.send("second.parquet", calls(1, 2).drop_columns("extracted_at"))
    late_sender.send("first.parquet", calls(1, 9))
    with (tmp_path / "manifest.csv").open("w") as manifest:
        csv.writer(manifest).writerows(
            [late_sender.entries[0], *(entry.values() for entry in late_sender.entries)]
        )
    job_args = [str(late_sender.folder), warehouse_dir, manifest.name]
    with stopping_after(Warehouse, "upsert", ANNOUNCED_FILES):
        land_parquet_deliveries(spark, *job_args)
    assert list_data_files() == initial_files

    report_df = land_parquet_deliveries(spark, *job_args)
    assert parquet_landing.has_rejected_files(report_df)
    assert values(
        report_df,
        "file_name",
        "status",
        "stored_rows",
        "last_row_number",
        "control_total",
    ) == [
        ("first.parquet", "name_reused", 2, 2, 3),
        ("manifest.parquet", "unlisted", 0, 0, 0),
        ("second.parquet", "landed", 1, 1, 2),
    ]
    assert list_data_files() > initial_files and all(
        "/extract_date=2022-01-01/" in file for file in list_data_files()
    )


def test_row_numbers_are_preserved_across_file_splits(
    spark, sender, warehouse_dir, settings
):
    sender.send("large.parquet", calls(1, *range(1, 4_001)))
    settings({"spark.sql.files.maxPartitionBytes": "8000"})
    with recorded_scans(spark) as scans:
        land_parquet_deliveries(spark, str(sender.folder), warehouse_dir)
    assert (
        all(scan.tasks > 3 for scan in scans if scan.rows == 4_000)
        and max(scans).rows == 4_000
    )
    assert read_stored_rows(spark, warehouse_dir) == [
        ("large.parquet", number, number) for number in range(1, 4_001)
    ]
    with recorded_scans(spark) as scans:
        land_parquet_deliveries(spark, str(sender.folder), warehouse_dir)
    assert max(scans).rows < 10


def test_file_modified_after_verification_is_not_landed(
    spark, sender, warehouse_dir, monkeypatch
):
    sender.send("a.parquet", calls(1, 1))
    original_read = parquet_landing.read_deliveries

    def overwrite_then_read(files, table):
        if table == FUNDS:
            sender.write("a.parquet", calls(1, 2))
        return original_read(files, table)

    monkeypatch.setattr(parquet_landing, "read_deliveries", overwrite_then_read)
    with pytest.raises(OSError, match="changed while"):
        land_parquet_deliveries(spark, str(sender.folder), warehouse_dir)
    assert list(Warehouse(spark, warehouse_dir)) == []


def test_extract_is_published_only_after_all_manifest_files_land(
    spark, sender, warehouse_dir
):
    def publish() -> list[tuple]:
        outcomes_df = publish_deliveries(spark, str(sender.folder), warehouse_dir)
        return values(
            outcomes_df, "extracted_at", "published", "serving_company_nav_rows"
        )

    funds = arrow_table(
        FUNDS,
        extract_rows(
            at(1), fund_row("Commitment", Q1, 100), fund_row("Valuation", Q1, 5)
        ),
    )
    companies = arrow_table(COMPANIES, extract_rows(at(1), company_row(2, Q1, 50)))
    sender.send("funds.parquet", funds)
    sender.send("companies.parquet", companies, source_table=COMPANIES).write_bytes(
        b"cut short"
    )
    assert publish() == [] and stored_name("fct_fund_nav") not in Warehouse(
        spark, warehouse_dir
    )
    sender.write("companies.parquet", companies)
    assert publish() == [(at(1), True, 1)]
    assert values(
        nav_as_known_at(spark, "unused", [date(2022, 6, 1)], warehouse_dir), "nav"
    ) == [5]


def test_incremental_archive_matches_full_load(spark, tables, warehouse_dir):
    messy_tables = {
        name: generate_messy_tables(seed=1)[name] * 2 for name in (FUNDS, COMPANIES)
    }
    data_dir = tables(**{name: rows[::3] for name, rows in messy_tables.items()})
    archive_extracts(spark, data_dir, warehouse_dir)
    for name, rows in messy_tables.items():
        add_rows(data_dir, name, rows[1::3] + rows[2::3])
    assert_matches_sql(
        archive_extracts(spark, data_dir, warehouse_dir), "archive_extracts", data_dir
    )
    paths_before = set(Path(warehouse_dir).rglob("*"))
    warehouse = update_archive(spark, data_dir, warehouse_dir)
    assert set(Path(warehouse_dir).rglob("*")) == paths_before
    for name in messy_tables:
        source_df = read_table(spark, data_dir, name)
        assert_same_rows(
            warehouse.read(f"archive/{name}").select(source_df.columns), source_df
        )
    for job in (silent_changes, bitemporal_fund_transactions, company_history_scd2):
        assert_matches_sql(job(spark, warehouse_dir), job.__name__, data_dir)


def test_overwritten_source_files_append_only_new_rows_to_archive(
    spark, sender, warehouse_dir
):
    def overwrite_and_archive(*amounts: int) -> list[tuple]:
        sender.write(f"{FUNDS}.parquet", calls(1, *amounts))
        update_archive(spark, str(sender.folder), warehouse_dir)
        return [
            row[1:]
            for row in read_stored_rows(spark, warehouse_dir, f"archive/{FUNDS}")
        ]

    sender.write(f"{COMPANIES}.parquet", arrow_table(COMPANIES, []))
    assert overwrite_and_archive(1, 2) == [(1, 1), (2, 2)]
    assert overwrite_and_archive(2, 1, 2, 3) == [(1, 1), (2, 2), (3, 2), (4, 3)]
    assert overwrite_and_archive(3) == [(1, 1), (2, 2), (3, 2), (4, 3)]


def test_point_in_time_nav_from_warehouse_prunes_partitions(
    spark, tables, warehouse_dir
):
    funds = [
        row
        for month in range(1, 7)
        for row in extract_rows(at(month), fund_row("Valuation", Q2, month))
    ]
    companies = [
        row
        for month in range(1, 7)
        for row in extract_rows(at(month), company_row(month, Q2, 50))
    ]
    data_dir = tables(fund_extracts=funds, company_extracts=companies)
    update_archive(spark, data_dir, warehouse_dir)
    with recorded_scans(spark) as scans:
        nav_df = nav_as_known_at(
            spark,
            "unused",
            [date(2021, 1, 1), date(2022, 2, 15), date(2022, 5, 1)],
            warehouse_dir,
        )
    assert scans == []
    assert {Path(file).parent.name[-10:] for file in nav_df.inputFiles()} == {
        "2022-02-01",
        "2022-05-01",
    }
    assert values(nav_df, "as_of_date", "nav") == [
        (date(2022, 2, 15), 2),
        (date(2022, 5, 1), 5),
    ]
    as_of_date = date(2022, 3, 9)
    expected_df = company_nav_as_known_at(spark, data_dir, as_of_date)
    assert_same_rows(
        company_nav_as_known_at(spark, "unused", as_of_date, warehouse_dir), expected_df
    )
    assert_matches_sql(
        published_nav_revisions(spark, data_dir, warehouse_dir),
        "published_nav_revisions",
        data_dir,
    )


def test_file_verification_does_not_shuffle_data_rows(
    spark, sender, warehouse_dir, large_tables
):
    undated_table = arrow_table(FUNDS, extract_rows(None, fund_row("Call", Q1, 1)))
    sender.send("dated.parquet", calls(3, *range(2_000)), month=2, row_count=1)
    sender.send(
        "mixed.parquet",
        pa.concat_tables([calls(3, *range(2_000)), undated_table]),
        month=2,
        row_count=1,
    )
    with recorded_stages(spark) as stages:
        land_parquet_deliveries(spark, str(sender.folder), warehouse_dir)
    files_df = Warehouse(spark, warehouse_dir).read(ANNOUNCED_FILES)
    actual = sorted(values(files_df, "file_name", "actual_rows", "first_extracted_at"))
    assert actual == [("dated.parquet", 2_000, at(3)), ("mixed.parquet", 2_001, at(2))]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 200
