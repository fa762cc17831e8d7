"""Tests that reading CSV files in splits yields the same rows, rejects and line numbers as a whole-file read."""

import gzip
import hashlib
import os
import random
from pathlib import Path

import pytest

from fundnav.cli import main
from fundnav.plans.landing import (
    FileNameConflictError,
    bulk_load_history,
    read_landed_rows,
    landing_rejects,
    read_rejected_lines,
    verify_manifest,
)
from fundnav.sources import deliveries, listing
from fundnav.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_same_table,
    run_crosscheck_sql,
    values,
)
from tests.measure import recorded_scans, recorded_stages
from tests.messy import generate_messy_tables
from tests.rows import Q1, at, company_row, csv_line, csv_text, fund_row, landing_file
from tests.stops import stopping_after


def split_size_settings(split_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(split_bytes),
    }


def write(path: Path, content: str | bytes, mtime_offset_seconds: int = 0) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (at(1).timestamp() + mtime_offset_seconds,) * 2)
    return str(path)


@pytest.fixture(scope="module")
def history() -> str:
    """Return CSV text with valid and deliberately malformed lines, a line spanning many splits, and no final newline."""
    rng = random.Random(5)
    valid_lines = [
        csv_line("company_data", company_row(n, Q1, n, sector="É, 日本"))
        for n in range(9)
    ]
    malformed_lines = [
        "",
        "\r",
        "\r\r",
        '"Fund,1',
        "a\rb",
        "Fund,1",
        valid_lines[0].replace("2021", "2O21"),
        valid_lines[1] + "\r",
    ]
    lines = [
        *rng.choices(valid_lines + malformed_lines, k=90),
        valid_lines[2].replace("Company", "Long" * 300),
        *malformed_lines,
    ]
    return "\N{BYTE ORDER MARK}" + csv_text("company_data", *lines) + valid_lines[3]


@pytest.mark.parametrize("split_bytes", [173, 1 << 20])
def test_results_are_independent_of_split_size(
    spark, tmp_path, tables, warehouse_dir, settings, history, split_bytes
):
    path = write(tmp_path / "back history [1]+%.csv", history)
    reference_dir = tables(
        landing_files=[landing_file(1, Path(path).name, "company_data", history)]
    )

    def number_lines_with_normal_splits(stored_lines):
        settings(split_size_settings(1 << 20))
        return listing.with_line_numbers(stored_lines)

    with recorded_scans(spark) as scans, pytest.MonkeyPatch.context() as patch:
        patch.setattr(deliveries, "with_line_numbers", number_lines_with_normal_splits)
        settings(split_size_settings(split_bytes))
        loaded_df = bulk_load_history(spark, path, warehouse_dir)
    assert (history.count("\n") + 1, -(-len(history.encode()) // split_bytes)) in scans
    warehouse = Warehouse(spark, warehouse_dir)
    assert_matches_sql(
        read_landed_rows(warehouse, "company_data"), "land_company_files", reference_dir
    )
    assert_matches_sql(
        read_rejected_lines(warehouse, "company_data"), "landing_rejects", reference_dir
    )
    outcome_columns = ["line_number", "reason", "column_name"]
    assert_same_table(
        loaded_df.select(outcome_columns).toArrow(),
        run_crosscheck_sql("parsed_lines", reference_dir).select(outcome_columns),
    )
    assert set(
        values(loaded_df.filter("reason IS NOT NULL"), "fund_name", "company_id")
    ) == {(None, None)}


def test_bulk_load_is_atomic_and_idempotent(spark, tmp_path, warehouse_dir):
    text = csv_text(
        "fund_data", fund_row("Call", Q1, 1), "too,short", fund_row("Call", Q1, 1)
    )
    path = write(tmp_path / "history.csv.gz", gzip.compress(text.encode()))
    with stopping_after(Warehouse, "append", "raw/fund_data"):
        bulk_load_history(spark, path, warehouse_dir)
    assert list(Warehouse(spark, warehouse_dir)) == []
    assert (
        main(
            ["bulk_load_history", path, "--warehouse-dir", warehouse_dir, "--show", "0"]
        )
        == 0
    )
    stored_paths = set(Path(warehouse_dir).rglob("*"))
    reloaded_rows = values(
        bulk_load_history(spark, path, warehouse_dir),
        "line_number",
        "fund_size",
        "reason",
    )
    assert reloaded_rows == [(2, 1000, None), (3, None, "field_count"), (4, 1000, None)]
    assert set(Path(warehouse_dir).rglob("*")) == stored_paths


def test_duplicate_file_is_a_noop_and_same_name_with_different_content_raises(
    spark, tmp_path, warehouse_dir, history
):
    def load(subdir: str, content: str):
        return bulk_load_history(
            spark, write(tmp_path / subdir / "history.csv", content), warehouse_dir
        ).toArrow()

    first_load = load("first", history)
    stored_paths = set(Path(warehouse_dir).rglob("*"))
    assert_same_table(load("copy", history), first_load)
    conflicting_contents = {
        "longer": f"{history}\n{csv_line('company_data', company_row(9, Q1, 9))}",
        "other value": history.replace("Company 3", "Company 4"),
        "other reject": history.replace("2O21", "2o21"),
    }
    for subdir, content in conflicting_contents.items():
        with pytest.raises(FileNameConflictError, match="history.csv"):
            load(subdir, content)
    assert set(Path(warehouse_dir).rglob("*")) == stored_paths


def test_requires_known_header_unless_source_table_is_given(spark, tmp_path):
    path = write(
        tmp_path / "history.csv",
        "a,b\n" + csv_line("fund_data", fund_row("Call", Q1, 1)),
    )
    with pytest.raises(ValueError, match="header 'a,b'"):
        bulk_load_history(spark, path)
    with pytest.raises(ValueError, match="is a folder"):
        bulk_load_history(spark, str(tmp_path))
    assert values(
        bulk_load_history(spark, path, source_table="fund_data"), "transaction_amount"
    ) == [1]
    assert bulk_load_history(
        spark, write(tmp_path / "empty.csv", ""), source_table="fund_data"
    ).isEmpty()


def test_landing_directory_is_verified_and_loaded_like_landing_files_table(
    spark, tmp_path, tables
):
    messy_tables = generate_messy_tables(seed=4)
    files, manifest = (
        [
            row | {"file_name": f"{row['source_table']} {row['file_name']}.csv"}
            for row in messy_tables[name]
        ]
        for name in ("landing_files", "landing_manifest")
    )
    files = [
        file
        for file in files
        if file["content"] and file["source_table"] in ("fund_data", "company_data")
    ]
    for file in files:
        write(
            tmp_path / str(file["file_id"]) / file["file_name"],
            file["content"],
            file["file_id"],
        )
    data_dir = tables(landing_files=files, landing_manifest=manifest)
    expected = run_crosscheck_sql("verify_manifest", data_dir).drop_columns("file_id")
    assert_same_table(
        verify_manifest(spark, data_dir, landing_dir=str(tmp_path))
        .drop("file_id")
        .toArrow(),
        expected,
    )
    assert_matches_sql(
        landing_rejects(spark, data_dir, landing_dir=str(tmp_path)),
        "landing_rejects",
        data_dir,
    )


def test_large_file_checksum_matches_sha256_of_raw_bytes(
    spark, tmp_path, settings, monkeypatch
):
    bom = "\N{BYTE ORDER MARK}".encode()
    random_bytes = random.Random(6).randbytes(5_000)
    contents = [
        random_bytes,
        random_bytes + b"\n",
        bom + random_bytes,
        bom + b"a\r\n\n",
        bom + b"\n",
        bom,
        b"\n\n\n\n",
        b"x",
    ]
    for index, content in enumerate(contents):
        write(tmp_path / f"{index}.bin", content)
    monkeypatch.setattr(listing, "WHOLE_FILE_BYTES", 3)
    settings(split_size_settings(700))
    actual = values(
        listing.compute_file_checksums(listing.list_files(spark, str(tmp_path))),
        "path",
        "checksum",
    )
    assert [checksum for _, checksum in actual] == [
        hashlib.sha256(content).hexdigest() for content in contents
    ]


def test_peak_write_memory_does_not_grow_with_line_count(spark, tmp_path):
    def measure_peak_memory(line_count: int) -> int:
        text = csv_text(
            "company_data", *[company_row(n, Q1, n) for n in range(line_count)]
        )
        path = write(tmp_path / f"{line_count}.csv", text)
        warehouse_root = str(tmp_path / str(line_count))
        with recorded_stages(spark) as stages:
            bulk_load_history(spark, path, warehouse_root)
        stored_df = Warehouse(spark, warehouse_root).read_partitions(
            "raw/company_data", [at(1).date()]
        )
        assert values(stored_df, "line_number", "extract_date") == [
            (n + 2, at(1).date()) for n in range(line_count)
        ]
        return max(
            stage.peakExecutionMemory()
            for stage in stages
            if stage.outputRecords() >= line_count
        )

    assert measure_peak_memory(30_000) == measure_peak_memory(1_000)


def test_single_and_multi_day_loads_are_partitioned_by_extract_date(
    spark, tmp_path, warehouse_dir
):
    for days in ([1, 2], [3]):
        for day in days:
            text = csv_text("company_data", company_row(day, Q1, 5))
            write(
                tmp_path / "landing" / f"company_data_{day}.csv",
                text,
                (day - 1) * 86_400,
            )
        landing_rejects(spark, str(tmp_path), warehouse_dir, str(tmp_path / "landing"))
    stored_df = Warehouse(spark, warehouse_dir).read("raw/company_data")
    assert sorted(values(stored_df, "company_id", "extract_date")) == [
        (day, at(1, day).date()) for day in (1, 2, 3)
    ]
