"""Helpers for building small input tables in tests."""

import hashlib
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fundnav.sources.schemas import SCHEMAS

Q1 = date(2021, 3, 31)
Q2 = date(2021, 6, 30)
Q3 = date(2021, 9, 30)
Q4 = date(2021, 12, 31)


def at(month: int, day: int = 1, hour: int = 2, year: int = 2022) -> datetime:
    return datetime(year, month, day, hour, tzinfo=UTC)


def to_micros(time: datetime) -> int:
    return int(time.timestamp()) * 1_000_000


def _transaction(transaction_type, day, amount, index) -> dict:
    return {
        "fund_name": "Fund",
        "transaction_type": transaction_type,
        "transaction_index": index,
        "transaction_date": day,
        "transaction_amount": amount,
        "country": "France",
        "region": "Europe",
    }


def fund_row(transaction_type, day, amount, index=1, **others) -> dict:
    return (
        _transaction(transaction_type, day, amount, index)
        | {"fund_size": 1000, "sector": "Private Equity"}
        | others
    )


def company_row(company_id, day, amount, index=1, **others) -> dict:
    company = {
        "company_id": company_id,
        "company_name": f"Company {company_id}",
        "sector": "Energy",
    }
    return _transaction("Valuation", day, amount, index) | company | others


def delivery_row(row: dict, record_id: int, batch_id: int = 1, **others) -> dict:
    """Return the row with ingestion metadata added. The batch ID is also the extraction month in 2022."""
    metadata = {
        "record_id": record_id,
        "batch_id": batch_id,
        "extracted_at": at(batch_id),
        "source_system": "portal",
    }
    return row | metadata | others


def extract_rows(extracted_at: datetime, *rows: dict) -> list[dict]:
    return [row | {"extracted_at": extracted_at} for row in rows]


def csv_line(table: str, row: dict) -> str:
    fields = [
        "" if row[name] is None else str(row[name]) for name in SCHEMAS[table].names
    ]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set('",') else field
        for field in fields
    )


def csv_text(table: str, *lines: dict | str) -> str:
    body = [line if isinstance(line, str) else csv_line(table, line) for line in lines]
    return "\n".join([",".join(SCHEMAS[table].names), *body, ""])


def landing_file(file_id: int, name: str, table: str, content: str) -> dict:
    return {
        "file_id": file_id,
        "file_name": name,
        "source_table": table,
        "extracted_at": at(1),
        "content": content,
    }


def manifest_entry(file: dict, **others) -> dict:
    """Build a manifest entry whose row count and checksum match the file, unless overridden."""
    lines = [
        line for line in file["content"].split("\n")[1:] if line.removesuffix("\r")
    ]
    return (
        file
        | {
            "row_count": len(lines),
            "sha256": hashlib.sha256(file["content"].encode()).hexdigest(),
        }
        | others
    )


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table])
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    typed_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row[name] is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def add_rows(data_dir: str | Path, table: str, rows: list[dict]) -> None:
    """Append the rows to the table's directory as a new Parquet file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    # Write to a temp file and rename it so a running stream never reads a partial file.
    temp_path = Path(data_dir, "draft")
    pq.write_table(arrow_table(table, rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    for table in SCHEMAS:
        add_rows(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)
