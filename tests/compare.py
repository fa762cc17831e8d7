"""Helpers for comparing DataFrames with each other and with the SQL cross-checks."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fundnav.crosscheck import build_crosscheck_sql
from fundnav.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _is_close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles are compared with a relative tolerance."""
    assert _columns(actual) == _columns(expected)
    actual_counts = Counter(_table_to_tuples(actual))
    expected_counts = Counter(_table_to_tuples(expected))

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    extra, missing = (
        sorted(counts.elements(), key=sort_key)
        for counts in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"
    mismatches = [pair for pair in zip(extra, missing) if not _is_close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, as {mismatches[:3]}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def run_crosscheck_sql(name: str, data_dir: str | Path) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_crosscheck_sql(name)).to_arrow_table()


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str | Path) -> None:
    assert_same_table(actual.toArrow(), run_crosscheck_sql(name, data_dir))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns in ascending order, nulls first. Return scalars for one column, otherwise tuples."""
    sorted_rows = sorted(
        _table_to_tuples(df.select(*columns).toArrow()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
