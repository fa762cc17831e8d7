"""Track which raw table versions each stored model table was built from.

A table inherits the lineage of its stored upstream tables. Tables built by different jobs, or at different times, are
therefore consistent if and only if they derive from the same version of each raw table.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fundnav.model.recipes import get_raw_sources
from fundnav.plans.layers import stored_name
from fundnav.sources.listing import fingerprint_files
from fundnav.sources.tables import read_table, table_path
from fundnav.sources.warehouse import Warehouse

# Set of (raw table name, version) pairs.
Lineage = set[tuple[str, str]]


class InconsistentLineageError(ValueError):
    """Raised when tables that must be consistent were built from different input versions."""


class RawTables(NamedTuple):
    """Lazy accessors for the rows and version of ``fund_data`` and ``company_data``, by table name."""

    read: Callable[[str], DataFrame]
    version: Callable[[str], str]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Use the snapshots in a data directory. A table's version changes only when its files do."""
        version = cache(
            lambda name: fingerprint_files(spark, table_path(data_dir, name))
        )
        return cls(partial(read_table, spark, data_dir), version)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame], label: str) -> "RawTables":
        """Wrap arbitrary DataFrames, assigning them a new, unique version."""
        version = f"{label}#{uuid.uuid4().hex[:16]}"
        return cls(tables.__getitem__, lambda name: version)

    def origin_for(self, table: str) -> Lineage:
        """Return the lineage of a table built from these raw tables alone, with no stored upstream tables."""
        return {(name, self.version(name)) for name in get_raw_sources(table)}


def record_lineage(warehouse: Warehouse, table: str, lineage: Lineage) -> None:
    """Record the lineage of the table's current version. The record is committed together with the table."""
    warehouse.progress[f"origin:{table}"] = {
        "version": warehouse.version(stored_name(table)),
        "raw": sorted(lineage),
    }


def get_lineage(warehouse: Warehouse, table: str) -> Lineage:
    """Return the table's lineage, or unique placeholder versions if none was recorded for its current version."""
    version = warehouse.version(stored_name(table))
    record = warehouse.progress.get(f"origin:{table}", {})
    if record.get("version") != version:
        return {(name, f"unknown, in {version}") for name in get_raw_sources(table)}
    return set(map(tuple, record["raw"]))


def store_models(
    warehouse: Warehouse, raw: RawTables, **tables: DataFrame
) -> list[DataFrame]:
    """Overwrite independent tables computed from ``raw`` and return the stored DataFrames in argument order."""
    lineage_by_table = {table: raw.origin_for(table) for table in tables}
    stored = warehouse.replace_all(
        {stored_name(table): df for table, df in tables.items()}
    )
    for table, lineage in lineage_by_table.items():
        record_lineage(warehouse, table, lineage)
    return list(stored.values())


def require_consistent_lineage(warehouse: Warehouse, tables: Iterable[str]) -> None:
    """Raise if the tables derive from different versions of a raw table, listing the tables built from each version."""
    dependents = defaultdict(lambda: defaultdict(list))
    for table in tables:
        for name, version in sorted(get_lineage(warehouse, table)):
            dependents[name][version].append(table)
    for name, by_version in dependents.items():
        if len(by_version) > 1:
            details = "; ".join(
                f"{', '.join(table_names)} from {version}"
                for version, table_names in by_version.items()
            )
            raise InconsistentLineageError(
                f"{warehouse.root} mixes versions of {name}: {details}. Run refresh_model to align them."
            )
