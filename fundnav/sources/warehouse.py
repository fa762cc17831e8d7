"""Named Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes it first, so a job that fails midway leaves readers with no data. Instead,
every change is written to a new directory, and a small manifest lists the directories that make up each
table. Writing the next manifest commits the transaction. Committed files are never modified or deleted.

    <root>/_manifests/00000007.json
    <root>/presentation/dim_fund/write=<id>/part-*.parquet

A warehouse supports one writer at a time and any number of readers. A commit fails if another application has
committed since the transaction began. A job can claim ownership of tables to prevent other jobs from modifying them.
"""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any, NamedTuple
from weakref import WeakValueDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from fundnav.operators.membership import semi_join, anti_join
from fundnav.operators.versions import rank_by_highest, deduplicate_by_rank
from fundnav.session import (
    ZSTD_PARQUET_OPTIONS,
    map_concurrently,
    create_empty_df,
    get_scratch_dir,
)
from fundnav.sources.files import Folder

# In an upsert, a true value in this column deletes the row's key from the table.
TOMBSTONE_COLUMN = "_removed"

# A table, or one of its partitions, is compacted once it has this many pending upserts.
MAX_PENDING_UPSERTS = 8

# Number of append directories that are compacted into one.
APPENDS_PER_FOLDER = 32

# Parquet skips pages whose min/max statistics rule out a filter. Small pages make this effective for sorted tables.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "128"}

# With only as many shuffle partitions as table partitions, hash collisions would leave a third of the tasks empty.
_MIN_WRITE_PARTITIONS = 200

# Sorted tables copy the partition ID into this data column, so one filter can match different values per partition.
DEDICATED_PARTITION_COLUMN = "_own_part"

_PARTITION_COLUMN = "_part"
_SEQUENCE_COLUMN = "_sequence"
_UPSERT_FIELDS = [
    StructField(TOMBSTONE_COLUMN, BooleanType()),
    StructField(_SEQUENCE_COLUMN, IntegerType()),
]

# One lock per warehouse root, to serialize writes across an application's threads.
_WRITERS = WeakValueDictionary()


class TableOwnershipError(ValueError):
    """Raised when a job tries to modify a table owned by another job."""


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _get_partition_name(folder: str) -> str:
    return folder.partition("/")[2]


class KeySelection(NamedTuple):
    """A subset of a table's keys: ``parts`` lists their partitions, and ``narrow`` filters a scan to those keys.

    A ``condition`` on the table's sort column and ``DEDICATED_PARTITION_COLUMN`` lets the scan skip most pages.
    """

    parts: Collection[int] | None = None
    narrow: Callable[[DataFrame], DataFrame] | None = None
    condition: Column | None = None


class _Table(NamedTuple):
    """A table's manifest entry. On read, ``upserts`` are merged into the base data in ``folders`` by ``key``."""

    location: str
    schema: dict
    partition_by: str | None
    split_by: str | None
    sort_by: str | None = None
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    upserts: Sequence[str] = ()
    writes: int = 1

    @property
    def part(self) -> Column:
        return F.coalesce(F.expr(self.split_by).cast("int"), F.lit(0))

    def only(self, partitions: set[str]) -> "_Table":
        return self._replace(
            folders=[
                folder
                for folder in self.folders
                if _get_partition_name(folder) in partitions
            ],
            upserts=[
                folder
                for folder in self.upserts
                if _get_partition_name(folder) in partitions
            ],
        )


class Warehouse:
    """Manages the tables under ``root``, which defaults to a new directory in the cluster's shared storage.

    Table names have the form ``<layer>/<table>``. ``progress`` holds the JSON-serializable state that jobs need to
    resume, and is committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or get_scratch_dir(spark)).uri
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._writer = _WRITERS.setdefault(self.root, threading.RLock())
        self._in_transaction, self._job = False, None
        versions = [
            name.removesuffix(".json")
            for name in self._manifests.names()
            if name.endswith(".json")
        ]
        self._version = max(map(int, versions), default=0)
        self._load()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    @contextmanager
    def transaction(self, job: str | None = None) -> Iterator["Warehouse"]:
        """Commit the block's writes, or roll back if it raises. Uncommitted writes are visible only to this instance.

        ``job`` identifies the writer and is required to claim tables or modify tables it has claimed.
        """
        with self._writer:
            if self._in_transaction:
                raise RuntimeError("Transactions cannot be nested.")
            self._load()
            initial_manifest = self._manifest()
            initial_tables = dict(self._tables)
            self._in_transaction, self._job = True, job
            try:
                yield self
                self.require_writable(
                    *(
                        name
                        for name in self.owners
                        if self._tables.get(name) != initial_tables.get(name)
                    )
                )
                if self._manifest() != initial_manifest:
                    self._manifests.create_text(
                        _manifest_name(self._version + 1), self._manifest()
                    )
            finally:
                self._in_transaction, self._job = False, None
                self._load()

    def claim(self, *names: str) -> None:
        """Make the current transaction's job the owner of these tables, whether or not they exist yet."""
        self.require_writable(*names)
        self.owners |= dict.fromkeys(names, self._job)

    def require_writable(self, *names: str) -> None:
        """Raise unless the tables are writable. Every write checks this; multi-step jobs can call it to fail fast."""
        if not self._in_transaction:
            raise RuntimeError("Tables can only be changed inside a transaction.")
        for name in names:
            if self.owners.get(name) not in (None, self._job):
                raise TableOwnershipError(
                    f"Only {self.owners[name]} may change {name} in {self.root}; use another warehouse."
                )

    def read(
        self, name: str, matching: DataFrame | KeySelection | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by a key selection or semi-joined to ``matching`` on all its columns.

        For a table with ``split_by``, only the partitions of the matching rows are read.
        """
        return self._current_rows(*self._select(name, matching))

    def read_versions(self, name: str, matching: DataFrame | KeySelection) -> DataFrame:
        """Like ``read``, but a single scan without merging upserts, so it may include superseded or deleted rows."""
        table, selection = self._select(name, matching)
        return self._scan(table, [*table.folders, *table.upserts], selection)

    def part_of(self, name: str) -> Column:
        """Return the expression that computes a row's partition ID in a table with ``split_by``."""
        return self._tables[name].part

    def read_partitions(self, name: str, values: Iterable) -> DataFrame:
        """Read the partitions with the given ``partition_by`` values, without listing any other partition."""
        table, values = self._tables[name], set(values)
        location = Folder(self.spark, table.location)
        partition_folders = [
            f"{folder}/{table.partition_by}={value}"
            for folder in table.folders
            for value in values
        ]
        return self._scan(
            table, [folder for folder in partition_folders if folder in location]
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        split_by: str | None = None,
        sort_by: str | None = None,
        shuffle: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        ``partition_by`` is a column that readers filter on. For a table that receives upserts, use ``split_by``
        instead: an integer SQL expression over the key with at most a few thousand distinct values. Each value is a
        partition that is read and compacted independently. With ``sort_by``, filters on that column skip most of each
        partition. Disable ``shuffle`` if each task already holds rows for only a few table partitions.
        """
        self.require_writable(name)
        table = _Table(
            f"{self.root}/{name}",
            df.schema.jsonValue(),
            partition_by,
            split_by,
            sort_by,
        )
        self._tables[name] = table._replace(
            folders=self._write(table, df, shuffle=shuffle)
        )
        return self.read(name)

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        self.require_writable(*tables)
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        compact: bool = True,
        shuffle: bool = True,
        partition: date | None = None,
    ) -> DataFrame:
        """Append ``df`` to the table and return the newly stored rows. ``partition_by`` applies only to a new table.

        ``compact`` enables tiered compaction, which merges directories that hold the same number of appends. The
        directory count and write amplification therefore grow only logarithmically with the number of appends.
        Disable ``shuffle`` if each task already holds rows for only a few table partitions. If all rows have the same
        ``partition_by`` date, pass it as ``partition`` to write a static partition and avoid the per-task sort.
        """
        self.require_writable(name)
        empty_table = _Table(
            f"{self.root}/{name}", df.schema.jsonValue(), partition_by, None, writes=0
        )
        table = self._tables.setdefault(name, empty_table)
        _validate_schema(table, df)
        if new_folders := self._write(
            table, df, keep_empty=False, shuffle=shuffle, partition=partition
        ):
            folders = [*table.folders, *new_folders]
            append_count = table.writes + 1
            while compact and append_count % APPENDS_PER_FOLDER == 0:
                folders[-APPENDS_PER_FOLDER:] = self._write(
                    table, self._scan(table, folders[-APPENDS_PER_FOLDER:])
                )
                append_count //= APPENDS_PER_FOLDER
            self._tables[name] = table._replace(
                folders=folders, writes=table.writes + 1
            )
        return self._scan(table, new_folders)

    def upsert(
        self, name: str, df: DataFrame, key: list[str], split_by: str | None = None
    ) -> DataFrame:
        """Insert, update or delete one row per key and return the stored changes.

        Only changed rows are written, so write cost scales with the increment rather than the table size. ``split_by``
        applies only to a new table.
        """
        self.require_writable(name)
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if name not in self:
            return self.replace(
                name,
                df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN),
                split_by=split_by,
            )
        pending_counts = Counter(map(_get_partition_name, self._tables[name].upserts))
        if partitions_to_compact := {
            partition
            for partition, count in pending_counts.items()
            if count >= MAX_PENDING_UPSERTS
        }:
            self.compact(name, partitions_to_compact)
        table = self._tables[name]
        _validate_schema(table, df.drop(TOMBSTONE_COLUMN))
        if new_folders := self._write(
            table,
            df.withColumn(_SEQUENCE_COLUMN, F.lit(table.writes)),
            keep_empty=False,
        ):
            self._tables[name] = table._replace(
                key=key, upserts=[*table.upserts, *new_folders], writes=table.writes + 1
            )
        return self._scan(table, new_folders)

    def compact(self, name: str, partitions: set[str] | None = None) -> None:
        """Rewrite the table or the given partitions so readers have no upserts to merge and fewer files to list."""
        self.require_writable(name)
        table = self._tables[name]
        all_partitions = set(map(_get_partition_name, [*table.folders, *table.upserts]))
        compacted_folders = self._write(
            table, self._current_rows(table.only(partitions or all_partitions))
        )
        remaining_table = table.only(all_partitions - (partitions or all_partitions))
        self._tables[name] = remaining_table._replace(
            folders=[*remaining_table.folders, *compacted_folders]
        )

    def folder(self, name: str) -> str:
        """Return the plain Parquet directory of a table that was last replaced or compacted, for external tools."""
        table = self._tables[name]
        if table.upserts or len(table.folders) != 1:
            raise ValueError(
                f"{name} is not in one folder; compact it, or replace it without parts."
            )
        return f"{table.location}/{table.folders[0]}"

    def version(self, name: str) -> str:
        """Return a version string built from the table's location and directories. It changes after every write."""
        table = self._tables[name]
        return f"{table.location}/{','.join([*table.folders, *table.upserts])}"

    def adopt(self, other: "Warehouse", name: str) -> None:
        """Register the current version of another warehouse's table under the same name, without copying data."""
        self.require_writable(name)
        self._tables[name] = other._tables[name]

    def withdraw(self, name: str) -> None:
        """Unregister a table if it exists, without deleting its files."""
        self.require_writable(name)
        self._tables.pop(name, None)

    def _load(self) -> None:
        while _manifest_name(self._version + 1) in self._manifests:
            self._version += 1
        manifest = (
            json.loads(self._manifests.read_text(_manifest_name(self._version)))
            if self._version
            else {}
        )
        self._tables = {
            name: _Table(**entry) for name, entry in manifest.get("tables", {}).items()
        }
        self.progress: dict[str, Any] = manifest.get("progress", {})
        self.owners: dict[str, str] = manifest.get("owners", {})

    def _manifest(self) -> str:
        tables = {name: table._asdict() for name, table in self._tables.items()}
        return json.dumps(
            {"tables": tables, "progress": self.progress, "owners": self.owners},
            sort_keys=True,
        )

    def _write(
        self,
        table: _Table,
        df: DataFrame,
        keep_empty: bool = True,
        shuffle: bool = True,
        partition: date | None = None,
    ) -> list[str]:
        """Write ``df`` to a new directory and return its relative path, or those of its ``split_by`` partitions."""
        folder = f"write={uuid.uuid4()}"
        partition_col = table.partition_by
        subfolder = ""
        if table.split_by:
            df = df.withColumn(_PARTITION_COLUMN, table.part)
            partition_col = _PARTITION_COLUMN
        elif partition_col and partition:
            df, partition_col, subfolder = (
                df.drop(partition_col),
                None,
                f"/{partition_col}={partition}",
            )
        if partition_col and shuffle:
            # Rebalancing keeps the file count per partition low while still splitting skewed partitions across tasks.
            num_partitions = max(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                _MIN_WRITE_PARTITIONS,
            )
            df = df.hint("rebalance", num_partitions, partition_col)
        output_folder = Folder(self.spark, f"{table.location}/{folder}")
        if table.sort_by:
            df = df.withColumn(
                DEDICATED_PARTITION_COLUMN, F.col(_PARTITION_COLUMN)
            ).sortWithinPartitions(_PARTITION_COLUMN, table.sort_by)
        writer = df.write.options(
            **_SMALL_PAGE_OPTIONS if table.sort_by else ZSTD_PARQUET_OPTIONS
        )
        writer.parquet(output_folder.uri + subfolder, partitionBy=partition_col)
        if table.split_by:
            folders = [
                f"{folder}/{name}"
                for name in output_folder.names()
                if name.startswith(f"{_PARTITION_COLUMN}=")
            ]
        else:
            folders = (
                [folder]
                if keep_empty or not self._scan(table, [folder]).isEmpty()
                else []
            )
        if not folders:
            output_folder.remove()
        return folders

    def _select(
        self, name: str, matching: DataFrame | KeySelection | None
    ) -> tuple[_Table, KeySelection]:
        table = self._tables[name]
        if isinstance(matching, DataFrame):
            partition_ids = (
                matching.agg(F.collect_set(table.part)).first()[0]
                if table.split_by
                else None
            )
            selection = KeySelection(partition_ids, lambda df: semi_join(df, matching))
        else:
            selection = matching or KeySelection()
        if selection.parts is not None:
            table = table.only(
                {
                    f"{_PARTITION_COLUMN}={partition_id}"
                    for partition_id in selection.parts
                }
            )
        return table, selection

    def _current_rows(
        self, table: _Table, selection: KeySelection = KeySelection()
    ) -> DataFrame:
        base_df = self._scan(table, table.folders, selection)
        if not table.upserts:
            return base_df
        changes_df = self._scan(table, table.upserts, selection, _UPSERT_FIELDS)
        is_single_write = (
            len({folder.partition("/")[0] for folder in table.upserts}) == 1
        )
        latest_df = (
            changes_df
            if is_single_write
            else deduplicate_by_rank(
                changes_df, table.key, rank_by_highest(_SEQUENCE_COLUMN)
            )
        )
        unchanged_df = anti_join(base_df, changes_df.select(table.key))
        return unchanged_df.unionByName(
            latest_df.filter(~F.col(TOMBSTONE_COLUMN)).select(base_df.columns)
        )

    def _scan(
        self,
        table: _Table,
        folders: Sequence[str],
        selection: KeySelection = KeySelection(),
        extra_fields: Sequence[StructField] = (),
    ) -> DataFrame:
        schema = StructType([*StructType.fromJson(table.schema), *extra_fields])
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(
            StructType(
                [*schema, StructField(DEDICATED_PARTITION_COLUMN, IntegerType())]
            )
        )
        df = reader.option("basePath", table.location).parquet(
            *[f"{table.location}/{folder}" for folder in folders]
        )
        df = (
            df if selection.condition is None else df.filter(selection.condition)
        ).select(schema.names)
        return selection.narrow(df) if selection.narrow else df


def _validate_schema(table: _Table, df: DataFrame) -> None:
    expected_dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromJson(table.schema)
    }
    if dict(df.dtypes) != expected_dtypes:
        raise ValueError(
            f"{table.location} has the columns {expected_dtypes}, not {dict(df.dtypes)}."
        )


def overwrite_table(df: DataFrame, name: str, warehouse_dir: str | None) -> DataFrame:
    """Overwrite a single table in its own transaction and return the stored rows."""
    with Warehouse(df.sparkSession, warehouse_dir).transaction() as warehouse:
        return warehouse.replace(name, df)
