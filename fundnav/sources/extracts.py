"""Store full extracts and select them by extraction time.

Timestamps are handled as epoch microseconds to avoid time zone conversions between Spark and Python.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.functions.dates import utc_date
from fundnav.functions.keys import rows_checksum
from fundnav.operators.joins import union_all
from fundnav.session import create_empty_df
from fundnav.sources.ledger import RunLedger, count_rows_by_run
from fundnav.sources.schemas import SCHEMAS
from fundnav.sources.tables import read_table
from fundnav.sources.warehouse import Warehouse

EXTRACT_TABLES = ["fund_extracts", "company_extracts"]

# Warehouse layers for extracts copied from a data directory and extracts ingested from verified files, respectively.
ARCHIVED, LANDED = "archive", "raw"


def timestamp_literal(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def micros_to_datetime(micros: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def count_rows_by_extract(*dfs: DataFrame) -> dict[int, list[int]]:
    """Map each extract timestamp to its row count in each DataFrame, oldest first."""
    return count_rows_by_run(dfs, F.unix_micros("extracted_at"))


def list_extract_times(*dfs: DataFrame) -> list[int]:
    return list(count_rows_by_extract(*dfs))


def extract_contents(df: DataFrame) -> dict[int, tuple[int, str]]:
    """Map each extract timestamp to its row count and a checksum independent of row order and file layout."""
    columns = [name for name in df.columns if name != "extracted_at"]
    stats_df = df.groupBy(F.unix_micros("extracted_at")).agg(
        F.count("*"), rows_checksum(*columns)
    )
    return {ts: (row_count, checksum) for ts, row_count, checksum in stats_df.collect()}


def latest_extract_as_of(timestamps: Iterable[int], as_of_date: date) -> int | None:
    """Return the latest timestamp whose UTC date is on or before ``as_of_date``."""
    return max(
        (ts for ts in timestamps if micros_to_datetime(ts).date() <= as_of_date),
        default=None,
    )


def filter_extracts(df: DataFrame, timestamps: Iterable[int | None]) -> DataFrame:
    """Filter to the given extracts. The predicate is pushed down, so the scan can skip other extracts."""
    return df.filter(
        F.col("extracted_at").isin(
            [timestamp_literal(ts) for ts in timestamps if ts is not None]
        )
    )


def append_extracts(
    warehouse: Warehouse, layer: str, table: str, df: DataFrame, shuffle: bool
) -> int:
    """Append rows with their ``file_name`` and ``row_number``, partitioned by extract date, and return the row count.

    Existing rows are never rewritten. Row counts are committed with the data, so listing extracts needs no scan.
    """
    table_name = f"{layer}/{table}"
    columns = [*SCHEMAS[table].names, "file_name", "row_number"]
    dated_df = df.select(*columns, utc_date("extracted_at").alias("extract_date"))
    appended_df = warehouse.append(
        table_name,
        dated_df,
        partition_by="extract_date",
        compact=False,
        shuffle=shuffle,
    )
    ledger = RunLedger(warehouse, table_name)
    counts = dict(appended_df.groupBy(F.unix_micros("extracted_at")).count().collect())
    previous_counts = _get_stored_extract_sizes(warehouse, table_name)
    for ts in counts.keys() - {None}:
        ledger.record(ts, [previous_counts.get(ts, 0) + counts[ts]])
    return sum(counts.values())


def _get_stored_extract_sizes(warehouse: Warehouse, table_name: str) -> dict[int, int]:
    return {
        ts: entry["sizes"][0]
        for ts, entry in RunLedger(warehouse, table_name).entries().items()
    }


class ScannedExtracts:
    """Extracts backed by a DataFrame. Listing them scans one column across the full history."""

    def __init__(self, df: DataFrame):
        self.all_rows = df

    @cached_property
    def sizes(self) -> dict[int, int]:
        """Row counts by extract timestamp."""
        return {
            ts: row_count
            for ts, [row_count] in count_rows_by_extract(self.all_rows).items()
        }

    @cached_property
    def stamps(self) -> dict[int, int]:
        """A fingerprint per extract that changes whenever one of its files is added, rewritten or removed."""
        time_col = F.unix_micros("extracted_at").alias("time")
        metadata_fields = ["file_size", "file_modification_time"]
        files_df = (
            self.all_rows.select(
                time_col, *[f"_metadata.{name}" for name in metadata_fields]
            )
            .groupBy("time", *metadata_fields)
            .count()
        )
        return dict(
            files_df.groupBy("time")
            .agg(F.bit_xor(F.xxhash64(*metadata_fields, "count")))
            .collect()
        )

    def rows(self, *timestamps: int | None) -> DataFrame:
        return filter_extracts(self.all_rows, timestamps)


class WarehouseExtracts:
    """Extracts of one warehouse table. Listing uses only metadata, and reading one scans only its date partition.

    An extract that was both archived and landed is read from the layer with the higher row count.
    """

    def __init__(self, warehouse: Warehouse, table: str):
        self._warehouse = warehouse
        self._schema = SCHEMAS[table]
        table_names = [f"{layer}/{table}" for layer in (ARCHIVED, LANDED)]
        stored_extracts = sorted(
            (ts, row_count, name)
            for name in table_names
            for ts, row_count in _get_stored_extract_sizes(warehouse, name).items()
        )
        self.sizes = {ts: row_count for ts, row_count, _ in stored_extracts}
        self._names = {ts: name for ts, _, name in stored_extracts}

    @property
    def stamps(self) -> dict[int, int]:
        """A fingerprint per extract. Stored rows are never rewritten, so the row count is enough to detect changes."""
        return self.sizes

    @property
    def all_rows(self) -> DataFrame:
        return self._gather(self.sizes, lambda name, _: self._warehouse.read(name))

    def rows(self, *timestamps: int | None) -> DataFrame:
        return self._gather(timestamps, self._warehouse.read_partitions)

    def _gather(
        self,
        timestamps: Iterable[int | None],
        read_fn: Callable[[str, list[date]], DataFrame],
    ) -> DataFrame:
        dfs = [create_empty_df(self._warehouse.spark, self._schema)]
        timestamps_by_table = defaultdict(list)
        for ts in self._names.keys() & timestamps:
            timestamps_by_table[self._names[ts]].append(ts)
        for name, table_timestamps in timestamps_by_table.items():
            partitions_df = read_fn(
                name, [micros_to_datetime(ts).date() for ts in table_timestamps]
            )
            dfs.append(
                filter_extracts(partitions_df, table_timestamps).select(
                    self._schema.names
                )
            )
        return union_all(dfs)


Extracts = ScannedExtracts | WarehouseExtracts


def open_extracts(
    spark: SparkSession, data_dir: str, table: str, warehouse_dir: str | None = None
) -> Extracts:
    """Open the table's extracts from the warehouse, falling back to the data directory if the table is not there.

    The data directory may itself be a warehouse, so any extract job can also run on landed or archived extracts.
    """
    for root in filter(None, [warehouse_dir, data_dir]):
        warehouse = Warehouse(spark, root)
        if any(f"{layer}/{table}" in warehouse for layer in (ARCHIVED, LANDED)):
            return WarehouseExtracts(warehouse, table)
    return ScannedExtracts(read_table(spark, data_dir, table))


def read_extracts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return open_extracts(spark, data_dir, table).all_rows
