"""Building blocks for tables that are maintained from incremental deliveries.

The tables are partitioned by quarter or by fund. Each step reads only the partitions its increment affects, prunes them
to the Parquet pages of the affected funds if there are few, and writes only changed rows. The result depends on which
deliveries have arrived, not on their order, their batching or any replays.
"""

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.operators.joins import join_lookup
from fundnav.operators.versions import rank_by_highest, deduplicate_by_rank
from fundnav.session import stored_bytes, temporary_intermediates
from fundnav.sources.ledger import RunLedger, count_rows_by_run
from fundnav.sources.warehouse import (
    DEDICATED_PARTITION_COLUMN,
    TOMBSTONE_COLUMN,
    KeySelection,
    Warehouse,
)

ARRIVAL_COLUMNS = ["extracted_at", "record_id"]

QUARTER_PARTITION_EXPR = "year(transaction_date) * 10 + quarter(transaction_date)"

# Columns added by ``resolve_upserts``.
IS_NEW, BEFORE = "_is_new", "_before"

# A fund-partitioned table gets one partition per BYTES_PER_PART of initial input, unless FUND_BUCKETS_CONF sets the count.
BYTES_PER_PART = 128 << 20
FUND_BUCKETS_CONF = "spark.fundnav.fundBuckets"
_FEWEST_PARTS, _MOST_PARTS = 8, 4096

# Maximum number of funds listed in a scan filter. A larger increment reads its affected partitions in full.
MAX_LISTED_FUNDS = 256

# For IN lists longer than this, Parquet only skips pages outside the list's min/max range.
_VALUES_PER_LIST = 10


def fund_partition_options(*inputs: DataFrame) -> dict[str, str]:
    """Return the ``Warehouse.replace`` layout options for tables initialized from ``inputs`` and read by fund."""
    default_partitions = min(
        max(math.ceil(sum(map(stored_bytes, inputs)) / BYTES_PER_PART), _FEWEST_PARTS),
        _MOST_PARTS,
    )
    num_partitions = int(
        inputs[0].sparkSession.conf.get(FUND_BUCKETS_CONF, str(default_partitions))
    )
    return {
        "split_by": f"pmod(xxhash64(fund_name), {num_partitions})",
        "sort_by": "fund_name",
    }


def _any(conditions: list[Column]) -> Column:
    """Combine the conditions with OR as a balanced tree, so the expression never gets too deep to evaluate."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any(conditions[::2]) | _any(conditions[1::2])


class AffectedFunds:
    """The funds in an increment, computed once and reused for all reads of tables partitioned by ``part``."""

    def __init__(self, deliveries: DataFrame, part: Column):
        funds = (
            deliveries.select("fund_name")
            .distinct()
            .select("fund_name", part.alias("part"))
        )
        collected_funds = funds.limit(MAX_LISTED_FUNDS + 1).collect()
        # A name that is not valid UTF-8 does not round-trip through Python, so it cannot be listed in a filter.
        if len(collected_funds) > MAX_LISTED_FUNDS or any(
            "\N{REPLACEMENT CHARACTER}" in name for name, _ in collected_funds
        ):
            self._funds = KeySelection(deliveries.agg(F.collect_set(part)).first()[0])
            return
        funds_by_partition = defaultdict(list)
        for name, partition_id in collected_funds:
            funds_by_partition[partition_id].append(name)
        conditions = [
            (F.col(DEDICATED_PARTITION_COLUMN) == partition_id)
            & F.col("fund_name").isin(fund_names[start : start + _VALUES_PER_LIST])
            for partition_id, fund_names in funds_by_partition.items()
            for start in range(0, len(fund_names), _VALUES_PER_LIST)
        ]
        self._funds = KeySelection(funds_by_partition, condition=_any(conditions))

    def narrowed(self, narrow: Callable[[DataFrame], DataFrame]) -> KeySelection:
        """Return a selection of the rows that pass the ``narrow`` filter, all of which must belong to these funds."""
        return self._funds._replace(narrow=narrow)

    def matching(self, keys: DataFrame) -> KeySelection:
        return self.narrowed(lambda df: join_lookup(df, keys, keys.columns, "semi"))


def snapshot_to_delivery(snapshot_rows: DataFrame) -> DataFrame:
    """Convert snapshot rows to deliveries with null arrival columns, so every real delivery ranks as later."""
    return snapshot_rows.withColumns(
        {
            "extracted_at": F.lit(None).cast("timestamp"),
            "record_id": F.lit(None).cast("long"),
        }
    )


def rank_by_latest_arrival() -> list[Column]:
    """Return ranking expressions that put the latest delivery first."""
    return rank_by_highest(
        F.unix_micros("extracted_at"), F.col("record_id").cast("decimal(19,0)")
    )


def apply_increments(
    warehouse: Warehouse,
    name: str,
    deliveries: list[DataFrame],
    apply_increment: Callable[..., object],
    max_commits: int,
) -> None:
    """Apply the extract runs that are fully or partly missing from table ``name``, in at most ``max_commits`` commits.

    ``apply_increment`` receives one DataFrame per delivery table, filtered to the current increment.
    """
    if max_commits < 1:
        raise ValueError("Deliveries need at least one increment.")
    ledger = RunLedger(warehouse, name)
    run_row_counts = count_rows_by_run(deliveries, F.col("batch_id"))
    pending_runs = ledger.pending(run_row_counts)
    runs_per_commit = max(math.ceil(len(pending_runs) / max_commits), 1)
    for start in range(0, len(pending_runs), runs_per_commit):
        runs = pending_runs[start : start + runs_per_commit]
        in_increment = F.expr(f"batch_id IN ({', '.join(map(str, runs))})")
        with temporary_intermediates(warehouse.spark), warehouse.transaction():
            apply_increment(*[df.filter(in_increment) for df in deliveries])
            for run in runs:
                ledger.record(run, run_row_counts[run])


def resolve_upserts(
    stored_df: DataFrame, incoming_df: DataFrame, key: list[str], ranking: list[Column]
) -> DataFrame:
    """Return the top-ranked stored or incoming row for each key. A stored row takes precedence over its own replay.

    ``IS_NEW`` is true if the selected row is incoming, and ``BEFORE`` holds the top-ranked stored row, if any.
    ``stored_df`` may include superseded rows, since they can never rank first again.
    """
    value_columns = [name for name in incoming_df.columns if name not in key]
    candidates = stored_df.withColumn(IS_NEW, F.lit(False)).unionByName(
        incoming_df.withColumn(IS_NEW, F.lit(True))
    )
    ranked_row = F.struct(
        *[term.alias(f"_term_{position}") for position, term in enumerate(ranking)],
        *value_columns,
        IS_NEW,
    )
    ranked_stored_row = F.when(~F.col(IS_NEW), ranked_row)
    top_ranked = candidates.groupBy(key).agg(
        F.min(ranked_row).alias("_best"), F.min(ranked_stored_row).alias(BEFORE)
    )
    return top_ranked.select(
        *[
            name if name in key else f"_best.{name}"
            for name in [*incoming_df.columns, IS_NEW]
        ],
        BEFORE,
    )


def store_winners(
    warehouse: Warehouse, name: str, winners: DataFrame, key: list[str]
) -> None:
    """Upsert the incoming rows selected by ``resolve_upserts``, dropping ``IS_NEW`` and all columns after it."""
    warehouse.upsert(
        name,
        winners.filter(IS_NEW).select(winners.columns[: winners.columns.index(IS_NEW)]),
        key,
    )


def upsert_by_rank(
    warehouse: Warehouse,
    name: str,
    incoming_df: DataFrame,
    key: list[str],
    ranking: list[Column],
) -> None:
    """Upsert into a fund-partitioned table, keeping the top-ranked row received so far for each key."""
    if name not in warehouse:
        warehouse.replace(
            name,
            deduplicate_by_rank(incoming_df, key, ranking),
            **fund_partition_options(incoming_df),
        )
        return
    incoming_keys = AffectedFunds(incoming_df, warehouse.part_of(name)).matching(
        incoming_df.select(key).distinct()
    )
    store_winners(
        warehouse,
        name,
        resolve_upserts(
            warehouse.read_versions(name, incoming_keys), incoming_df, key, ranking
        ),
        key,
    )


def sync_rows(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    key: list[str],
    scope: DataFrame | KeySelection,
) -> DataFrame:
    """Sync the stored rows matching ``scope`` to ``source_df``, and return the inserted, updated and deleted rows."""
    values = F.struct(*[column for column in source_df.columns if column not in key])
    old_df, new_df = (
        df.select(F.struct(*key).alias("key"), values.alias(side))
        for df, side in [
            (warehouse.read(name, matching=scope), "old"),
            (source_df, "new"),
        ]
    )
    changes = (
        old_df.join(new_df, "key", "full")
        .filter("NOT old <=> new")
        .withColumn("values", F.coalesce("new", "old"))
    )
    return warehouse.upsert(
        name,
        changes.select("key.*", "values.*", F.isnull("new").alias(TOMBSTONE_COLUMN)),
        key,
    )
