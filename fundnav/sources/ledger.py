"""Track the scheduled runs a job has processed, to detect late-arriving or partially delivered runs."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.operators.joins import union_all
from fundnav.sources.warehouse import Warehouse


def count_rows_by_run(
    dfs: Sequence[DataFrame], run_col: Column
) -> dict[int, list[int]]:
    """Map each run to its row count in each DataFrame, oldest first. The schedule bounds the collected result size."""
    combined_df = union_all(
        df.select(run_col.alias("run"), F.lit(i).alias("side"))
        for i, df in enumerate(dfs)
    )
    counts_df = combined_df.groupBy("run").agg(
        *[F.count_if(F.col("side") == i) for i in range(len(dfs))]
    )
    return {run_id: counts for run_id, *counts in sorted(counts_df.collect())}


class RunLedger:
    """Tracks the runs loaded into a table and their row counts at load time. Committed together with the table.

    Input tables are assumed to be append-only, so a run with unchanged row counts is considered unchanged.
    """

    def __init__(self, warehouse: Warehouse, table: str):
        self._warehouse = warehouse
        self._name = f"ledger:{table}"

    def entries(self) -> dict[int, dict[str, Any]]:
        """Return the ledger entry for each run, oldest first."""
        return dict(
            sorted(
                (int(run_id), entry)
                for run_id, entry in self._warehouse.progress.get(
                    self._name, {}
                ).items()
            )
        )

    def pending(self, sizes: dict[int, list[int]]) -> list[int]:
        """Return the unprocessed or changed runs, regardless of age."""
        recorded_sizes = {
            run_id: entry["sizes"] for run_id, entry in self.entries().items()
        }
        return [
            run_id for run_id in sizes if recorded_sizes.get(run_id) != sizes[run_id]
        ]

    def record(self, run_id: int, sizes: list[int], **metadata: Any) -> None:
        self._warehouse.progress.setdefault(self._name, {})[str(run_id)] = {
            "sizes": sizes,
            **metadata,
        }
