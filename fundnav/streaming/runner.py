"""Exactly-once micro-batch processing into a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fundnav.session import create_empty_df, temporary_intermediates
from fundnav.sources.warehouse import Warehouse

# Cap the files per micro-batch so that little work is lost if the query stops while processing a backlog.
FILES_PER_BATCH = 1_000


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    target_table: str,
    apply_batch: Callable[[DataFrame], object],
    poll_seconds: int | None = None,
) -> DataFrame:
    """Run ``apply_batch`` on each micro-batch in its own transaction and return ``target_table``.

    Spark's checkpoint assigns input to batch IDs deterministically, but may replay the last batch after a
    restart. The batch ID is committed atomically with the batch's writes, so a batch is never applied twice.

    State is kept in tables rather than the state store, because replays and restatements can arrive
    arbitrarily late, so no watermark could safely evict state.
    """
    progress_key = f"stream:{target_table}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_intermediates(warehouse.spark), warehouse.transaction():
            if batch_id > warehouse.progress.get(progress_key, -1):
                apply_batch(batch)
                warehouse.progress[progress_key] = batch_id

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{target_table}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    with warehouse.transaction():
        if target_table not in warehouse:
            apply_batch(create_empty_df(warehouse.spark, stream.schema))
    return warehouse.read(target_table)
