"""Gapless row numbering that avoids shuffling all rows of a key into one task.

Each key's rows are split into chunks of bounded size. A prefix sum over the chunk sizes gives each chunk's offset,
so the row number window only has to cover one chunk at a time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id in the upper bits.
_PARTITION_ID_SHIFT = 33


def partition_id_of(row_id: str) -> Column:
    """Extract the partition id from a ``monotonically_increasing_id`` value."""
    return F.shiftright(row_id, _PARTITION_ID_SHIFT)


def exclusive_running_sum(value_col: str, keys: list[str], order_by: str) -> Column:
    """Return the running sum of ``value_col`` per key, excluding the current row."""
    window = (
        Window.partitionBy(keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def with_row_number(
    df: DataFrame, keys: list[str], chunk: Column, order_by: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number per key, ordered by ``chunk`` and then ``order_by``.

    Key comparison is null-safe. ``df`` is shuffled once but read twice, so it should be materialized.
    """
    chunked = df.withColumn(
        "_chunk", F.struct(F.struct(*keys).alias("key"), chunk.alias("number"))
    )
    sizes = chunked.groupBy("_chunk").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_chunk",
        exclusive_running_sum("_size", ["_chunk.key"], "_chunk.number").alias(
            "_earlier"
        ),
    )
    chunk_row_number = F.row_number().over(
        Window.partitionBy("_chunk").orderBy(order_by)
    )
    numbered = chunked.withColumn(output_col, chunk_row_number).join(
        offsets.hint("merge"), "_chunk"
    )
    return numbered.withColumn(output_col, F.col("_earlier") + F.col(output_col)).drop(
        "_chunk", "_earlier"
    )
