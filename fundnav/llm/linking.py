"""Shared similarity join helpers: pairwise comparison of large groups in bounded tiles, and component labeling."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.llm.frames import join_large_table, get_parallelism
from fundnav.operators.graph import connected_components


def assign_slice(n_slices: Column) -> Column:
    """Hash-partition a group's rows by ``node`` into ``n_slices`` slices of roughly equal size."""
    return F.pmod(F.xxhash64("node"), n_slices)


def replicate_to_tiles(df: DataFrame, partner_slices: Column) -> DataFrame:
    """Replicate each row to every tile (``low``, ``high``) that pairs its ``slice`` with one of ``partner_slices``."""
    exploded_df = df.withColumn("partner", F.explode(partner_slices))
    return exploded_df.withColumns(
        {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
    )


def map_tiles(
    tiles: DataFrame,
    group_columns: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile. The partition count is fixed because byte size underestimates a tile's cost."""
    keys = [*group_columns, "low", "high"]
    return (
        tiles.repartition(get_parallelism(tiles.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(func, schema)
    )


def merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign one ``component`` to all nodes whose components are connected in the two-column edge list ``edges``."""
    mapping_df = connected_components(edges).select(
        F.col("component").alias("into"), F.col("node").alias("component")
    )
    return (
        join_large_table(nodes, mapping_df, ["component"])
        .withColumn("component", F.coalesce("into", "component"))
        .drop("into")
    )


def with_component_id(nodes: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` in each node's ``component``."""
    return join_large_table(
        nodes,
        nodes.groupBy("component").agg(F.min("id").alias("component_id")),
        ["component"],
    )
