"""Find near-duplicate embeddings with an exact cosine similarity join based on subspace pigeonhole filtering.

Identical vectors are first deduplicated and counted. Each block of the rotated vectors is then range-joined on a grid
whose resolution grows with the number of vectors per label. Only short codes are shuffled to the grid cells, which
return *candidate groups* of possibly similar vectors. Full vectors are fetched and verified only for those groups.

Pairs are never materialized as rows, and oversized cells or groups are split into tiles. For each vector, a tile
returns its link count and one edge to its local connected component. Counting links takes quadratic time for a large
group of distinct near-duplicates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.llm.frames import join_large_table, named, pack_rows, rebatch, unpack_rows
from fundnav.llm.linking import (
    replicate_to_tiles,
    map_tiles,
    merge_components,
    assign_slice,
    with_component_id,
)
from fundnav.llm.subspaces import (
    SubspaceGrid,
    find_close_pairs,
    rescale_rows,
    normalize_and_rotate,
)
from fundnav.operators.joins import join_lookup
from fundnav.session import materialize, materialize_result

# Fraction of a cell's vectors on each side of an additional cut; vectors near the boundary are replicated to both.
_CUT_RETENTION_RATE = 0.6

# Each 16-byte code is stored as two long columns.
_CODE_COLUMNS = ["own_block", "next_block"]

_BATCH_COMPONENTS = 1 << 16
_ROWS_PER_CHUNK = 256


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _vector_digest() -> Column:
    """Hash ``vector`` into a join key, so that joining results back to rows does not need to shuffle the vectors."""
    # Adding 0 normalizes -0.0 to 0.0, matching groupBy semantics.
    return F.unhex(
        F.sha2(F.transform("vector", lambda value: value + 0).cast("string"), 256)
    )


def _cell_members(points: DataFrame, threshold: float, slice_rows: int) -> DataFrame:
    """Return one row per ``node`` and assigned ``cell``, with its code. ``space`` identifies a (label, length) pair."""
    num_cuts = F.greatest(
        F.ceil(F.log(slice_rows / 2 / F.count("*")) / math.log(_CUT_RETENTION_RATE)),
        F.lit(0),
    )
    spaces = materialize(
        points.groupBy("label", "length").agg(
            F.min("node").alias("space"), num_cuts.alias("cuts")
        )
    )
    columns = ["node", "space", "cell", *_CODE_COLUMNS]

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "vector", _BATCH_COMPONENTS):
            lengths = batch["length"].to_numpy()
            cut_counts = batch["cuts"].to_numpy()
            for length, cuts in set(zip(lengths.tolist(), cut_counts.tolist())):
                subset = batch.filter((lengths == length) & (cut_counts == cuts))
                rows, cells, codes = SubspaceGrid(threshold, cuts).place(
                    normalize_and_rotate(_to_matrix(subset["vector"]))
                )
                members = subset.select(["node", "space"]).take(rows)
                yield pa.record_batch(
                    [*members.columns, cells, *codes.view(np.int64).T], columns
                )

    with_space = join_lookup(
        points.select("node", "label", "length", "vector"),
        spaces,
        ["label", "length"],
        "left",
    )
    return with_space.drop("label").mapInArrow(
        assign_cells, ", ".join(f"{name} long" for name in columns)
    )


def _build_tiles(members: DataFrame, keys: list[str], slice_rows: int) -> DataFrame:
    """Replicate nodes to tiles so each same-key pair is compared once. ``first`` is a multi-tile key's minimum node."""
    sizes = members.groupBy(keys).agg(
        F.ceil(F.count("*") / slice_rows).alias("slices"), F.min("node").alias("first")
    )
    with_sizes = join_lookup(
        members, materialize(sizes.filter("slices > 1")), keys, "left"
    )
    num_slices = F.coalesce("slices", F.lit(1))
    tiles = replicate_to_tiles(
        with_sizes.withColumn("slice", assign_slice(num_slices)),
        F.sequence(F.lit(0), num_slices - 1),
    )
    return tiles.drop("slices", "partner")


def _split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's low and high slices, which may be the same slice."""
    slices = tile["slice"].to_numpy()
    return np.flatnonzero(slices == tile["low"][0].as_py()), np.flatnonzero(
        slices == tile["high"][0].as_py()
    )


def _union_trees(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the endpoints of each edge in place, with full path compression so every node points to its root."""
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root[:] = root[root]


def _cluster_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes in a cell's tile that have a candidate match, grouped by their component's smallest node.

    Near-duplicates co-occur in many cells and usually get the same group in each. All tiles of an oversized cell
    share one group.
    """
    tile = tile.sort_by("node")
    nodes, (low_rows, high_rows) = tile["node"].to_numpy(), _split_tile(tile)
    codes = np.column_stack([tile[name] for name in _CODE_COLUMNS]).view(np.int8)
    root = np.arange(len(tile))
    for left, right in find_close_pairs(codes[low_rows], codes[high_rows], threshold):
        _union_trees(root, low_rows[left], high_rows[right])
    grouped = pa.table(
        {"node": nodes, "group": pc.coalesce(tile["first"], nodes[root])}
    )
    return grouped.filter(np.bincount(root)[root] > 1)


def _shares_earlier_group(
    row_ids: np.ndarray, groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) row pairs that share a group, where ``row_ids[i]`` is in ``groups[i]``."""
    group_ids = np.unique(groups[np.isin(row_ids, left)])

    def build_membership_matrix(rows: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(rows), len(group_ids)), np.float32)
        mask = np.isin(row_ids, rows) & np.isin(groups, group_ids)
        matrix[
            np.searchsorted(rows, row_ids[mask]),
            np.searchsorted(group_ids, groups[mask]),
        ] = 1
        return matrix

    return build_membership_matrix(left) @ build_membership_matrix(right).T > 0


def _verify_tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Check the cosine similarity of the pairs in a group's tile. Each pair counts only in its first shared group."""
    nodes, copies, (low_rows, high_rows) = (
        tile["node"].to_numpy(),
        tile["copies"].to_numpy(),
        _split_tile(tile),
    )
    vectors = rescale_rows(_to_matrix(tile["vector"]))
    row_ids = pc.list_parent_indices(tile["groups"]).to_numpy()
    groups = pc.list_flatten(tile["groups"]).to_numpy()
    sq_norms = (vectors * vectors).sum(axis=1)
    is_earlier = groups < tile["group"][0].as_py()
    degrees = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    is_diagonal = tile["low"][0] == tile["high"][0]
    for start in range(0, len(low_rows), _ROWS_PER_CHUNK):
        left = low_rows[start : start + _ROWS_PER_CHUNK]
        right = high_rows[start + 1 :] if is_diagonal else high_rows
        is_match = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            >= threshold
        )
        if is_diagonal:
            is_match &= left[:, None] < right
        if is_earlier.any():
            is_match &= ~_shares_earlier_group(
                row_ids[is_earlier], groups[is_earlier], left, right
            )
        degrees[left] += is_match @ copies[right]
        degrees[right] += copies[left] @ is_match
        rows, columns = np.nonzero(is_match)
        _union_trees(root, left[rows], right[columns])
    linked = np.flatnonzero(degrees)
    return pa.table(
        {"node": nodes[linked], "root": nodes[root[linked]], "links": degrees[linked]}
    )


def _find_candidate_groups(
    points: DataFrame, threshold: float, slice_rows: int
) -> DataFrame:
    """Return each node that has a candidate match, with its ``groups`` (at most one per cell it belongs to)."""
    tiles = _build_tiles(
        materialize(_cell_members(points, threshold, slice_rows)),
        ["space", "cell"],
        slice_rows,
    )
    candidates = map_tiles(
        tiles,
        ["space", "cell"],
        lambda tile: _cluster_tile_candidates(tile, threshold),
        "node long, group long",
    )
    return candidates.groupBy("node").agg(F.collect_set("group").alias("groups"))


def _cluster_distinct_vectors(
    df: DataFrame, threshold: float, slice_rows: int
) -> DataFrame:
    """Return each distinct (label, vector) with its ``copies``, its ``links`` to other rows and ``component_id``."""
    distinct = df.groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    derived_columns = {
        "length": F.size("vector"),
        "node": F.monotonically_increasing_id(),
        "digest": _vector_digest(),
    }
    points = materialize(
        distinct.filter(F.isnotnull("vector")).withColumns(derived_columns)
    )

    candidates = materialize_result(
        df.sparkSession, lambda: _find_candidate_groups(points, threshold, slice_rows)
    )
    tiles = _build_tiles(
        candidates.withColumn("group", F.explode("groups")), ["group"], slice_rows
    )
    with_vectors = join_large_table(
        tiles, points.select("node", "copies", "vector"), ["node"]
    )
    schema = "node long, root long, links long"
    edges = materialize(
        map_tiles(
            with_vectors,
            ["group"],
            lambda tile: _verify_tile_pairs(tile, threshold),
            schema,
        )
    )

    nodes = merge_components(
        points.select("node", "id", F.col("node").alias("component")),
        edges.drop("links"),
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = join_large_table(
        with_component_id(materialize(nodes)), degrees, ["node"]
    ).select("node", "component_id", "links")
    return join_large_table(
        points.select("node", "label", "digest", "copies"), clusters, ["node"]
    )


def mark_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    slice_rows: int = 4096,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the connected component's smallest id) and ``kept`` (the row has that id).

    Two rows are linked if they have the same label and vector length and their double-precision cosine similarity is
    at least ``threshold``. Without a ``label_column``, all rows are compared. ``slice_rows`` is half the number of
    vectors that a task holds in memory at once and does not affect the result.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Duplicate rows are linked like any identical vectors, and duplicates of a kept row are also
    kept. ``component_id`` is null only if every id in the component is null. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    label = named(label_column) if label_column else F.lit("all")
    vector = named(vector_column)
    valid_vector = F.when(F.isnotnull(label) & _is_finite_nonzero(vector), vector)
    packed = pack_rows(vectors, id=named(id_column), label=label, vector=valid_vector)
    clusters = materialize_result(
        vectors.sparkSession,
        lambda: _cluster_distinct_vectors(packed, threshold, slice_rows),
    )
    component_id = F.coalesce("component_id", "id")
    return unpack_rows(
        join_large_table(
            packed.withColumn("digest", _vector_digest()), clusters, ["label", "digest"]
        ),
        n_links=F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("id")),
    )
