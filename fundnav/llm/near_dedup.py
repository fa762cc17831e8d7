"""Cluster near-duplicates: min-max hash LSH generates candidate pairs, which are verified on their full shingle sets.

Distinct texts with the same band hash form a bucket, and buckets with the same representative (the text with the
smallest node id) form a *cell*. Candidate pairs are never materialized as rows. Each task receives a bounded-size
*tile* of a cell, compares the texts that share a band and returns a spanning forest of the verified pairs.

Most cells fit in a single tile. Larger cells are split into slices that each include the representative, which
connects a large cluster of near-duplicates in linear time. A second, exact pass resolves the components that remain
separate. It uses shingle counts to prune texts that overlap too little with other components, such as pages that only
share boilerplate, then compares the rest slice by slice, skipping pairs within the cell's largest component.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.llm.bloom import split_by_bloom_filter
from fundnav.llm.frames import (
    ROW_COLUMN,
    join_large_table,
    named,
    pack_rows,
    text_or_empty,
    unpack_rows,
    with_batch_results,
)
from fundnav.llm.linking import (
    replicate_to_tiles,
    map_tiles,
    merge_components,
    assign_slice,
    with_component_id,
)
from fundnav.llm.minhash import MinMaxHash
from fundnav.session import materialize, materialize_result

# Minimum weight of a text in bytes, so that a slice is bounded in row count as well as in size.
_MIN_WEIGHT = 4096

_BAND_ROWS = 6
_MISS_RATE = 1e-6
_SLICE_BYTES = 2 << 20


def _sketch_distinct_texts(rows: DataFrame, scheme: MinMaxHash) -> DataFrame:
    """Return one row per distinct text with a unique ``node`` id, its minimum id and its sketch. Drops the text."""
    weighted_rows = rows.drop(ROW_COLUMN).withColumn(
        "weight", F.greatest(F.octet_length("text"), F.lit(_MIN_WEIGHT))
    )
    sketches = with_batch_results(
        weighted_rows, "text", scheme.sketch, "n_shingles long, bands array<long>"
    )
    distinct_sketches = sketches.groupBy("digest", "weight", "n_shingles", "bands").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return materialize(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )


def _cell_members(nodes: DataFrame) -> DataFrame:
    """Return (cell, node, weight) rows, excluding each cell's representative, whose node id is the cell id."""
    node_bands = nodes.select("node", "weight", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("cell"), F.count("*").alias("texts")
    )
    members = join_large_table(
        node_bands, buckets.filter(F.col("texts") > 1).drop("texts"), ["band"]
    )
    return (
        members.filter(F.col("node") != F.col("cell"))
        .select("cell", "node", "weight")
        .distinct()
    )


def _slice_count(weight: Column, slice_bytes: int) -> Column:
    return F.ceil(weight / slice_bytes)


def _build_initial_tiles(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Build one tile per slice of each cell, replicating the cell's representative to every tile."""
    sliced_members = join_large_table(members, cells, ["cell"]).select(
        "cell", "node", assign_slice(F.col("slices")).alias("slice")
    )
    representatives = cells.select(
        "cell",
        F.col("cell").alias("node"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)),
    )
    return replicate_to_tiles(
        sliced_members.union(representatives).withColumn("component", F.col("node")),
        F.array("slice"),
    )


def _count_private_shingles(texts: DataFrame, scheme: MinMaxHash) -> DataFrame:
    """For each component, count the shingles that occur in all of its texts and in no other text, as ``private``."""
    shingled_texts = with_batch_results(
        texts, "text", scheme.shingle_hashes, "shingles array<long>"
    )
    # Append the component id as a sentinel private shingle, so the highest document frequency is the component size.
    shingles = shingled_texts.select(
        "component",
        F.explode(F.array_append("shingles", F.col("component"))).alias("shingle"),
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.min("component").alias("component"),
        F.max("component").alias("last"),
        F.count("*").alias("holders"),
    )
    frequency_histogram = (
        shingle_stats.filter(F.col("component") == F.col("last"))
        .groupBy("component", "holders")
        .count()
    )
    return frequency_histogram.groupBy("component").agg(
        (F.max_by("count", "holders") - 1).alias("private")
    )


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, scheme: MinMaxHash
) -> DataFrame:
    """Return the cell members that could still match a member of another component.

    A text cannot share its component's private shingles with other components. Together with the size of the smallest
    shingle set in its cell, this gives an upper bound on its Jaccard similarity.
    """
    member_texts = join_large_table(
        members.select("node", "component").distinct(), texts.drop("bands"), ["node"]
    )
    min_shingle_counts = members.groupBy("cell").agg(
        F.min("n_shingles").alias("smallest")
    )
    member_stats = join_large_table(
        join_large_table(members, min_shingle_counts, ["cell"]),
        _count_private_shingles(member_texts, scheme),
        ["component"],
    )
    max_intersection = F.col("n_shingles") - F.col("private")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    can_reach_threshold = (
        max_intersection * scheme.threshold.denominator
        >= min_union * scheme.threshold.numerator
    )
    return member_stats.filter(can_reach_threshold).select(
        "cell", "node", "component", "weight"
    )


def _find_multi_component_cells(members: DataFrame, slice_bytes: int) -> DataFrame:
    """Return the cells with multiple components, with the largest as ``main`` and slice counts for it and the rest."""
    component_weights = members.groupBy("cell", "component").agg(
        F.sum("weight").alias("weight")
    )
    cells = component_weights.groupBy("cell").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        _slice_count(F.max("weight"), slice_bytes).alias("main_slices"),
        _slice_count(F.sum("weight") - F.max("weight"), slice_bytes).alias(
            "stray_slices"
        ),
    )
    return cells.filter(F.col("stray_slices") > 0)


def _build_remaining_tiles(
    members: DataFrame, multi_component_cells: DataFrame
) -> DataFrame:
    """Build tiles that cover every pair of members in a cell, except pairs within its largest component."""
    in_main = F.expr("component = main")
    main_slices = F.col("main_slices")
    other_slices = F.col("stray_slices")
    slice_id = F.when(in_main, other_slices + assign_slice(main_slices)).otherwise(
        assign_slice(other_slices)
    )
    max_paired_slice = (
        F.when(in_main, other_slices).otherwise(other_slices + main_slices) - 1
    )
    sliced_members = join_large_table(
        members, multi_component_cells, ["cell"], "inner"
    ).withColumn("slice", slice_id)
    return replicate_to_tiles(sliced_members, F.sequence(F.lit(0), max_paired_slice))


def _confirmed_links(
    tiles: DataFrame, texts: DataFrame, scheme: MinMaxHash
) -> DataFrame:
    tiles_with_text = join_large_table(
        tiles.select("cell", "low", "high", "slice", "node", "component"),
        texts,
        ["node"],
    )
    return map_tiles(
        tiles_with_text, ["cell"], lambda tile: scheme.link(tile), "a long, b long"
    )


def _find_connected_components(
    rows: DataFrame, scheme: MinMaxHash, slice_bytes: int
) -> DataFrame:
    nodes = _sketch_distinct_texts(rows, scheme)
    members = materialize(_cell_members(nodes))
    cells = materialize(
        members.groupBy("cell").agg(
            _slice_count(F.sum("weight"), slice_bytes).alias("slices")
        )
    )
    candidates = join_large_table(
        members.select("node").union(cells.select("cell")).distinct(), nodes, ["node"]
    )
    candidates = materialize(candidates.select("digest", "node", "bands"))
    prefiltered_rows, _ = split_by_bloom_filter(
        rows.select("digest", "text"), candidates, "digest"
    )
    texts = materialize(
        join_large_table(prefiltered_rows, candidates, ["digest"], "inner")
        .select("node", "bands", "text")
        .distinct()
    )

    edges = _confirmed_links(_build_initial_tiles(members, cells), texts, scheme)
    nodes = materialize(
        merge_components(
            nodes.drop("bands", "weight").withColumn("component", F.col("node")), edges
        )
    )
    large_cells = cells.filter(F.col("slices") > 1).select("cell")
    if large_cells.isEmpty():
        return nodes
    large_cell_members = join_large_table(
        join_large_table(members, large_cells, ["cell"], "inner"),
        nodes.drop("digest", "id"),
        ["node"],
    )
    unresolved_members = materialize(
        _find_unresolved_members(materialize(large_cell_members), texts, scheme)
    )
    multi_component_cells = _find_multi_component_cells(unresolved_members, slice_bytes)
    if multi_component_cells.isEmpty():
        return nodes
    edges = materialize(
        _confirmed_links(
            _build_remaining_tiles(unresolved_members, multi_component_cells),
            texts,
            scheme,
        )
    )
    return nodes if edges.isEmpty() else materialize(merge_components(nodes, edges))


def _cluster_documents(
    docs: DataFrame,
    scheme: MinMaxHash,
    id_column: str,
    text_column: str,
    slice_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows with their text ``digest``, and the distinct texts with their ``component_id``."""
    text = text_or_empty(text_column)
    rows = pack_rows(
        docs, id=named(id_column), text=text, digest=F.unhex(F.sha2(text, 256))
    )
    components = materialize_result(
        docs.sparkSession,
        lambda: with_component_id(
            _find_connected_components(rows, scheme, slice_bytes)
        ),
    )
    return rows, components


def _build_lsh_scheme(
    shingle_words: int, threshold: float, band_rows: int, miss_rate: float
) -> MinMaxHash:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    return MinMaxHash(
        shingle_words, Fraction(threshold).limit_denominator(), band_rows, miss_rate
    )


def mark_near_copies(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    band_rows: int = _BAND_ROWS,
    miss_rate: float = _MISS_RATE,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept`` (the row has that id).

    Text is split on whitespace, with A-Z lowercased. Two texts match if the Jaccard similarity of their shingle sets
    is at least ``threshold``. There are no false positives, and the probability of missing a match is at most
    ``miss_rate``. ``slice_bytes`` is half the amount of text a task holds in memory and does not affect the result.

    A text with fewer than ``shingle_words`` words is treated as a single shingle. Null texts and texts with no words
    never match. Rows with the same id are evaluated on their own text, so duplicates of a kept row are also kept.
    ``component_id`` is null only if every id in the component is null. Long texts are not truncated, and empty input
    returns no rows.
    """
    scheme = _build_lsh_scheme(shingle_words, threshold, band_rows, miss_rate)
    rows, components = _cluster_documents(
        docs, scheme, id_column, text_column, slice_bytes
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("id")
    )
    return unpack_rows(
        join_large_table(
            rows, components.select("digest", "n_shingles", "component_id"), ["digest"]
        ),
        n_shingles=F.col("n_shingles"),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("id")),
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return only the rows that ``mark_near_copies`` flags as ``kept``, unchanged.

    Unlike ``mark_near_copies``, this avoids shuffling texts that have no duplicates.
    """
    scheme = _build_lsh_scheme(shingle_words, threshold, _BAND_ROWS, _MISS_RATE)
    rows, components = _cluster_documents(
        docs, scheme, id_column, text_column, _SLICE_BYTES
    )
    duplicate_texts = components.filter(
        "n_shingles > 0 AND (copies > 1 OR NOT id <=> component_id)"
    )
    candidate_rows, non_duplicate_rows = split_by_bloom_filter(
        rows, duplicate_texts, "digest"
    )
    labeled_candidates = join_large_table(
        candidate_rows,
        duplicate_texts.select("digest", "copies", "component_id"),
        ["digest"],
    )
    return unpack_rows(non_duplicate_rows).union(
        unpack_rows(labeled_candidates.filter("copies IS NULL OR id <=> component_id"))
    )
