"""Set overlap and similarity joins on sets stored as (owner, item) rows. Sets are never collected into a single row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundnav.functions.nulls import all_not_null
from fundnav.operators.joins import join_lookup, union_all
from fundnav.operators.timeline import cumulative_window
from fundnav.operators.versions import (
    rank_by_highest,
    deduplicate_by_rank,
    rank_by_lowest,
)
from fundnav.session import materialize, materialize_all

_FINGERPRINT_COLUMNS = ["fingerprint_0", "fingerprint_1"]

# An item is common if the log2 of the number of candidate pairs it would generate is at least this value.
_COMMON_ITEM_THRESHOLD = 8


def _fingerprint_aggregates(column: str) -> list[Column]:
    """Return aggregate expressions for an order-independent 128-bit hash of a group's distinct values."""
    return [
        F.bit_xor(F.xxhash64(F.lit(seed), column)).alias(name)
        for seed, name in enumerate(_FINGERPRINT_COLUMNS)
    ]


def count_shared_items(members: DataFrame, tile_size: int = 256) -> DataFrame:
    """Return (owner_a, owner_b, shared, size_a, size_b) for each pair of overlapping sets, with owner_a < owner_b.

    ``members`` holds distinct (owner, item) rows. The output has a row for every pair of owners that share an
    item, so the aim is to keep the work close to the output size and evenly distributed:

    - items with identical owners are deduplicated and weighted by their count;
    - the owners of a high-frequency item are split into blocks of about ``tile_size``, and each pair of blocks
      is a separate join key, so no single task processes a whole item;
    - set sizes are joined before the self-join, so the pairs are shuffled only once.
    """
    items = members.groupBy("item").agg(
        F.count("*").alias("owners"), *_fingerprint_aggregates("owner")
    )
    distinct_items = (
        items.filter(F.col("owners") > 1)
        .groupBy("owners", *_FINGERPRINT_COLUMNS)
        .agg(F.min("item").alias("item"), F.count("*").alias("weight"))
        .select("item", "weight", F.ceil(F.col("owners") / tile_size).alias("blocks"))
    )
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    blocked = (
        materialize(
            join_lookup(
                join_lookup(members, distinct_items, ["item"]), sizes, ["owner"]
            )
        )
        .withColumn("own", F.pmod(F.xxhash64("owner"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    left = blocked.withColumnsRenamed(
        {"own": "block_a", "other": "block_b", "owner": "owner_a", "size": "size_a"}
    )
    right = blocked.withColumnsRenamed(
        {"own": "block_b", "other": "block_a", "owner": "owner_b", "size": "size_b"}
    )
    # Force a sort-merge join to distribute the tiles. A broadcast would leave each in the task that read its left side.
    tiles = left.join(
        right.drop("weight").hint("merge"), ["item", "block_a", "block_b"]
    )
    return (
        tiles.filter(F.col("owner_a") < F.col("owner_b"))
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg(F.sum("weight").alias("shared"))
        .select("owner_a", "owner_b", "shared", "size_a", "size_b")
    )


def find_best_matches(
    queries: DataFrame, candidates: DataFrame, tile_size: int = 256
) -> DataFrame:
    """For each query set, find the candidate with the largest overlap among those with Jaccard similarity >= 0.5.

    Both inputs hold distinct (owner, item) rows. Returns (owner, match, shared); ties go to the smallest candidate
    owner. The result is exact. Items are ordered from rare to common, and three pruning rules stop common items
    from generating a pair for every two sets that contain them:

    - two sets this similar must share an item from the rarer half of each (prefix filtering; Chaudhuri,
      Ganti and Kaushik, 2006), so only those items generate pairs, whose full overlap is then counted;
    - among candidates with the same size and the same suffix from a given item, that item generates a pair only for
      the smallest owner, since the others can outrank it only through a rarer item, which generates their pairs;
    - rare items are processed first, and a common item is skipped if its suffix is too short to reach the best
      overlap found so far.

    The cost remains quadratic for many sets that differ only in their combination of common items. Those pairs are
    generated in tiles of about ``tile_size`` queries.
    """
    item_frequency = materialize(
        queries.groupBy("item")
        .agg(F.count("*").alias("queries"))
        .join(candidates.groupBy("item").agg(F.count("*").alias("candidates")), "item")
        .select(
            "item",
            F.floor(F.log2("queries") + F.log2("candidates")).alias("commonness"),
        )
    )
    query_rows, candidate_rows = materialize_all(
        _prepare_match_rows(queries, item_frequency),
        _prepare_match_rows(candidates, item_frequency),
    )
    prefixes = query_rows.filter(2 * F.col("left") >= F.col("size"))

    def match_on_prefixes(
        prefix_rows: DataFrame, *previous_matches: DataFrame
    ) -> DataFrame:
        overlaps = (
            join_lookup(
                query_rows.select("owner", "item"),
                _propose(prefix_rows, candidate_rows, tile_size),
                ["owner"],
            )
            .join(
                candidate_rows.select(F.col("owner").alias("match"), "item"),
                ["match", "item"],
                "semi",
            )
            .groupBy("owner", "match", "needed")
            .agg(F.count("*").alias("shared"))
        )
        matches = overlaps.filter(F.col("shared") >= F.col("needed")).drop("needed")
        return deduplicate_by_rank(
            union_all([matches, *previous_matches]),
            ["owner"],
            rank_by_highest("shared") + rank_by_lowest("match"),
        )

    is_common = F.col("commonness") >= _COMMON_ITEM_THRESHOLD
    best = match_on_prefixes(prefixes.filter(~is_common).withColumn("shared", F.lit(0)))
    if prefixes.filter(is_common).isEmpty():
        return best
    best = materialize(best)
    return match_on_prefixes(
        join_lookup(prefixes.filter(is_common), best.drop("match"), ["owner"], "left"),
        best,
    )


def _propose(asked: DataFrame, offered: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs of sets that share an item and whose suffixes from it are long enough for the ``needed`` overlap.

    ``asked`` holds the query rows and ``offered`` the candidate rows. The filter depends only on set sizes, suffix
    lengths and the query's best overlap so far (``shared``), so it is first evaluated per group of sets with equal
    values. Owners are paired only if their groups are compatible.
    """
    query_keys = ["item", "size", "left", "shared"]
    candidate_keys = ["item", "match_size", "match_left"]
    representatives = (
        offered.filter(2 * F.col("left") >= F.col("size"))
        .groupBy(
            "item",
            F.col("size").alias("match_size"),
            F.col("left").alias("match_left"),
            *_FINGERPRINT_COLUMNS,
        )
        .agg(F.min("owner").alias("match"))
        .drop(*_FINGERPRINT_COLUMNS)
    )
    compatible_groups = (
        asked.groupBy(query_keys)
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .join(representatives.select(candidate_keys).distinct(), "item")
        .withColumn(
            "needed", F.greatest((F.col("size") + F.col("match_size")) / 3, "shared")
        )
        .filter(F.least("left", "match_left") >= F.col("needed"))
    )
    queries = join_lookup(asked, compatible_groups, query_keys).withColumn(
        "tile", F.pmod(F.xxhash64("owner"), "tiles")
    )
    queries = materialize(queries.select("owner", "needed", *candidate_keys, "tile"))
    candidates = join_lookup(
        representatives,
        queries.select(*candidate_keys, "tile").distinct(),
        candidate_keys,
    )
    return (
        queries.join(candidates.hint("merge"), [*candidate_keys, "tile"])
        .select("owner", "match", "needed")
        .distinct()
    )


def _prepare_match_rows(members: DataFrame, item_frequency: DataFrame) -> DataFrame:
    """Keep rows whose item occurs on both sides, adding set ``size``, suffix length (``left``) and suffix fingerprint.

    Items are ordered from rare to common in power-of-two frequency buckets, so each set's window partition is small.
    """
    bucketed = join_lookup(members, item_frequency, ["item"], "left")
    buckets = bucketed.groupBy("owner", "commonness").agg(
        F.count("*").alias("count"), *_fingerprint_aggregates("item")
    )
    suffix_window = cumulative_window(["owner"], F.desc_nulls_last("commonness"))
    suffix_stats = buckets.select(
        "owner",
        "commonness",
        F.sum("count").over(Window.partitionBy("owner")).alias("size"),
        F.sum("count").over(suffix_window).alias("left"),
        *[
            F.bit_xor(name).over(suffix_window).alias(name)
            for name in _FINGERPRINT_COLUMNS
        ],
    )
    return join_lookup(
        bucketed.filter(all_not_null("commonness")),
        suffix_stats,
        ["owner", "commonness"],
    )
