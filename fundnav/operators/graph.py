"""Graph algorithms built from joins and aggregations. They run to convergence in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so query plans stay small and losing an executor costs at most
one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundnav.functions.nulls import all_not_null
from fundnav.operators.joins import join_lookup
from fundnav.session import materialize


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each merged node in ``column`` with the node it was merged into."""
    targets = merges.select("node", "component").toDF(column, "_into")
    return (
        join_lookup(df, targets, [column], "left")
        .withColumn(column, F.coalesce("_into", column))
        .drop("_into")
    )


def _compute_contraction(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then follow that mapping two more hops.

    The first iteration (seed 0) orders by node value instead, which contracts a star centred on its smallest node
    in one step.
    """
    hashes = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in "ab"
    }
    priorities = [
        F.struct(hashes[endpoint].alias("hash"), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*priorities).alias("offer")
    )
    merges = candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
    return _relabel_nodes(
        _relabel_nodes(merges, "component", merges), "component", merges
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows that map each node to the representative of its connected component.

    ``edges`` has two columns of the same type. A node missing from the result is its own representative.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges neighbours, which
    shrinks even a long chain by a constant factor. Adjacency lists are never collected, so high-degree nodes
    need no special handling.
    """
    remaining = materialize(_deduplicate_edges(edges.toDF("a", "b")))
    contractions = []
    while not contractions or not remaining.isEmpty():
        merges = materialize(_compute_contraction(remaining, seed=len(contractions)))
        remaining = materialize(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(remaining, "a", merges), "b", merges)
            )
        )
        contractions.append(merges)
    # Later contractions are smaller, so composing them in reverse limits each join to the size of its iteration.
    components = contractions.pop()
    for merges in reversed(contractions):
        components = _relabel_nodes(merges, "component", components)
    return components


def assign_components(links: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Add a ``component`` column that is equal for nodes transitively connected by shared ``link_col`` values.

    Each node is linked only to the smallest node with the same value, so a widely shared value produces
    one edge per node rather than one per pair. Null values create no edges.
    """
    non_null_links = links.filter(all_not_null(link_col))
    hubs = non_null_links.groupBy(link_col).agg(F.min(node_col).alias("hub"))
    components = connected_components(
        join_lookup(non_null_links, hubs, [link_col]).select(node_col, "hub")
    )
    return _relabel_nodes(
        links.withColumn("component", F.col(node_col)), "component", components
    )


def trace_to_roots(parents: DataFrame) -> DataFrame:
    """Return (node, root, steps) rows for a forest given as two-column (node, parent) rows.

    Uses pointer jumping: each iteration points every node at its target's target, doubling the distance covered.
    """
    pointers = materialize(
        parents.toDF("node", "root").withColumns(
            {"steps": F.lit(1), "jumped": F.lit(True)}
        )
    )
    while not pointers.filter("jumped").isEmpty():
        next_hops = pointers.select("node", "root", "steps").toDF(
            "root", "further", "more"
        )
        pointers = materialize(
            join_lookup(pointers, next_hops, ["root"], "left").select(
                "node",
                F.coalesce("further", "root").alias("root"),
                (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
                F.isnotnull("further").alias("jumped"),
            )
        )
    return pointers.drop("jumped")
