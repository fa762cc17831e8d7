"""Semi and anti joins that use a Bloom filter to keep non-matching rows out of the shuffle.

When there are too many keys to broadcast, Spark shuffles the whole table, however few rows match. These joins
broadcast a Bloom filter of bounded size instead. It only selects which rows enter the exact join, so it never
affects the result. Key comparison is null-safe. The keys are read twice, so they should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundnav.operators.joins import join_lookup
from fundnav.session import stored_bytes

# Key sets up to this size skip the Bloom filter and rely on Spark's automatic broadcast.
FEW_KEY_BYTES = 256 << 10

# Blocked Bloom filter: each key sets one bit in every word of one block. One block is allocated per
# ``_KEY_BYTES_PER_BLOCK`` bytes of stored keys, up to a filter size of 32 MB.
_WORDS = 8
_KEY_BYTES_PER_BLOCK = 256
_MOST_BLOCKS = 1 << 19


def _prefilter_by_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into possible matches and definite non-matches. Return ``(df, None)`` if a filter would not help."""
    key_bytes = stored_bytes(keys)
    # Equal values of different types hash differently.
    if key_bytes <= FEW_KEY_BYTES or not set(keys.dtypes) <= set(df.dtypes):
        return df, None
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    block = f"pmod(xxhash64({key_hash}), {min(key_bytes // _KEY_BYTES_PER_BLOCK + 1, _MOST_BLOCKS)})"
    bits = {
        f"_word_{word}": f"shiftleft(1L, int(shiftright(_probe, {6 * word}) & 63))"
        for word in range(_WORDS)
    }
    words = [F.expr(f"bit_or({bit}) AS {word}") for word, bit in bits.items()]
    bloom = F.broadcast(
        keys.selectExpr(f"{block} AS _block", f"{key_hash} AS _probe")
        .groupBy("_block")
        .agg(*words)
    )
    may_match = F.expr(
        " AND ".join(
            [
                f"{block} = _block",
                *[f"({word} & {bit}) != 0" for word, bit in bits.items()],
            ]
        )
    )
    probed = df.withColumn("_probe", F.expr(key_hash))
    return probed.join(bloom, may_match, "semi").drop("_probe"), probed.join(
        bloom, may_match, "anti"
    ).drop("_probe")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all columns of ``keys``."""
    return join_lookup(_prefilter_by_keys(df, keys)[0], keys, keys.columns, "semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join`` excludes. ``df`` may be scanned twice, which is cheaper than shuffling it."""
    candidates, non_matches = _prefilter_by_keys(df, keys)
    unmatched_candidates = join_lookup(candidates, keys, keys.columns, "anti")
    return (
        unmatched_candidates
        if non_matches is None
        else non_matches.unionByName(unmatched_candidates)
    )
