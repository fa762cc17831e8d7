"""Bloom filter join pruning, which avoids shuffling the text of rows that cannot match. Uses no Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most 2**_WORD_INDEX_BITS 64-bit words regardless of key count, which bounds the broadcast size.
_WORD_INDEX_BITS = 20

# Above this key count nearly every row would pass the filter, so it is not worth a second scan of the input.
_MAX_KEYS = 32 << _WORD_INDEX_BITS


def _word_and_mask(key: str) -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask in a blocked Bloom filter (Putze, Sanders and Singler, 2007)."""
    hashed = f"xxhash64(`{key}`)"
    bits = [
        f"shiftleft(1L, int(shiftright({hashed}, {_WORD_INDEX_BITS + 6 * i}) & 63))"
        for i in range(3)
    ]
    return F.expr(f"{hashed} & {2**_WORD_INDEX_BITS - 1}"), F.expr(" | ".join(bits))


def split_by_bloom_filter(
    df: DataFrame, stored_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``stored_keys`` and rows whose ``key`` definitely is not."""
    if stored_keys.count() > _MAX_KEYS:
        return df, df.limit(0)
    word_index, mask = _word_and_mask(key)
    bloom_filter = F.broadcast(
        stored_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )
