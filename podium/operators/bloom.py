"""Bloom filter that prunes a large table by the join keys of a smaller one, without shuffling it.

The filter is a split-block Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007) stored as a table: each key hashes to one block and sets one bit in each word.
It is built with a grouped `bit_or` and applied with a broadcast semi join, so it needs no UDFs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.totals import aggregate

# These sizes give a false positive rate of about 0.1%.
_WORDS, _KEYS_PER_BLOCK = 8, 32

# Size of one block in a broadcast hash table.
_BLOCK_BYTES = 104

MAX_FILTER_BYTES = 256 << 20


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key_count: int,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the rows of `df` that match `keys_df` on its columns, plus a few false positives.

    `key_count` is an upper bound on the number of distinct keys and determines the filter size.
    If the filter would exceed `max_filter_bytes`, nothing is broadcast and all rows are returned.
    """
    num_blocks = key_count // _KEYS_PER_BLOCK + 1
    if num_blocks * _BLOCK_BYTES > max_filter_bytes:
        return df
    masks = [
        f"shiftleft(1L, int(shiftright(_hash, {6 * word}) & 63))"
        for word in range(_WORDS)
    ]
    word_exprs = (f"bit_or({mask}) AS _word{word}" for word, mask in enumerate(masks))
    bloom_df = aggregate(
        _with_hash_and_block(keys_df, keys_df.columns, num_blocks),
        ["_block"],
        *word_exprs,
    )
    all_bits_set = " AND ".join(
        f"(_word{word} & {mask}) != 0" for word, mask in enumerate(masks)
    )
    bloom_df = F.broadcast(bloom_df.withColumnRenamed("_block", "_own_block"))
    probe_df = _with_hash_and_block(df, keys_df.columns, num_blocks)
    matched_df = probe_df.join(
        bloom_df, F.expr(f"_block = _own_block AND {all_bits_set}"), "semi"
    )
    return matched_df.drop("_hash", "_block")


def _with_hash_and_block(
    df: DataFrame, key_cols: Sequence[str], num_blocks: int
) -> DataFrame:
    hashed_df = df.withColumn("_hash", F.xxhash64(*key_cols))
    return hashed_df.withColumn(
        "_block", F.pmod(F.xxhash64("_hash"), F.lit(num_blocks))
    )
