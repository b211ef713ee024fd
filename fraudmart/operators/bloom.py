"""A distributed blocked Bloom filter, stored as a table and never built or held on a single node.

Each key hashes to one block of eight 64-bit words and sets one bit in each (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Building is an aggregation and
probing is a join. The filter uses about 13 bits per key, with a false positive rate of about 0.3%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from fraudmart.functions.values import all_of, is_true
from fraudmart.operators.frames import having

KEYS_PER_BLOCK = 40
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


def _block_index(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, selected by six bits of a second hash."""
    bit_hash = xxhash64(lit("bits"), key)
    return {
        word: call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }


def build_bloom_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null ``key`` values, sized for the row count of ``rows``."""
    block_count = rows.count() // KEYS_PER_BLOCK + 1
    return (
        having(rows, key)
        .groupBy(_block_index(key, block_count).alias("block"))
        .agg(*[bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()])
        .withColumn("block_count", lit(block_count).cast("long"))
    )


def probe_bloom_filter(
    keys_df: DataFrame, bloom_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if the key is definitely not in the filter, otherwise true."""
    first_block = bloom_df.select("block_count").first()
    probes_df = keys_df.withColumn(
        "block", _block_index(key, first_block.block_count if first_block else 1)
    )
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()
    )
    return probes_df.join(bloom_df, "block", "left").select(
        *keys_df.columns, is_true(all_bits_set).alias(output_col)
    )
