"""A Bloom filter stored as a DataFrame, so that it can exceed the memory of a single machine.

Uses the split-block design of Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters"
(2007): a key hashes to one block of eight 64-bit words and sets one bit in each. Each block is a
row, so building is a bitwise OR aggregation and probing is a join on the block index.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillroll.operators.joins import skew_safe_join

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def build_filter(df: DataFrame, key: str, bits_per_key: int = 12) -> DataFrame:
    """Build a Bloom filter of the non-null keys. 12 bits per key give about 0.5% false positives."""
    keys_df = df.select(key).dropna()
    distinct_count = keys_df.agg(approx_count_distinct(key)).first()[0]
    num_blocks = lit(
        max(1, math.ceil(distinct_count * bits_per_key / _BLOCK_BITS))
    ).cast("long")
    word_aggs = [bit_or(mask).alias(word) for word, mask in _bits(key).items()]
    return (
        keys_df.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*word_aggs)
        .withColumn("blocks", num_blocks)
    )


def probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a membership flag, which may have false positives but never false negatives."""
    num_blocks = bloom_filter.agg(F.max("blocks")).scalar()
    probes = df.withColumn("block", _block_index(key, num_blocks))
    all_bits_set = col(key).isNotNull()
    for word, mask in _bits(key).items():
        all_bits_set &= col(word).bitwiseAND(mask) != 0
    return skew_safe_join(probes, bloom_filter.drop("blocks"), "block", "left").select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
    )


def _block_index(key: str, num_blocks: Column) -> Column:
    return pmod(xxhash64(key), num_blocks)


def _bits(key: str) -> dict[str, Column]:
    """Return the key's bit mask for each word, from successive six-bit slices of a second hash."""
    key_hash = xxhash64(key, lit("bits"))
    one = lit(1).cast("long")
    return {
        word: call_function(
            "shiftleft",
            one,
            shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i, word in enumerate(_WORD_COLUMNS)
    }
