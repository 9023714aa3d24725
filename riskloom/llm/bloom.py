"""Bounded-size Bloom filters that avoid shuffling rows that cannot match a join.

A 64-bit hash selects one 64-bit word of the filter and a few bits within it. There are no false
negatives. Exceeding a filter's capacity only raises its false positive rate.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

PROBES = 4

# Filter sizes in words: (min, max) for a filter passed to tasks as an array, and the fixed size
# of one broadcast as a table.
ARRAY_WORDS = 1 << 16, 1 << 22
TABLE_WORDS = 1 << 20


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep rows whose join key ``on`` might be in ``keys``, using only DataFrame operations."""
    key_hash = xxhash64(on)
    words = broadcast(_build_filter_words(keys, key_hash, TABLE_WORDS))
    all_bits_set = col("_bits").bitwiseAND(_bits(key_hash)) == _bits(key_hash)
    return rows.join(
        words, (col("_place") == _place(key_hash, TABLE_WORDS)) & all_bits_set, "semi"
    )


def build_bloom_filter(keys: DataFrame, hash_col: str) -> np.ndarray:
    """Build a Bloom filter array of at most 32 MB from a hash column, for ``might_contain``."""
    size = int(np.clip(1 << keys.count().bit_length(), *ARRAY_WORDS))
    word_indices, bitmasks = (
        _build_filter_words(keys, col(hash_col), size).toArrow().columns
    )
    words = np.zeros(size, np.uint64)
    words[word_indices.to_numpy()] = bitmasks.to_numpy().view(np.uint64)
    return words


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Check whether each unsigned hash might be in a filter from ``build_bloom_filter``."""
    word = words[hashes.view(np.int64) >> 32 & len(words) - 1]
    probes = (word >> (hashes >> 6 * probe & 63) for probe in range(PROBES))
    return (reduce(np.bitwise_and, probes) & 1).astype(bool)


def _build_filter_words(keys: DataFrame, key_hash: Column, size: int) -> DataFrame:
    by_word_index = keys.groupBy(_place(key_hash, size).alias("_place"))
    return by_word_index.agg(bit_or(_bits(key_hash)).alias("_bits"))


def _place(key_hash: Column, size: int) -> Column:
    return shiftright(key_hash, 32).bitwiseAND(size - 1)


def _bits(key_hash: Column) -> Column:
    shifts = (
        shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(PROBES)
    )
    bitmasks = (
        call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), bitmasks)
