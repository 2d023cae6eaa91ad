"""Bloom filter for pre-filtering a large table by key without shuffling it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD, BITS_PER_KEY = 4, 5
MAX_WORDS = 2**21


class BloomFilter:
    """A Bloom filter over the keys of a materialized `build_df`, for probing rows with the key types of `probe_df`.

    It is stored as a table of 64-bit words, small enough to broadcast even when the keys are not. The false
    positive rate is below 1%, rising once `MAX_WORDS` is reached, so it must be followed by an exact join.
    """

    def __init__(self, build_df: DataFrame, keys: Sequence[str], probe_df: DataFrame):
        # Cast to common types, since equal values of different types can hash differently.
        common_schema = probe_df.select(*keys).union(build_df.select(*keys)).schema
        key_hash = F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in common_schema)
        )
        word_index = F.shiftrightunsigned(key_hash, 32) % min(
            build_df.count() // KEYS_PER_WORD + 1, MAX_WORDS
        )
        mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit),
            (_bit_mask(key_hash, i) for i in range(BITS_PER_KEY)),
        )
        self._words = F.broadcast(
            build_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
        self._passes = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives."""
        return rows.join(self._words, self._passes, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match, the complement of `candidates`."""
        return rows.join(self._words, self._passes, "left_anti")


def _bit_mask(key_hash: Column, hash_index: int) -> Column:
    bit_position = F.shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
