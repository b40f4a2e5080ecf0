"""A Bloom filter for pre-filtering rows against a large set of join keys without a shuffle.

It has no false negatives but allows some false positives, so use it only to reduce the input of an
exact join, never as a final result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

# Each key maps to one block of eight 64-bit words and sets one bit in each word.
_BIT_MASK_EXPRS = {
    f"_word_{i}": f"shiftleft(1L, int(shiftright(_key_hash, {6 * i}) & 63))"
    for i in range(8)
}
_KEYS_PER_BLOCK = 32
# Caps the bit array at 32 MB regardless of the number of keys.
_MAX_BLOCKS = 2**19

# Up to this many keys, the false positive rate stays within a few percent.
FILTER_CAPACITY = 2 * _KEYS_PER_BLOCK * _MAX_BLOCKS
FILTER_COLUMNS = {"_block": "int", **dict.fromkeys(_BIT_MASK_EXPRS, "bigint")}


def key_hash(key_cols: Sequence[str]) -> Column:
    """Hash the key columns. Their types must match when building and probing the filter."""
    return xxhash64(*key_cols).alias("_key_hash")


@dataclass(frozen=True)
class KeyFilter:
    """A filter of ``size`` blocks, storing the non-empty ``blocks`` as :data:`FILTER_COLUMNS`."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, hashes_df: DataFrame) -> KeyFilter:
        """Build a filter from a :func:`key_hash` column. Scans the input twice, first to count it."""
        num_blocks = min(hashes_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        # A task sees few keys per block, so raw hashes are cheaper to shuffle than partial aggregates.
        indexed_df = hashes_df.withColumn(
            "_block", _block_index(num_blocks)
        ).repartition("_block")
        word_aggs = (
            expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASK_EXPRS.items()
        )
        return cls(indexed_df.groupBy("_block").agg(*word_aggs), num_blocks)

    def split(
        self, df: DataFrame, key_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        indexed_df = df.select("*", key_hash(key_cols)).withColumn(
            "_block", _block_index(self.size)
        )
        probed_df = indexed_df.join(broadcast(self.blocks), "_block", "left")
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
        )
        may_match = expr(f"coalesce({all_bits_set}, false)")
        return probed_df.filter(may_match).select(df.columns), probed_df.filter(
            ~may_match
        ).select(df.columns)


def _block_index(num_blocks: int) -> Column:
    return pmod(F.hash("_key_hash"), lit(num_blocks))
