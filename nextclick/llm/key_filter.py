"""A Bloom filter for 64-bit hashes that always fits in a broadcast, but has false positives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

from nextclick.operators.joins import get_broadcast_limit

# Each key sets three bits in one 64-bit block. Its low bits select the block, and the 6-bit fields
# at these shifts select the bits.
_SHIFTS = (46, 52, 58)
_KEYS_PER_BLOCK = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter."""

    blocks: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame, n_keys: int) -> BloomFilter:
        """Build a filter from the ``key`` column, collecting only the blocks aggregated by Spark."""
        max_blocks = min(
            2 * n_keys // _KEYS_PER_BLOCK,
            get_broadcast_limit(keys_df.sparkSession) // 8,
        )
        blocks = np.zeros(1 << max(max_blocks.bit_length() - 1, 0), np.uint64)
        bitmask_sql = " | ".join(
            f"(1L << int((key >>> {shift}) & 63))" for shift in _SHIFTS
        )
        block_index = col("key").bitwiseAND(len(blocks) - 1)
        indices, bitmasks = (
            keys_df.groupBy(block_index)
            .agg(bit_or(expr(bitmask_sql)))
            .toArrow()
            .columns
        )
        blocks[indices.to_numpy()] = bitmasks.to_numpy().view(np.uint64)
        return cls(blocks)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Test unsigned keys for membership, with possible false positives but no false negatives."""
        one, six_bit_mask = np.uint64(1), np.uint64(63)
        first_bit, second_bit, third_bit = (
            one << ((keys >> np.uint64(shift)) & six_bit_mask) for shift in _SHIFTS
        )
        blocks = self.blocks[keys.view(np.int64) & (len(self.blocks) - 1)]
        return (first_bit | second_bit | third_bit) & ~blocks == 0
