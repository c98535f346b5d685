"""A size-bounded Bloom filter for dropping keys that are absent from a table before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

# Caps the filter at 16 MB. A fuller filter has more false positives, but never false negatives.
MOST_BLOCKS = 1 << 21

# Three 6-bit fields of the key each select a bit within a block. The next bits select the block.
_BIT_SHIFTS = (0, 6, 12)
_BLOCK_SHIFT = 18


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter with a power-of-two number of 64-bit blocks. Keys must already be hashed."""

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "KeyFilter":
        """Build a filter from the ``key`` column of ``df``. The DataFrame is scanned twice."""
        num_blocks = min(1 << df.count().bit_length(), MOST_BLOCKS)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _BIT_SHIFTS
        )
        block_index = (
            shiftright("key", _BLOCK_SHIFT)
            .bitwiseAND(num_blocks - 1)
            .cast("int")
            .alias("block")
        )
        non_empty_blocks = (
            df.groupBy(block_index)
            .agg(bit_or(expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[non_empty_blocks["block"].to_numpy()] = non_empty_blocks[
            "bits"
        ].to_numpy()
        return cls(blocks)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be present. False positives are possible."""
        blocks = self.blocks[(keys >> _BLOCK_SHIFT) & (len(self.blocks) - 1)]
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= blocks >> ((keys >> shift) & 63)
        return all_bits_set.astype(bool)
