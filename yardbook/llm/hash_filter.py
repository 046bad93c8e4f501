"""A bounded-size Bloom filter that lets tasks skip hashes that are absent from a table."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# 32 MiB. Larger sets raise the false positive rate but never cause false negatives.
_MAX_CELLS = 1 << 22

# Each hash sets three bits in one 64-bit cell, selected by its 6-bit fields at these offsets.
_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class HashFilter:
    """A Bloom filter over hashes, with no false negatives and few false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, count: int) -> "HashFilter":
        """Build the filter with Spark from a column of about ``count`` well-mixed hashes."""
        cells = np.zeros(min(2 << count.bit_length(), _MAX_CELLS), np.uint64)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _SHIFTS
        )
        cell_masks = (
            df.select(col(column).alias("hash"))
            .groupBy(col("hash").bitwiseAND(len(cells) - 1).alias("cell"))
            .agg(bit_or(expr(mask_expr)).alias("bits"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )
        return cls(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the set."""
        cells = self.cells[hashes.view(np.int64) & (len(self.cells) - 1)]
        present = np.ones(len(hashes), np.uint64)
        for shift in _SHIFTS:
            present &= cells >> (hashes >> np.uint64(shift) & np.uint64(63))
        return np.flatnonzero(present)
