"""Bitmaps of bounded size that keep rows without a partner from being shuffled.

A bitmap holds every value it was built from and, by chance, others; a join after it stays
exact. Its size is bounded, so it may be broadcast at any scale; it only lets
more rows pass as it fills.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
#: Bits of the largest bitmap, 64 MB.
MOST_BITS = 1 << 29


def bits_for(values: int) -> int:
    """Bits of a bitmap that stays sparse if only some of ``values`` go into it."""
    return min(MOST_BITS, max(BITS, 1 << values.bit_length()))


def bitmap_of(rows: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """Bitmap of the values of a long column; ``bits`` is a power of two."""
    bit = F.pmod(F.col(column), F.lit(bits))
    words = rows.groupBy(F.floor(bit / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def holds(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` (64-bit) the bitmap may hold."""
    bit = values.view(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
