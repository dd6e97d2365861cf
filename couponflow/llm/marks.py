"""Bitmaps that tell which rows can find a partner in a join, so that the others need not be shuffled."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of bits, a prime just under a power of two, and bytes that ``bitmap_construct_agg`` puts in a row.
BITS = (1 << 27) - 39
_ROW = 4096


def marks(values: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size with a bit set for every value of a bigint column."""
    place = F.pmod(F.col(column), F.lit(BITS)) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    placed = values.where(F.col(column).isNotNull()).select(place.alias("place"), F.bitmap_bucket_number(place).alias("row"))
    found = placed.repartition("row").groupBy("row").agg(bits).toArrow()
    table = np.zeros((-(-BITS // (8 * _ROW)), _ROW), np.uint8)
    for row, part in zip(found["row"].to_pylist(), found["bits"].to_pylist()):
        table[row - 1] = np.frombuffer(part, np.uint8)
    return table.ravel()


def marked(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bits of ``values`` are set: true for all marked values and a few others."""
    place = values % BITS
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def is_marked(bitmap: np.ndarray, column: str) -> Column:
    """``marked`` for a bigint column; null counts as 0."""

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        return pd.Series(marked(bitmap, values.to_numpy()))

    return test(F.coalesce(F.col(column), F.lit(0).cast("long")))
