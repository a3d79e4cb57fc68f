"""A fixed-size bit table of join keys, to thin a large table before a join.

Rows whose key cannot be in the other side are dropped before the shuffle;
the join that follows removes the false positives.  The table has at most
``MAX_BITS`` bits, whatever the number of keys: it is built by aggregation on
the executors, and the driver gathers at most 16 MB of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 27
MIN_BITS = 1 << 23
BUCKET_BITS = 32_768


def key_bits(keys: DataFrame, column: str) -> np.ndarray:
    """Packed bits of the long ``column``, little end first; the length is a power of two."""
    n = keys.count()
    bits = MIN_BITS
    while bits < MAX_BITS and bits < 16 * n:
        bits *= 2
    place = F.pmod(F.col(column), F.lit(bits))
    parts = (keys.where(F.col(column).isNotNull())
             .select((F.floor(place / BUCKET_BITS)).cast("int").alias("bucket"), (place % BUCKET_BITS).alias("bit"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    out = np.zeros(bits // 8, dtype=np.uint8)
    for row in parts:
        out[row["bucket"] * BUCKET_BITS // 8: (row["bucket"] + 1) * BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key whose bit is set; ``keys`` are 64-bit integers."""
    place = keys.view(np.uint64) & np.uint64(8 * len(table) - 1)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def without_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``df`` less the rows whose long ``column`` is among ``keys``; rows with a null there stay.

    Only rows that may be among the keys, which the bit table tells, are
    shuffled for the exact comparison.
    """
    keys = keys.select(column).distinct()
    bits = df.sparkSession.sparkContext.broadcast(key_bits(keys, column))
    listed = F.pandas_udf(lambda k: pd.Series(may_contain(bits.value, k.to_numpy(dtype=np.int64))), "boolean")
    maybe = listed(F.coalesce(F.col(column).cast("long"), F.lit(0)))
    return df.where(~maybe).unionByName(df.where(maybe).join(keys, column, "left_anti").select(df.columns))
