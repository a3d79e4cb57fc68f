"""Broadcast only what is proven small.

A side is broadcast after its row count has been measured and its size
estimated from the row width of its schema; otherwise it is left to the
planner, which shuffles both sides and, with adaptive execution on, may still
switch to a broadcast at run time once the real sizes are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Most elements of an array in any table broadcast here (the percentile bounds), and assumed bytes of a string.
ARRAY_ELEMENTS = 256
STRING_BYTES = 32


def _type_bytes(t: T.DataType) -> int:
    if isinstance(t, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(t, T.ShortType):
        return 2
    if isinstance(t, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(t, (T.StringType, T.BinaryType)):
        return STRING_BYTES
    if isinstance(t, T.ArrayType):
        return ARRAY_ELEMENTS * _type_bytes(t.elementType)
    if isinstance(t, T.MapType):
        return ARRAY_ELEMENTS * (_type_bytes(t.keyType) + _type_bytes(t.valueType))
    if isinstance(t, T.StructType):
        return sum(_type_bytes(f.dataType) for f in t.fields)
    return 8


def estimated_row_bytes(df: DataFrame) -> int:
    """Bytes per row estimated from the schema (arrays at their greatest length, strings at a typical one)."""
    return max(8, _type_bytes(df.schema))


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, growth: int = 1) -> bool:
    """Whether ``df``, or a table derived from it with at most ``growth`` times its rows
    and no wider rows, is small enough to broadcast.

    Counting stops one row past the limit, so the check costs no more than
    reading that many rows.
    """
    max_rows = max(1, max_bytes // (estimated_row_bytes(df) * growth))
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """``df`` with a broadcast hint when ``small`` (a bound checked by :func:`fits_broadcast`)."""
    return F.broadcast(df) if small else df


def broadcast_if_bounded(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` when its estimated size is at most ``max_bytes``."""
    return broadcast_if(df, fits_broadcast(df, max_bytes))
