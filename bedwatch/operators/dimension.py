"""Joining facts to the hospital directory.

The directory grows with the number of hospitals, not with the readings, so it
is normally small enough to broadcast. Its size is checked before the hint is
given: the row count (read with a bounded ``limit``) times the projected row
width must stay under a byte budget. Past it, the join falls back to a shuffle
join, which adaptive execution can still convert or split for a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side (estimated bytes) shipped whole to every executor.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row overhead of an unsafe row, added to the columns' default sizes.
_ROW_OVERHEAD = 16


def _type_width(dt: T.DataType) -> int:
    """Bytes a value takes, by the sizes Spark's planner assumes for each type."""
    if isinstance(dt, T.StructType):
        return sum(_type_width(f.dataType) for f in dt.fields)
    if isinstance(dt, T.DecimalType):
        return 8 if dt.precision <= 18 else 16
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return 20
    if isinstance(dt, (T.BinaryType, T.ArrayType, T.MapType)):
        return 100
    if isinstance(dt, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dt, T.ShortType):
        return 2
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    return 8


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row from the column types."""
    return _ROW_OVERHEAD + sum(_type_width(f.dataType) for f in df.schema.fields)


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size fits ``max_bytes``, else unchanged."""
    max_rows = max(1, max_bytes // row_width(df))
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
