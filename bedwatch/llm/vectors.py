"""Vectors of a table as matrices, for the searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Columns vec_id and vector (array of double), without vectors that are null or hold null or non-finite components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))  # NaN is above infinity
    return df.filter(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """A row per vector; shorter ones are filled up with zeros to the longest or to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    wide = max(int(lengths.max(initial=0)), width or 0)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == wide).all():
        return values.reshape(len(column), wide)
    out = np.zeros((len(column), wide))
    out[np.arange(wide) < lengths[:, None]] = values
    return out
