"""What tells rows apart: a key of their content, and their place in an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedwatch.llm.components import Shelf


KEY = "_row_key"


def row_key(df: DataFrame) -> Column:
    """A whole number for the content of a row, all columns together. Only rows that are equal throughout share it,
    or, very rarely, others; so it serves where ids are missing or shared."""
    return F.xxhash64(*df.columns)


def numbered(df: DataFrame, group: list[str], order: list[str], shelf: Shelf) -> DataFrame:
    """``df`` with ``place``, without bringing a group of any size into one task: from 0 within each group (nulls are a group) in ascending order, and ``among``, the rows of the group.

    Rows are dealt to tasks by range of group and order, so a large group spreads over many tasks. A row's place is its
    place in its task, moved by the number of rows of the group in earlier tasks.
    """
    keys = [*group, *order]
    sorted_rows = shelf.keep(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftrightunsigned("_at", 33)  # Spark counts on from this number of bits in each task
    parts = sorted_rows.groupBy(*group, task.alias("_task")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    moved = parts.select(
        *[F.col(c).alias(f"_{c}") for c in group], "_task", F.sum("_rows").over(whole).alias("among"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_move"))
    same = F.col("_task") == task
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return sorted_rows.join(moved, same).select(*df.columns, (F.col("_at") + F.col("_move")).alias("place"), "among")
