"""Declared column limits of the stored tables and the checks that enforce them.

Text columns have lengths in characters; a write never truncates. A writer
either fails on the first offending row it meets (``enforce_limits``) or
lists every violation (``length_violations``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared column lengths, in characters, of the reading fact and the directory.
READING_LIMITS = {
    "hpid": 20, "hpname": 100, "hvctayn": 10, "hvmriayn": 10, "hvangioayn": 10, "hvventiayn": 10,
    "data_type": 20, "duty_tel": 20, "region": 20,
}
HOSPITAL_LIMITS = {
    "hpid": 20, "hpname": 100, "duty_addr": 200, "duty_tel": 20, "duty_eryn": 10,
    "mk_stroke": 10, "mk_cardiac": 10, "mk_trauma": 10, "mk_pediatric": 10, "region": 50,
}
MART_LIMITS = {"region": 20}


def length_violations(df: DataFrame, table_name: str, row_id: Column, limits: dict[str, int], keep=()) -> DataFrame:
    """One row per (row, column) whose non-NULL text is longer than its declared limit; columns in ``keep`` come first."""
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).cast("int").alias("length"), F.lit(n).alias("max_length"))
        for c, n in limits.items()
    ])
    too_long = F.filter(checks, lambda v: v["length"] > v["max_length"])
    return (
        df.select(*keep, row_id.cast("string").alias("row_id"), F.explode(too_long).alias("v"))
        .select(*keep, F.lit(table_name).alias("table_name"), "row_id", "v.column_name", "v.length", "v.max_length")
    )


def enforce_limits(df: DataFrame, limits: dict[str, int], table_name: str, row_id: str | None = None) -> DataFrame:
    """``df`` unchanged, except that evaluating a row longer than a limit fails the job,
    naming the table, column and length, and the row by its column ``row_id``. Used by writers before they write.
    """
    named = F.concat(F.lit(f" in the row with {row_id} "), F.coalesce(F.col(row_id).cast("string"), F.lit("NULL"))) if row_id else F.lit("")
    checked = {}
    for c, n in limits.items():
        if c in df.columns:
            msg = F.concat(F.lit(f"{table_name}.{c} exceeds {n} characters: length "), F.length(F.col(c)).cast("string"), named)
            checked[c] = F.when(F.length(F.col(c)) > n, F.raise_error(msg).cast("string")).otherwise(F.col(c))
    return df.withColumns(checked)
