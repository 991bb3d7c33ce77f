"""Exact decimal arithmetic for the saturation measures.

Means and percentages are rounded half away from zero from the exact
rational value. Spark's decimal division rounds to a fixed scale first, and
doubles misround ties (23 of 80 saturated is 28.75%, which must give 28.8), so
the rounding is done with integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` are integral; the result is ``DECIMAL(38, places)`` and
    NULL when ``den`` is 0 or NULL.
    """
    scale = 10**places
    n = num.cast("long")
    d = den.cast("long")
    twice = F.abs(n) * (2 * scale) + d
    divisor = d * 2
    multiple = twice - F.pmod(twice, divisor)
    magnitude = multiple.cast("decimal(38,0)") / divisor.cast("decimal(38,0)")
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, (signed / F.lit(scale)).cast(f"decimal(38,{places})"))


# Largest magnitude a NUMERIC(5,2) column holds.
DECIMAL_5_2_MAX = 999.99


def to_decimal_5_2(value: Column, what: str) -> Column:
    """``value`` as ``DECIMAL(5,2)``; a value that does not fit fails the job, naming ``what``,
    whatever the session's ANSI setting (a silent NULL or truncation is never written)."""
    msg = F.concat(F.lit(f"{what} does not fit NUMERIC(5,2): "), value.cast("string"))
    return F.when(F.abs(value) > DECIMAL_5_2_MAX, F.raise_error(msg)).otherwise(value).cast("decimal(5,2)")


def saturation_aggs(hvec: Column | str = "hvec") -> list[Column]:
    """Partial sums behind the saturation measures; they add up across groups and batches."""
    h = F.col(hvec) if isinstance(hvec, str) else hvec
    return [
        F.sum(h.cast("long")).alias("sum_hvec"),
        F.count(h).alias("n_hvec"),
        F.count_if(h <= 0).alias("n_zero"),
        F.count(F.lit(1)).alias("n_rows"),
    ]


def saturation_columns() -> list[Column]:
    """Final measures from the partial sums of :func:`saturation_aggs`.

    ``avg_beds`` is the mean of non-NULL free beds to 2 places (NULL if none);
    ``zero_count`` counts readings with 0 or fewer free beds; ``total_hospitals``
    counts all readings; ``saturation_pct`` is their ratio in percent to 1 place.
    A value that does not fit ``DECIMAL(5,2)`` fails the job.
    """
    return [
        to_decimal_5_2(rounded_ratio(F.col("sum_hvec"), F.col("n_hvec"), 2), "avg_beds").alias("avg_beds"),
        F.col("n_zero").cast("int").alias("zero_count"),
        F.col("n_rows").cast("int").alias("total_hospitals"),
        to_decimal_5_2(rounded_ratio(F.col("n_zero") * 100, F.col("n_rows"), 1), "saturation_pct").alias("saturation_pct"),
    ]
