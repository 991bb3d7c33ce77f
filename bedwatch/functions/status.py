"""Bed status bands shown on the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AVAILABLE = "available"
NEAR = "near"
SATURATED = "saturated"


def bed_status(hvec: Column | str, high: int = 10, low: int = 0) -> Column:
    """``available`` at ``high`` free beds or more, ``near`` from ``low`` up to ``high``,
    ``saturated`` below ``low``, NULL for an unknown count.

    With the defaults 10 is available and 0 is near, although the hourly mart
    counts 0 as saturated.
    """
    h = F.col(hvec) if isinstance(hvec, str) else hvec
    return F.when(h >= high, AVAILABLE).when(h >= low, NEAR).when(h < low, SATURATED)
