"""Parsing of the raw text that API responses carry.

Counts, flags and coordinates arrive as free text with stray white space,
signs, decimals, full-width digits or junk. These expressions turn them into
typed values without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end, newlines included.
_EDGE_WS = r"(?U)^\s+|\s+$"
_INTEGER = r"^[+-]?[0-9]+$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends (newlines too); NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def parse_count(c: Column | str) -> Column:
    """Optional sign and ASCII digits, surrounding white space ignored, fitting 32 bits; else NULL.

    Empty text, ``1.5``, ``abc`` and full-width digits give NULL; ``-0`` gives 0.
    """
    s = strip_ws(c)
    return F.when(s.rlike(_INTEGER), s.try_cast("int"))


def parse_flag(c: Column | str) -> Column:
    """The stripped text when it is exactly ``Y`` or ``N``, else ``''`` (missing too)."""
    s = strip_ws(c)
    return F.when(s.isin("Y", "N"), s).otherwise(F.lit(""))


def parse_plain_decimal(c: Column | str, precision: int = 10, scale: int = 7) -> Column:
    """Stripped text read as a plain decimal number, rounded half up to ``scale`` places.

    Exponents (``1e5``), Java suffixes (``1d``), empty text and values that do not
    fit ``DECIMAL(precision, scale)`` give NULL.
    """
    s = strip_ws(c)
    wide = s.try_cast("decimal(38,18)")
    return F.when(s.rlike(_PLAIN_DECIMAL), F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))
