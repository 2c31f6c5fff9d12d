"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals with halves to even, applied to the value times 10**places.

    Scaling first and rounding the scaled double to the nearest even integer gives
    the same result as pandas' ``round`` (0.125 becomes 0.12), unlike ``bround`` on
    the decimal expansion.
    """
    col = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    return F.rint(col.cast("double") * scale) / scale
