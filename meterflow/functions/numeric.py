"""Rounding of register deltas and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals the way the summaries always have.

    Scale, round half to even with ``rint``, unscale. On doubles this takes
    1.015 to 1.01, where Spark's ``round`` gives 1.02. Adding 0.0 turns a
    negative zero into 0.0.
    """
    scale = F.lit(10.0**places)
    return F.rint(value * scale) / scale + F.lit(0.0)
