"""Per-meter row selection: dropping the baseline row and keeping the latest one.

Each meter keeps its own rows, so these are rank filters over the meter's
order, never a global ``limit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_baseline(rows: DataFrame, cap: int | None = None) -> DataFrame:
    """Drop each meter's first row and keep the next ``cap`` (all when None).

    Needs ``_rn`` from ``register_deltas``.
    """
    kept = F.col("_rn") >= 2
    if cap is not None:
        kept = kept & (F.col("_rn") <= cap + 1)
    return rows.where(kept)


def latest_period(rows: DataFrame) -> DataFrame:
    """Keep one row per meter: the greatest date, first in the meter's order among ties.

    A NULL date is chosen only when the meter has no other. The first tie is
    the copy that carries the real delta. Rows from ``fan_out_deltas`` carry
    the answer as ``_latest``; other rows (with ``_rn``) are ranked here.
    """
    if "_latest" in rows.columns:
        return rows.where(F.col("_latest"))
    meter = Window.partitionBy("ssno")
    with_latest = rows.withColumn("_newest", F.max("date").over(meter))
    first = F.min(F.when(F.col("date").eqNullSafe(F.col("_newest")), F.col("_rn"))).over(meter)
    return with_latest.withColumn("_first", first).where(F.col("_rn") == F.col("_first"))


def newest_first(rows: DataFrame) -> DataFrame:
    """Presentation order of a report: by meter, newest row first."""
    return rows.orderBy(F.col("ssno").asc(), F.col("date").desc_nulls_last())
