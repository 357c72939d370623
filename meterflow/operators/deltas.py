"""Consumption between consecutive snapshots, reactive ratios and the penalty flag.

All window functions share one specification, so Spark sorts each meter's rows
once. Rows are ordered by date, then owner, facility and district with NULLs
first; copies of one snapshot made by repeated registry rows tie on date and
only the first copy gets the real delta, the others get zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterflow.functions.numeric import round_half_even
from meterflow.schemas import REGISTERS

# Tie-breaking order of a meter's report rows.
METER_ORDER = ("date", "userId", "facility", "district")

# Reactive ratios (percent of active consumption) at or above which a meter is penalized.
INDUCTIVE_LIMIT = 20
CAPACITIVE_LIMIT = 15

# What a ratio becomes when a bucket has no active consumption.
ZERO_GUARD_MONTHLY = 0.0
ZERO_GUARD_WEEKLY = 1.0
UNGUARDED = None


def meter_order() -> WindowSpec:
    """Each meter's report rows, oldest first."""
    return Window.partitionBy("ssno").orderBy(*[F.col(c).asc_nulls_first() for c in METER_ORDER])


def previous_registers(rows: DataFrame) -> DataFrame:
    """Add ``_prev_<x>``, each register of the meter's previous row (NULL on the first),
    and ``_rn``, the row's 1-based position in the meter's order.

    All lags and the position are one projection: one Window operator, one sort.
    """
    w = meter_order()
    return rows.select(
        "*",
        *[F.lag(x).over(w).alias(f"_prev_{x}") for x in REGISTERS],
        F.row_number().over(w).alias("_rn"),
    )


def register_deltas(rows: DataFrame) -> DataFrame:
    """Add the consumption of each register since the meter's previous row.

    This is the row-by-row definition, a window over all of a meter's rows.
    The reports use ``fanout.fan_out_deltas``, which gives the same columns
    without a window over repeated registrations.

    Adds ``<x>_cons`` (rounded to 2 places), the unrounded deltas ``_d_<x>``,
    the previous active register ``_prev_active`` and the row's position
    ``_rn`` in the meter's order. A missing or NULL previous register counts
    as 0, so the first row keeps its whole register.
    """
    out = previous_registers(rows).withColumns(
        {f"_d_{x}": F.col(x) - F.coalesce(F.col(f"_prev_{x}"), F.lit(0.0)) for x in REGISTERS}
    )
    out = out.withColumns({f"{x}_cons": round_half_even(F.col(f"_d_{x}"), 2) for x in REGISTERS})
    return out.drop("_prev_inductive", "_prev_capacitive")


def _ratio(delta: Column, denominator: Column, on_zero: float | None) -> Column:
    percent = round_half_even(F.try_divide(delta, denominator) * F.lit(100.0), 4)
    guard = F.lit(on_zero).cast("double") if on_zero is not None else F.lit(None).cast("double")
    return F.when(F.col("_d_active") == 0, guard).otherwise(percent)


def reactive_ratios(rows: DataFrame, on_zero: float | None) -> DataFrame:
    """Inductive and capacitive consumption as percent of active consumption.

    The numerators are the deltas above; the denominator is active minus the
    previous active with no default, so a meter's first row has NULL ratios.
    Ratios are rounded to 4 places. Where the active delta is 0 the ratio is
    ``on_zero``: 0 for monthly, 1 for weekly, NULL when unguarded.
    """
    denominator = F.col("active") - F.col("_prev_active")
    return rows.withColumn(
        "inductive_ratio", _ratio(F.col("_d_inductive"), denominator, on_zero)
    ).withColumn("capacitive_ratio", _ratio(F.col("_d_capacitive"), denominator, on_zero))


def ratios_monthly(rows: DataFrame) -> DataFrame:
    """Reactive ratios with 0 for a bucket without active consumption."""
    return reactive_ratios(rows, ZERO_GUARD_MONTHLY)


def ratios_weekly(rows: DataFrame) -> DataFrame:
    """Reactive ratios with 1 for a bucket without active consumption."""
    return reactive_ratios(rows, ZERO_GUARD_WEEKLY)


def ratios_unguarded(rows: DataFrame) -> DataFrame:
    """Reactive ratios with no guard: NULL for a bucket without active consumption."""
    return reactive_ratios(rows, UNGUARDED)


def penalty_flag(
    rows: DataFrame, inductive: float = INDUCTIVE_LIMIT, capacitive: float = CAPACITIVE_LIMIT
) -> DataFrame:
    """``penalized`` when either rounded ratio reaches its limit; three-valued."""
    return rows.withColumn(
        "penalized",
        (F.col("inductive_ratio") >= F.lit(inductive))
        | (F.col("capacitive_ratio") >= F.lit(capacitive)),
    )
