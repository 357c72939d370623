"""Consumption reports over all meters at once.

Every report has the same shape::

    readings -> register maxima per (meter, bucket) -> x owners of the meter
      -> x registry rows of the meter (facility, district)
      -> consumption since the previous row [-> reactive ratios -> penalty]
      -> per-meter row selection

Reports take ``(readings, registry, meter=None, buckets="cyclic")``. ``meter``
restricts the report to one ssno; since every step works within one meter the
values equal the all-meter report's, and the filter reaches the Parquet scans.
``readings`` may be raw readings or compacted hourly maxima (``as_readings``).

Shuffles: a partial-then-final aggregate on (ssno, bucket), then the bucket
window on ssno, which the registry joins share. The window holds one row per
bucket of a meter; owners and registry rows are ranked separately and paired
with the buckets by a join, so neither the number of readings nor the number
of registry copies of a meter grows any window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.deltas import (
    UNGUARDED,
    ZERO_GUARD_MONTHLY,
    ZERO_GUARD_WEEKLY,
    penalty_flag,
    reactive_ratios,
)
from meterflow.operators.fanout import fan_out_deltas
from meterflow.operators.selection import drop_baseline, latest_period
from meterflow.operators.snapshots import snapshot
from meterflow.schemas import RATIO_COLUMNS, REPORT_COLUMNS

# Rows kept per meter after the baseline row, with cyclic buckets. Calendar
# buckets keep every row, since a cap would discard the newest data.
CYCLIC_CAPS = {"hour": 100, "day": 1000, "week": 100}


def select_meter(df: DataFrame, meter: int | None) -> DataFrame:
    """Keep one meter's rows; an unknown meter gives no rows."""
    if meter is None:
        return df
    return df.where(F.col("ssno") == F.lit(meter).cast("bigint"))


def consumption_rows(
    readings: DataFrame,
    registry: DataFrame,
    grain: str,
    buckets: str = "cyclic",
    meter: int | None = None,
) -> DataFrame:
    """All report rows of a grain before row selection, with deltas and positions."""
    readings = select_meter(readings, meter)
    registry = select_meter(registry, meter)
    return rows_from_snapshots(snapshot(readings, grain, buckets), registry)


def rows_from_snapshots(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Report rows from per-bucket snapshots (ssno, date and the three register maxima).

    Every snapshot pairs with every owner and every registry row of its meter;
    see ``operators.fanout`` for how deltas and positions are assigned without
    a window over the copies.
    """
    snaps = snapshots.select("ssno", "date", "active", "inductive", "capacitive")
    return fan_out_deltas(snaps, registry)


def shape_report(
    grain: str,
    rows: DataFrame,
    buckets: str = "cyclic",
    on_zero: float | None = ZERO_GUARD_WEEKLY,
    all_rows: bool = False,
) -> DataFrame:
    """Ratios, row selection and columns of a grain's report from ``consumption_rows``.

    ``on_zero`` is the weekly zero guard (1, or ``UNGUARDED``); monthly always uses 0.
    ``all_rows`` lifts the limit on a meter's hours, days or weeks in cyclic reports.
    """
    if grain in ("hour", "day"):
        return project_report(drop_baseline(rows, None if all_rows else _cap(grain, buckets)), with_ratios=False)
    if grain == "week":
        rows = drop_baseline(reactive_ratios(rows, on_zero), None if all_rows else _cap("week", buckets))
        return project_report(penalty_flag(rows), with_ratios=True)
    if grain == "month":
        rows = latest_period(reactive_ratios(rows, ZERO_GUARD_MONTHLY))
        return project_report(penalty_flag(rows), with_ratios=True)
    raise ValueError(f"unknown grain {grain!r}")


def project_report(rows: DataFrame, with_ratios: bool, keep_position: bool = False) -> DataFrame:
    """The report columns in table order: registers run active, capacitive,
    inductive; consumptions run active, inductive, capacitive."""
    cols = list(REPORT_COLUMNS) + (list(RATIO_COLUMNS) if with_ratios else [])
    if keep_position:
        cols.append("_rn")
    return rows.select(*cols)


def _cap(grain: str, buckets: str) -> int | None:
    return CYCLIC_CAPS[grain] if buckets == "cyclic" else None


def hourly_report(
    readings: DataFrame, registry: DataFrame, meter: int | None = None, buckets: str = "cyclic"
) -> DataFrame:
    """Hourly consumption per registered meter, without ratios.

    Cyclic buckets are the hour of day (0-23); calendar buckets are real hours.
    The first row of each meter is the baseline and is dropped; cyclic reports
    keep the next 100.
    """
    return shape_report("hour", consumption_rows(readings, registry, "hour", buckets, meter), buckets)


def daily_report(
    readings: DataFrame, registry: DataFrame, meter: int | None = None, buckets: str = "cyclic"
) -> DataFrame:
    """Daily consumption per registered meter, without ratios.

    Cyclic buckets are the day of month (1-31), so a bucket may still hold an
    older month after a gap; calendar buckets are real days. The baseline row
    is dropped; cyclic reports keep the next 1000.
    """
    return shape_report("day", consumption_rows(readings, registry, "day", buckets, meter), buckets)


def weekly_report(
    readings: DataFrame,
    registry: DataFrame,
    meter: int | None = None,
    buckets: str = "cyclic",
    on_zero: float | None = ZERO_GUARD_WEEKLY,
    all_rows: bool = False,
) -> DataFrame:
    """Weekly consumption, reactive ratios and penalty flag per registered meter.

    Cyclic buckets are Sunday-based week numbers (0-53, years ignored);
    calendar buckets are real weeks starting on Sunday. Ratios are 1 for a
    week without active consumption. The baseline row is dropped; cyclic
    reports keep the next 100, which cuts off the newest weeks of a meter
    registered several times unless ``all_rows`` is set.
    """
    rows = consumption_rows(readings, registry, "week", buckets, meter)
    return shape_report("week", rows, buckets, on_zero, all_rows)


def weekly_report_unguarded(
    readings: DataFrame, registry: DataFrame, meter: int | None = None, buckets: str = "cyclic"
) -> DataFrame:
    """The weekly report without the zero guard: NULL ratios for weeks with no
    active consumption, the penalty then following from the other ratio."""
    return weekly_report(readings, registry, meter, buckets, on_zero=UNGUARDED)


def monthly_report(
    readings: DataFrame, registry: DataFrame, meter: int | None = None, buckets: str = "cyclic"
) -> DataFrame:
    """The latest month of each registered meter with ratios and penalty flag.

    Cyclic buckets are the month of year (1-12, years ignored); calendar
    buckets are real months. "Latest" is the meter's newest data, not today's
    month. Ratios are 0 for a month without active consumption; a meter with a
    single month keeps its whole register as consumption and NULL ratios.
    """
    return shape_report("month", consumption_rows(readings, registry, "month", buckets, meter), buckets)


def monthly_history(
    readings: DataFrame,
    registry: DataFrame,
    meter: int | None = None,
    buckets: str = "calendar",
    keep_position: bool = False,
) -> DataFrame:
    """Every month of every registered meter with ratios and penalty: the penalty history.

    No row is dropped; each meter's first row keeps its whole register as
    consumption. ``keep_position`` adds ``_rn``, the row's 1-based position in
    its meter's order, so callers can leave out the baseline row.
    """
    rows = consumption_rows(readings, registry, "month", buckets, meter)
    rows = penalty_flag(reactive_ratios(rows, ZERO_GUARD_MONTHLY))
    return project_report(rows, with_ratios=True, keep_position=keep_position)


def meter_report(report: DataFrame) -> DataFrame:
    """A one-meter report in presentation order, newest first."""
    return report.orderBy(F.col("date").desc_nulls_last())


# Report builders by grain, as the summary refreshes use them.
REPORTS = {
    "month": monthly_report,
    "week": weekly_report,
    "day": daily_report,
    "hour": hourly_report,
}
