"""Rebuilding the stored summary tables from the reports.

A refresh replaces its table with one set-based plan over all meters and
returns the table as read back. Rows get gapless ids ordered by meter, newest
first; ``createdAt`` and ``updatedAt`` stay NULL. Owners missing from the users
table are kept; ``owner checks`` are a separate job.

``refresh_all`` reduces the readings in one aggregation pass to the register
maxima of every bucket of every grain, writes that table, and builds all four
summaries from it and from one checkpointed state of the registry, so the four
tables describe the same inputs and the readings are scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.operators.ids import assign_ids
from meterflow.operators.snapshots import grain_snapshots
from meterflow.plans.reports import REPORTS, rows_from_snapshots, shape_report
from meterflow.schemas import ALL_SUMMARIES, GRAIN_SNAPSHOTS, RATIO_SUMMARY, SUMMARY
from meterflow.sources.summaries import conform, read_summary, write_summary, write_table
from meterflow.sources.workspace import ensure_checkpoint_dir

# Summary table names by grain, in the order a full refresh rebuilds them.
SUMMARY_TABLES = {
    "month": "data_by_months",
    "week": "data_by_weeks",
    "day": "data_by_dates",
    "hour": "data_by_hours",
}
SUMMARY_SCHEMAS = {"month": RATIO_SUMMARY, "week": RATIO_SUMMARY, "day": SUMMARY, "hour": SUMMARY}


def id_order(schema: StructType) -> list[Column]:
    """Order of rows within a meter for ids: date descending with NULL last,
    then the other report columns in table order, ascending with NULLs first."""
    order = [F.col("date").desc_nulls_last()]
    for name in schema.fieldNames():
        if name not in ("id", "ssno", "date", "createdAt", "updatedAt"):
            order.append(F.col(name).asc_nulls_first())
    return order


def store_summary(report: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Number a report's rows and replace the summary table at ``path`` with them.

    ``number_rows`` checkpoints the range-partitioned report once, so the
    report is computed a single time; the table is written in id order, so
    each file covers a narrow range of meters.
    """
    numbered = assign_ids(report, id_order(schema))
    write_summary(numbered, path, schema)
    return read_summary(report.sparkSession, path, schema)


def refresh(
    grain: str,
    readings: DataFrame,
    registry: DataFrame,
    path: str,
    buckets: str = "cyclic",
) -> DataFrame:
    """Rebuild the summary of one grain at ``path`` and return it as read back."""
    report = REPORTS[grain](readings, registry, buckets=buckets)
    return store_summary(report, path, SUMMARY_SCHEMAS[grain])


def refresh_from_snapshots(
    grain: str,
    snapshots: DataFrame,
    registry: DataFrame,
    path: str,
    buckets: str = "cyclic",
) -> DataFrame:
    """Rebuild one grain's summary from precomputed bucket snapshots of that grain."""
    report = shape_report(grain, rows_from_snapshots(snapshots, registry), buckets)
    return store_summary(report, path, SUMMARY_SCHEMAS[grain])


def refresh_monthly(readings, registry, path, buckets="cyclic") -> DataFrame:
    """Rebuild the monthly summary: each meter's latest month with ratios and penalty."""
    return refresh("month", readings, registry, path, buckets)


def refresh_weekly(readings, registry, path, buckets="cyclic") -> DataFrame:
    """Rebuild the weekly summary: consumption, ratios and penalty per week."""
    return refresh("week", readings, registry, path, buckets)


def refresh_daily(readings, registry, path, buckets="cyclic") -> DataFrame:
    """Rebuild the daily summary: consumption per day."""
    return refresh("day", readings, registry, path, buckets)


def refresh_hourly(readings, registry, path, buckets="cyclic") -> DataFrame:
    """Rebuild the hourly summary: consumption per hour."""
    return refresh("hour", readings, registry, path, buckets)


def bucket_snapshots(readings: DataFrame, path: str, buckets: str = "cyclic") -> DataFrame:
    """Write the bucket snapshots of all four grains to ``path`` in one pass and read them back.

    The table has one folder per grain, so each summary reads only its own.
    """
    snapshots = grain_snapshots(readings, tuple(SUMMARY_TABLES), buckets)
    write_table(snapshots, path, GRAIN_SNAPSHOTS, partition_by="grain")
    return read_summary(readings.sparkSession, path, GRAIN_SNAPSHOTS)


def tag_grain(grain: str, table: DataFrame) -> DataFrame:
    """A summary table in the shape of ``ALL_SUMMARIES``, tagged with its grain."""
    return conform(table.withColumn("grain", F.lit(grain)), ALL_SUMMARIES)


def refresh_all_from_snapshots(
    snapshots: DataFrame, registry: DataFrame, root: str, buckets: str = "cyclic"
) -> DataFrame:
    """Rebuild all four summaries under ``root`` from bucket snapshots of all grains."""
    ensure_checkpoint_dir(registry.sparkSession)
    registry = registry.checkpoint(eager=True)
    tables = []
    for grain, name in SUMMARY_TABLES.items():
        snaps = snapshots.where(F.col("grain") == grain)
        table = refresh_from_snapshots(grain, snaps, registry, f"{root.rstrip('/')}/{name}", buckets)
        tables.append(tag_grain(grain, table))
    union = tables[0]
    for table in tables[1:]:
        union = union.unionByName(table)
    return union


def refresh_all(
    readings: DataFrame, registry: DataFrame, root: str, buckets: str = "cyclic"
) -> DataFrame:
    """The scheduled full refresh: months, weeks, days, then hours, under ``root``.

    Returns the four tables as read back, tagged with ``grain``; ratio columns
    are NULL on day and hour rows. Each table numbers its own ids from 1.
    """
    snapshots = bucket_snapshots(readings, f"{root.rstrip('/')}/bucket_snapshots", buckets)
    return refresh_all_from_snapshots(snapshots, registry, root, buckets)


def summary_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summary rows that two full refreshes (see ``refresh_all``) don't hold equally often.

    Ids and times are ignored and NULLs are equal. A changed row appears with
    its old and with its new values; ``before_rows`` and ``after_rows`` count its copies.
    """
    columns = [c for c in ALL_SUMMARIES.fieldNames() if c not in ("id", "createdAt", "updatedAt")]
    both = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    counted = both.groupBy(*columns).agg(F.sum("_before").alias("before_rows"), F.sum("_after").alias("after_rows"))
    return counted.where("before_rows <> after_rows")
