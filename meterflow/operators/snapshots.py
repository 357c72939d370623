"""Register snapshots: the maxima of each meter's readings per time bucket.

Registers are running totals, so the newest state of a bucket is the maximum
of each register, taken separately from the others; a snapshot may therefore
mix values of several readings. Aggregating before any join keeps the shuffle
small: Spark combines rows map-side, so even a meter holding a large share of
all readings sends at most one row per bucket from each task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.dates import bucket_number, hour_start
from meterflow.schemas import REGISTERS


def snapshot(readings: DataFrame, grain: str, buckets: str = "cyclic") -> DataFrame:
    """One row per (ssno, bucket) with the maxima of date and the three registers.

    ``readings`` needs ssno, date, active, inductive and capacitive; it may be
    raw readings or ``as_readings(hourly_register_maxima(...))``, which give the
    same snapshots because a maximum of maxima is exact. Meters with a NULL
    ssno are skipped. The bucket itself is not returned.
    """
    return (
        readings.where(F.col("ssno").isNotNull())
        .groupBy("ssno", bucket_number(F.col("date"), grain, buckets).alias("_bucket"))
        .agg(
            F.max("date").alias("date"),
            F.max("active").alias("active"),
            F.max("inductive").alias("inductive"),
            F.max("capacitive").alias("capacitive"),
        )
        .drop("_bucket")
    )


def _maxima(rows: DataFrame) -> DataFrame:
    """Register maxima of rows tagged with ssno, grain and bucket."""
    return rows.groupBy("ssno", "grain", "bucket").agg(
        F.max("date").alias("date"),
        F.max("active").alias("active"),
        F.max("inductive").alias("inductive"),
        F.max("capacitive").alias("capacitive"),
    )


def _tagged(rows: DataFrame, grains, buckets: str) -> DataFrame:
    """Each row once per grain, with its bucket number there (NULL for a NULL date)."""
    tag = lambda g: F.struct(F.lit(g).alias("grain"), bucket_number(F.col("date"), g, buckets).alias("bucket"))
    exploded = rows.select("ssno", "date", *REGISTERS, F.explode(F.array(*map(tag, grains))).alias("_tag"))
    return exploded.select("ssno", "_tag.*", "date", *REGISTERS)


def grain_snapshots(readings: DataFrame, grains, buckets: str = "cyclic") -> DataFrame:
    """Snapshots of several grains from one scan: (ssno, grain, bucket, maxima).

    With cyclic buckets each reading is tagged for every grain and the tags are combined map-side:
    a meter has at most 24 + 31 + 54 + 12 buckets plus one NULL bucket per grain, however
    long its history, which bounds this table (and stream state built on it) by the number of meters.

    Calendar buckets grow with the history, so there each grain is built from a finer one: hours
    from the readings, days from hours, weeks and months from days. A stream can't aggregate
    in several steps, so it tags its readings for calendar buckets too.
    """
    readings = readings.where(F.col("ssno").isNotNull())
    if buckets == "cyclic" or readings.isStreaming:
        return _maxima(_tagged(readings, grains, buckets))
    hours = _maxima(_tagged(readings, ["hour"], buckets))
    days = _maxima(_tagged(hours, ["day"], buckets))
    longer = [g for g in grains if g not in ("hour", "day")]
    levels = [hours] * ("hour" in grains) + [days] * ("day" in grains)
    if longer:
        levels.append(_maxima(_tagged(days, longer, buckets)))
    return reduce(DataFrame.unionByName, levels)


def merge_snapshots(*snapshots: DataFrame) -> DataFrame:
    """Combine grain snapshots of several sets of readings (maxima of maxima)."""
    return _maxima(reduce(DataFrame.unionByName, snapshots))


def snapshot_hourly(readings: DataFrame) -> DataFrame:
    """Snapshots per hour of day (0-23), days, months and years ignored."""
    return snapshot(readings, "hour")


def snapshot_daily(readings: DataFrame) -> DataFrame:
    """Snapshots per day of month (1-31), months and years ignored."""
    return snapshot(readings, "day")


def snapshot_weekly(readings: DataFrame) -> DataFrame:
    """Snapshots per Sunday-based week of year (0-53), years ignored."""
    return snapshot(readings, "week")


def snapshot_monthly(readings: DataFrame) -> DataFrame:
    """Snapshots per month of year (1-12), years ignored."""
    return snapshot(readings, "month")


def snapshot_calendar(readings: DataFrame, grain: str) -> DataFrame:
    """Snapshots per real calendar hour, day, Sunday-week or month."""
    return snapshot(readings, grain, "calendar")


def hourly_register_maxima(readings: DataFrame, *by: str) -> DataFrame:
    """Compact readings to one row per (ssno, calendar hour) with register maxima.

    Readings with a NULL date form one row with a NULL hour_start. ``readings``
    counts rows, repeated readings included. Every hourly, daily, weekly and
    monthly bucket is a union of calendar hours, so all reports can be built
    from this table instead of the raw readings. Columns named in ``by`` are
    grouped by as well.
    """
    return (
        readings.where(F.col("ssno").isNotNull())
        .groupBy(*by, "ssno", hour_start(F.col("date")).alias("hour_start"))
        .agg(
            F.max("date").alias("max_date"),
            F.max("active").alias("max_active"),
            F.max("inductive").alias("max_inductive"),
            F.max("capacitive").alias("max_capacitive"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def as_readings(maxima: DataFrame) -> DataFrame:
    """View hourly register maxima as readings, one per meter and hour."""
    return maxima.select(
        "ssno",
        F.col("max_date").alias("date"),
        F.col("max_active").alias("active"),
        F.col("max_inductive").alias("inductive"),
        F.col("max_capacitive").alias("capacitive"),
    )


def merge_maxima(*maxima: DataFrame) -> DataFrame:
    """Combine several hourly-maxima tables into one (maxima of maxima, counts summed)."""
    union = maxima[0]
    for other in maxima[1:]:
        union = union.unionByName(other)
    return union.groupBy("ssno", "hour_start").agg(
        F.max("max_date").alias("max_date"),
        F.max("max_active").alias("max_active"),
        F.max("max_inductive").alias("max_inductive"),
        F.max("max_capacitive").alias("max_capacitive"),
        F.sum("readings").alias("readings"),
    )
