"""Hours in which a meter used far more or less than it usually does then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.dates import hour_of_day
from meterflow.operators.corrections import hourly_usage


def _median(values: Column) -> Column:
    """Median of an array, the mean of the middle two for an even number of values."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(ordered, F.floor(F.size(values) / 2).cast("int"))) / 2


def unusual_hours(readings: DataFrame, spreads: float = 6.0, share: float = 0.1, least_hours: int = 5) -> DataFrame:
    """One row per meter and hour far from what is usual at that weekday and hour of day.

    ``usual`` is the median use of the meter's like hours and ``spread`` the median distance from it, so single
    faults don't move them. An hour is reported if it lies more than ``spreads`` times the
    spread and more than ``share`` of the usual use away, among ``least_hours`` like hours or more.

    A year has 53 like hours at most, so they are gathered in one row and compared there: one shuffle for both medians.
    """
    hours = hourly_usage(readings)
    alike = hours.groupBy("ssno", F.dayofweek("hour_start").alias("weekday"), hour_of_day(F.col("hour_start")).alias("hour")).agg(
        F.collect_list(F.struct("hour_start", "used")).alias("hours")
    )
    usual = alike.where(F.size("hours") >= least_hours).withColumn("usual", _median(F.col("hours.used")))
    spread = usual.withColumn("spread", _median(F.transform("hours.used", lambda x: F.abs(x - F.col("usual")))))
    off = lambda h: F.abs(h["used"] - F.col("usual"))
    far = F.filter("hours", lambda h: (off(h) > spreads * F.col("spread")) & (off(h) > share * F.col("usual")))
    return spread.select("ssno", F.explode(far).alias("h"), "usual", "spread").select(
        "ssno", "h.hour_start", F.col("h.used").alias("active_cons"), "usual", "spread"
    )
