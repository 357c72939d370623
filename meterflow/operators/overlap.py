"""How many intervals overlap at once, without a running total over one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.dates import calendar_day, microseconds_between


def most_at_once(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per ``key`` the greatest number of intervals that hold at one moment, and the earliest time with that many.

    Columns: ``key``, most, peak_start, peak_end. Intervals include their start but not their end; where one begins at
    the moment another ends, the number doesn't change and the time is not broken. NULL is a key like others.

    Starts and ends are added up by moment. A running total within each day, on top of
    one over whole days, keeps a key with very many intervals from landing in one task.
    """
    bounds = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))
    steps = (
        intervals.select(key, F.explode(bounds).alias("b"))
        .groupBy(key, F.col("b.at").alias("at"))
        .agg(F.sum("b.step").alias("step"))
        .where("step <> 0")
        .withColumn("day", calendar_day(F.col("at")))
    )
    in_day = Window.partitionBy(key, "day").orderBy("at")
    totals = steps.select(key, "day", "at", F.sum("step").over(in_day).alias("total"), F.lead("at").over(in_day).alias("until"))
    # Of equally high moments of a day the earliest counts. Only a day's last moment lasts into another day.
    peak = F.struct("total", microseconds_between(F.col("at"), F.col("day").cast("timestamp_ntz")).alias("rank"), "at", "until")
    days = totals.groupBy(key, "day").agg(
        F.max(peak).alias("peak"), F.min("at").alias("first"), F.max_by("total", "at").alias("change")
    )
    over_days = Window.partitionBy(key).orderBy("day")
    before = F.coalesce(F.sum("change").over(over_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = days.select(
        key, (F.col("peak.total") + before).alias("total"), F.col("peak.at").alias("at"),
        F.coalesce("peak.until", F.lead("first").over(over_days)).alias("until"), "day",
    )
    best = placed.groupBy(key).agg(F.max(F.struct("total", F.datediff(F.lit("1970-01-01"), "day").alias("rank"), "at", "until")).alias("best"))
    return best.select(key, F.col("best.total").alias("most"), F.col("best.at").alias("peak_start"), F.col("best.until").alias("peak_end"))
