"""Which new meter took over from which old one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.dates import microseconds_between

_DAY_US = 86_400_000_000


def meter_replacements(readings: DataFrame, registry: DataFrame, days: int = 30) -> DataFrame:
    """Pairs of meters of a facility where the new one's first reading follows the old one's last within ``days``.

    The shortest gap goes first, then the smaller old and the smaller new meter number. No meter is followed by
    two or follows two. Undated readings and registrations without a facility or meter number don't count.

    In order of time, the shortest gap always lies between an end and the start right after it. Taking such pairs
    away, again and again, pairs ends and starts like opening and closing brackets. So every start belongs to the last
    end before it at the same depth, which two windows find without comparing meters with each other.
    """
    runs = readings.where("ssno IS NOT NULL AND date IS NOT NULL").groupBy("ssno").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    members = registry.where("ssno IS NOT NULL AND facility_id IS NOT NULL").select("facility_id", "ssno").distinct()
    # At one moment starts come before ends, which they can't follow, and the smallest number lies nearest to its partner.
    events = F.array(
        F.struct(F.col("first").alias("at"), F.lit(-1).alias("step"), F.col("ssno").alias("place")),
        F.struct(F.col("last").alias("at"), F.lit(1).alias("step"), (-F.col("ssno")).alias("place")),
    )
    order = ["at", "step", "place"]
    times = members.join(runs, "ssno").select("facility_id", "ssno", F.explode(events).alias("e")).select("facility_id", "ssno", "e.*")
    total = F.sum("step").over(Window.partitionBy("facility_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    depths = times.withColumn("depth", F.when(F.col("step") > 0, total).otherwise(total + 1))
    before = F.lag(F.struct("step", "ssno", "at")).over(Window.partitionBy("facility_id", "depth").orderBy(*order))
    pairs = depths.withColumn("old", before).where("step < 0 AND old.step > 0")
    return pairs.where(microseconds_between(F.col("old.at"), F.col("at")) <= days * _DAY_US).select(
        "facility_id", F.col("old.ssno").alias("old_ssno"), F.col("ssno").alias("new_ssno"),
        F.col("old.at").alias("old_last"), F.col("at").alias("new_first"),
    )
