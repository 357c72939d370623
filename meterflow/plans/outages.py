"""Outages of the collection system, seen in how many meters are silent at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.joins import registered
from meterflow.operators.overlap import most_at_once
from meterflow.operators.sequence import gaps
from meterflow.plans.quality import GAP_HOURS


def concurrent_outages(readings: DataFrame, registry: DataFrame, hours: float = GAP_HOURS) -> DataFrame:
    """Per district the most meters silent at once, the earliest time with that many, and how many meters it has.

    A meter is silent between two readings more than ``hours`` apart, and
    belongs to every district it is registered in; no district is one too.
    ``meters`` counts those with a dated reading. Districts without a silent meter have no row.
    """
    members = registered(registry).select("ssno", "district").distinct()
    silent = gaps(readings, hours).join(members, "ssno")
    peaks = most_at_once(silent, "district", "gap_start", "gap_end")
    read = readings.where("ssno IS NOT NULL AND date IS NOT NULL").select("ssno").distinct()
    meters = members.join(read, "ssno").groupBy(F.col("district").alias("_district")).agg(F.count("*").alias("meters"))
    return peaks.join(meters, F.col("district").eqNullSafe(F.col("_district"))).select(
        "district", F.col("most").alias("max_silent"), "peak_start", "peak_end", "meters"
    )
