"""Previous-row lookups along each meter's readings that survive a hot meter.

A plain ``lag`` over ``partitionBy("ssno")`` sends all readings of a meter to
one task; a bulk meter holding a third of all readings would then run in a
single task. These operators split each meter's sequence into calendar-hour
blocks instead: the lag runs inside each (meter, hour) block, and the first
row of a block takes the last row of the meter's previous non-empty block,
found with a window over one row per block. No task ever holds more
than one meter-hour of raw readings or one meter's hour summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.dates import hour_start, hours_between


def previous_reading(readings: DataFrame, value: str) -> DataFrame:
    """Add ``prev_id``, ``prev_date`` and ``prev_<value>`` of each reading's predecessor.

    Per non-NULL ssno, readings with a non-NULL date are ordered by date, then
    id (ids are unique and never NULL). The first reading of a meter has NULL
    predecessors.

    Raw readings are scanned and shuffled once: the lags inside each block and
    each block's last reading come from the same sorted rows.
    """
    rows = (
        readings.where(F.col("ssno").isNotNull() & F.col("date").isNotNull())
        .withColumn("_block", hour_start(F.col("date")))
        .where("_block IS NOT NULL")  # the join below asks for it: said here, both its sides share a scan
        .repartition("ssno", "_block")
    )
    in_block = Window.partitionBy("ssno", "_block").orderBy("date", "id")
    own = F.struct("id", "date", value)
    inside = rows.select(
        "*", F.lag(own).over(in_block).alias("_before"), F.lead("id").over(in_block).isNull().alias("_last")
    )
    # Each block's last reading, carried to the meter's next non-empty block.
    carried = inside.where("_last").select(
        "ssno", "_block", F.lag(own).over(Window.partitionBy("ssno").orderBy("_block")).alias("_carry")
    )
    before = F.coalesce("_before", "_carry")
    return inside.join(carried, ["ssno", "_block"]).select(
        *readings.columns,
        before["id"].alias("prev_id"),
        before["date"].alias("prev_date"),
        before[value].alias(f"prev_{value}"),
    )


def gaps(readings: DataFrame, min_hours: float) -> DataFrame:
    """Periods longer than ``min_hours`` in which a meter sent no reading.

    One row per pair of consecutive distinct reading times more than
    ``min_hours`` apart: ssno, gap_start, gap_end, gap_hours. Within one
    calendar hour no gap can exceed an hour, so only the first and last time
    of each hour block are needed.
    """
    if min_hours < 1:
        raise ValueError("gaps shorter than an hour need the readings themselves")
    blocks = (
        readings.where(F.col("ssno").isNotNull() & F.col("date").isNotNull())
        .groupBy("ssno", hour_start(F.col("date")).alias("_block"))
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    )
    by_block = Window.partitionBy("ssno").orderBy("_block")
    paired = blocks.select(
        "ssno",
        F.lag("_last").over(by_block).alias("gap_start"),
        F.col("_first").alias("gap_end"),
    )
    hours = hours_between(F.col("gap_start"), F.col("gap_end"))
    return (
        paired.where(F.col("gap_start").isNotNull())
        .withColumn("gap_hours", hours)
        .where(F.col("gap_hours") > F.lit(float(min_hours)))
    )
