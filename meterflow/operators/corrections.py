"""Real consumption from registers that swaps, spikes and re-reads disturb.

A register's readings are taken in order of time, one for each time. A reading
outside its two neighbours is a glitch if they themselves do not fall, and is
left out. Rises between the remaining readings are consumption; a fall is a
new meter and is not.

Readings are split into calendar hours, so that a meter holding a large share
of all readings runs in many tasks. Only each hour's first and last values
meet in a window over the whole meter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.dates import calendar_day, hour_start, microseconds_between
from meterflow.schemas import REGISTERS

_IN_HOUR = "OVER (PARTITION BY ssno, hour ORDER BY date)"
_IN_METER = "OVER (PARTITION BY ssno ORDER BY hour)"


def _next_to(name: str, side: str, where: str) -> Column:
    """The nearest non-NULL value before (``lag``) or after (``lead``) a row."""
    return F.expr(f"{side}({name}) IGNORE NULLS {where}")


def _without_glitches(readings: DataFrame, registers: Sequence[str]) -> DataFrame:
    """Rows (ssno, hour, date, registers), one for each reading time, with NULL for glitches."""
    # Deduplication, neighbours and rises all work on this one shuffle. They hold all reading times of a task, several
    # times the size of what is shuffled, so a given number of partitions keeps Spark from merging them by that size.
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        readings.where(F.col("ssno").isNotNull() & F.col("date").isNotNull())
        .select("ssno", hour_start(F.col("date")).alias("hour"), "date", "id", *registers)
        .where("hour IS NOT NULL")  # the join below asks for it: said here, both its sides share a scan
        .repartition(tasks, "ssno", "hour")
    )
    newest = [F.max_by(x, F.when(F.col(x).isNotNull(), F.col("id"))).alias(x) for x in registers]
    stored = rows.groupBy("ssno", "hour", "date").agg(*newest)
    edges = stored.groupBy("ssno", "hour").agg(
        *[F.min_by(x, F.when(F.col(x).isNotNull(), F.col("date"))).alias(f"first_{x}") for x in registers],
        *[F.max_by(x, F.when(F.col(x).isNotNull(), F.col("date"))).alias(f"last_{x}") for x in registers],
    )
    around = edges.select(
        "ssno",
        "hour",
        *[_next_to(f"last_{x}", "lag", _IN_METER).alias(f"before_{x}") for x in registers],
        *[_next_to(f"first_{x}", "lead", _IN_METER).alias(f"after_{x}") for x in registers],
    )

    def checked(x: str) -> Column:
        value = F.col(x)
        before = F.coalesce(_next_to(x, "lag", _IN_HOUR), F.col(f"before_{x}"))
        after = F.coalesce(_next_to(x, "lead", _IN_HOUR), F.col(f"after_{x}"))
        glitch = (before <= after) & ((value < before) | (value > after))
        return F.when(~F.coalesce(glitch, F.lit(False)), value).alias(x)

    return stored.join(around, ["ssno", "hour"]).select("ssno", "hour", "date", *map(checked, registers))


def risen(change: Column) -> Column:
    """A register's change as consumption: 0 for a fall, NULL stays NULL."""
    return F.when(change < 0, F.lit(0.0)).otherwise(change)


def hourly_rises(readings: DataFrame, registers: Sequence[str] = REGISTERS) -> DataFrame:
    """Register rises per (ssno, hour), one struct column for each register.

    ``inside`` sums the rises between readings of the hour (falls as 0; NULL
    if there are none), ``rises`` counts those that did not fall and ``covered`` has their microseconds.
    ``first`` is the hour's first remaining reading (date, value) and ``before``
    the one it follows, from an earlier hour; NULL where there is none.
    """
    reading = lambda x: F.when(F.col(x).isNotNull(), F.struct("date", F.col(x).alias("value"))).alias(x)
    kept = _without_glitches(readings, registers)
    rises = [(F.col(x) - _next_to(x, "lag", _IN_HOUR)).alias(f"rise_{x}") for x in registers]
    read = lambda x: f"lag(CASE WHEN {x} IS NOT NULL THEN date END) IGNORE NULLS {_IN_HOUR}"
    spans = [microseconds_between(F.expr(read(x)), F.col("date")).alias(f"span_{x}") for x in registers]
    hours = kept.select("ssno", "hour", *map(reading, registers), *rises, *spans).groupBy("ssno", "hour").agg(
        *[F.sum(risen(F.col(f"rise_{x}"))).alias(f"inside_{x}") for x in registers],
        *[F.count_if(F.col(f"rise_{x}") >= 0).alias(f"rises_{x}") for x in registers],
        *[F.sum(F.when(F.col(f"rise_{x}") >= 0, F.col(f"span_{x}"))).alias(f"covered_{x}") for x in registers],
        *[F.min(x).alias(f"first_{x}") for x in registers],
        *[F.max(x).alias(f"last_{x}") for x in registers],
    )
    columns = [
        F.struct(
            F.col(f"inside_{x}").alias("inside"),
            F.col(f"rises_{x}").alias("rises"),
            F.col(f"covered_{x}").alias("covered"),
            F.col(f"first_{x}").alias("first"),
            _next_to(f"last_{x}", "lag", _IN_METER).alias("before"),
        ).alias(x)
        for x in registers
    ]
    return hours.select("ssno", "hour", *columns)


_DAY_US = 86_400_000_000


def daily_usage(readings: DataFrame, register: str = "active") -> DataFrame:
    """Energy used on every calendar day that a meter's readings wholly tell about: (ssno, day, used).

    A rise between two readings is spread evenly over the time between them. A fall
    tells nothing, so the days it touches are left out, like those before the first and after the last reading.
    """
    hours = hourly_rises(readings, [register]).select("ssno", "hour", f"{register}.*")
    inside = hours.where("rises > 0").select("ssno", calendar_day(F.col("hour")).alias("day"), F.col("inside").alias("used"), "covered")
    start, end = F.col("before.date"), F.col("first.date")
    across = hours.where("first.value >= before.value").select(
        "ssno", start.alias("start"), end.alias("end"), (F.col("first.value") - F.col("before.value")).alias("rise"),
        F.explode(F.sequence(calendar_day(start), calendar_day(end))).alias("day"),
    )
    midnight = F.col("day").cast("timestamp_ntz")
    begins = F.greatest(F.lit(0), microseconds_between(midnight, F.col("start")))
    ends = F.least(F.lit(_DAY_US), microseconds_between(midnight, F.col("end")))
    part = across.withColumn("covered", ends - begins).where("covered > 0").select(
        "ssno", "day", (F.col("rise") * F.col("covered") / microseconds_between(F.col("start"), F.col("end"))).alias("used"), "covered"
    )
    days = inside.unionByName(part).groupBy("ssno", "day").agg(F.sum("used").alias("used"), F.sum("covered").alias("covered"))
    return days.where(F.col("covered") == _DAY_US).select("ssno", "day", "used")


_HOUR_US = 3_600_000_000


def hourly_usage(readings: DataFrame, register: str = "active", longest_hours: int = 2) -> DataFrame:
    """Energy used in every calendar hour that a meter's readings wholly tell about: (ssno, hour_start, used).

    A rise is spread evenly over the time since the reading before. Falls, and rises that took
    more than ``longest_hours``, say nothing about single hours, so the hours they touch are left out.
    """
    hours = hourly_rises(readings, [register]).select("ssno", "hour", f"{register}.*")
    inside = hours.where("rises > 0").select("ssno", F.col("hour").alias("hour_start"), F.col("inside").alias("used"), "covered")
    start, end = F.col("before.date"), F.col("first.date")
    span = microseconds_between(start, end)
    steps = (microseconds_between(hour_start(start), F.col("hour")) / F.lit(_HOUR_US)).cast("int")
    across = hours.where("first.value >= before.value").where(span <= longest_hours * _HOUR_US).select(
        "ssno", start.alias("start"), end.alias("end"), span.alias("span"), (F.col("first.value") - F.col("before.value")).alias("rise"),
        F.explode(F.transform(F.sequence(F.lit(0), steps), lambda k: hour_start(start) + F.make_dt_interval(F.lit(0), k))).alias("hour_start"),
    )
    begins = F.greatest(F.lit(0), microseconds_between(F.col("hour_start"), F.col("start")))
    ends = F.least(F.lit(_HOUR_US), microseconds_between(F.col("hour_start"), F.col("end")))
    part = across.withColumn("covered", ends - begins).where("covered > 0").select(
        "ssno", "hour_start", (F.col("rise") * F.col("covered") / F.col("span")).alias("used"), "covered"
    )
    both = inside.unionByName(part).groupBy("ssno", "hour_start").agg(F.sum("used").alias("used"), F.sum("covered").alias("covered"))
    return both.where(F.col("covered") == _HOUR_US).select("ssno", "hour_start", "used")
