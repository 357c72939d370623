"""Data-quality checks of the loaded readings and of the arrival feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.dates import (
    day_of_month,
    hour_of_day,
    hours_between,
    month_of_year,
    sunday_week,
    week_start,
)
from meterflow.operators.joins import registered
from meterflow.operators.sequence import gaps, previous_reading

# Readings inserted more than this many hours after they were taken are late.
LATE_AFTER_HOURS = 24
# A meter silent for more than this many hours has a reading gap.
GAP_HOURS = 72

# Validation rules, in the order their names appear in ``reasons``.
READING_RULES = (
    "null_ssno",
    "null_date",
    "null_register",
    "negative_register",
    "unregistered",
    "read_after_insert",
)
FEED_RULES = ("null_ssno", "null_date", "null_register", "negative_register", "future_date")


def reading_date_parts(readings: DataFrame) -> DataFrame:
    """The date parts that the cyclic and calendar buckets use, per reading."""
    d = F.col("date")
    return readings.select(
        "id",
        "date",
        hour_of_day(d).alias("hour"),
        day_of_month(d).alias("day"),
        month_of_year(d).alias("month"),
        sunday_week(d).alias("week"),
        week_start(d).alias("week_start"),
    )


def _null_register() -> F.Column:
    return F.col("active").isNull() | F.col("inductive").isNull() | F.col("capacitive").isNull()


def _negative_register() -> F.Column:
    # NULL < 0 is NULL, so a NULL register alone never breaks this rule.
    return (F.col("active") < 0) | (F.col("inductive") < 0) | (F.col("capacitive") < 0)


def _reasons(rules: dict[str, F.Column]) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def reading_violations(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings that fail a rule: id, ssno, date and the names of the failed rules.

    A comparison with NULL fails no rule except the NULL rules themselves.
    """
    # Readings are reduced to their distinct meters before meeting the registry;
    # only the (few) unknown meters are joined back to the raw rows.
    meters = readings.where(F.col("ssno").isNotNull()).select("ssno").distinct()
    unknown = meters.join(registered(registry).select("ssno"), "ssno", "left_anti").withColumn(
        "_unknown", F.lit(True)
    )
    rows = readings.join(unknown, "ssno", "left")
    reasons = _reasons(
        {
            "null_ssno": F.col("ssno").isNull(),
            "null_date": F.col("date").isNull(),
            "null_register": _null_register(),
            "negative_register": _negative_register(),
            "unregistered": F.col("_unknown").isNotNull(),
            "read_after_insert": F.col("date") > F.col("createdAt"),
        }
    )
    return (
        rows.select("id", "ssno", "date", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per message: its earliest arrival time and the reading as it came then.

    The whole row comes from that delivery: a NULL in it stays NULL, whatever
    later deliveries carry.
    """
    reading = F.struct("ssno", "date", "active", "inductive", "capacitive", "hno", "facility_id")
    first = feed.groupBy("message_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(reading, "received_at").alias("reading"),
    )
    return first.select("message_id", "received_at", "reading.*")


def feed_violations(messages: DataFrame) -> DataFrame:
    """Messages (one row each, see ``first_deliveries``) that fail a feed rule."""
    reasons = _reasons(
        {
            "null_ssno": F.col("ssno").isNull(),
            "null_date": F.col("date").isNull(),
            "null_register": _null_register(),
            "negative_register": _negative_register(),
            "future_date": F.col("date") > F.col("received_at"),
        }
    )
    return (
        messages.select("message_id", "received_at", "ssno", "date", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """(ssno, date) pairs stored more than once, and how many distinct register triples.

    ``variants`` > 1 means conflicting re-reads; NULL counts as a value.
    """
    rows = readings.where(F.col("ssno").isNotNull() & F.col("date").isNotNull())
    rows = rows.select("ssno", "date", "active", "inductive", "capacitive", "id")
    # Both groupings work on this one shuffle.
    variants = (
        rows.repartition("ssno", "date")
        .groupBy("ssno", "date", "active", "inductive", "capacitive")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("id").alias("_min"), F.max("id").alias("_max"))
    )
    return (
        variants.groupBy("ssno", "date")
        .agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("variants"),
            F.min("_min").alias("min_id"),
            F.max("_max").alias("max_id"),
        )
        .where(F.col("rows") > 1)
    )


def meter_resets(readings: DataFrame) -> DataFrame:
    """Readings whose active register is lower than the meter's previous reading.

    Meter swaps, resets, glitches and conflicting re-reads all show up here.
    Per meter, readings with a date and an active value are ordered by date,
    then id; equal values are not drops.
    """
    rows = readings.where(F.col("active").isNotNull()).select("id", "ssno", "date", "active")
    with_prev = previous_reading(rows, "active")
    return with_prev.where(F.col("active") < F.col("prev_active")).select(
        "id",
        "ssno",
        "date",
        "active",
        "prev_id",
        "prev_date",
        "prev_active",
        (F.col("prev_active") - F.col("active")).alias("drop"),
    )


def late_readings(readings: DataFrame, hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Readings inserted more than ``hours`` after they were taken."""
    delay = hours_between(F.col("date"), F.col("createdAt"))
    return (
        readings.where(F.col("date").isNotNull() & F.col("createdAt").isNotNull())
        .select("id", "ssno", "date", "createdAt", delay.alias("delay_hours"))
        .where(F.col("delay_hours") > F.lit(float(hours)))
    )


def reading_gaps(readings: DataFrame, hours: float = GAP_HOURS) -> DataFrame:
    """Periods of more than ``hours`` in which a meter sent no reading."""
    return gaps(readings, hours).select("ssno", "gap_start", "gap_end", "gap_hours")


def meter_reading_profile(readings: DataFrame) -> DataFrame:
    """Per meter (NULL meter as one): volume, NULLs, time range and register range."""
    return readings.groupBy("ssno").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.count_if(_null_register()).alias("incomplete"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("active").alias("min_active"),
        F.max("active").alias("max_active"),
    )


def facility_id_mismatches(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings whose facility code is none of the registry's codes for the meter.

    Only meters with at least one registry row are checked; registry NULLs
    never match. ``registry_ids`` lists the meter's codes, sorted. The check
    runs on the distinct (meter, code) pairs of the readings, combined
    map-side; only the offending pairs are joined back to the raw rows.
    """
    codes = (
        registered(registry)
        .groupBy("ssno")
        .agg(F.array_sort(F.collect_set("facility_id")).alias("registry_ids"))
    )
    rows = readings.where(F.col("ssno").isNotNull() & F.col("facility_id").isNotNull()).select(
        "id", "ssno", "facility_id"
    )
    pairs = rows.select("ssno", "facility_id").distinct()
    matched = F.array_contains("registry_ids", F.col("facility_id").cast("bigint"))
    offending = pairs.join(codes, "ssno", "inner").where(~matched)
    return rows.join(offending, ["ssno", "facility_id"], "inner").select(
        "id", "ssno", "facility_id", "registry_ids"
    )


def feed_redeliveries(feed: DataFrame) -> DataFrame:
    """Feed messages delivered more than once, with their arrival range.

    Exact copies collapse map-side in the first aggregate.
    """
    arrivals = feed.groupBy("message_id", "received_at").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        arrivals.groupBy("message_id")
        .agg(
            F.sum("_copies").alias("deliveries"),
            F.count(F.lit(1)).alias("arrivals"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("deliveries") > 1)
    )
