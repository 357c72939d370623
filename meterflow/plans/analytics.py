"""Fleet analytics on top of the consumption reports.

Each function takes report frames (or the readings and registry) and returns
a small result; the heavy lifting stays in the report plans, whose per-meter
rows are already aggregated, so these add at most one more shuffle each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.dates import (
    hour_of_day,
    hour_start,
    microseconds_between,
    month_start,
    week_start,
)
from meterflow.functions.numeric import round_half_even
from meterflow.operators.corrections import hourly_rises, risen
from meterflow.operators.deltas import CAPACITIVE_LIMIT, INDUCTIVE_LIMIT
from meterflow.operators.joins import registered
from meterflow.schemas import REGISTERS

# How far behind a meter's newest daily row a cyclic day bucket must be to count as stale.
STALE_AFTER_DAYS = 31
# Length of the top-consumer list.
TOP_CONSUMERS = 10
# Share of a penalty limit at which a ratio counts as a near miss.
NEAR_MISS_SHARE = 0.9
_HOUR_US = 3_600_000_000


def penalized_meters(monthly: DataFrame) -> DataFrame:
    """Meters flagged in their latest month (NULL and false are left out)."""
    return monthly.where(F.col("penalized")).select(
        "ssno", "userId", "facility", "district", "date",
        "active_cons", "inductive_ratio", "capacitive_ratio",
    )


def _status_counts(prefix: str, suffix: str) -> list[F.Column]:
    p = F.col("penalized")
    return [
        F.count_if(p).alias(f"{prefix}penalized{suffix}"),
        F.count_if(~p).alias(f"{prefix}clear{suffix}"),
        F.count_if(p.isNull()).alias(f"{prefix}unknown{suffix}"),
    ]


def penalty_count_by_owner(weekly: DataFrame) -> DataFrame:
    """Per owner (NULL as one): weekly rows, how many are penalized, clear or unknown, and meters."""
    # Per (owner, meter) first, so distinct meters are a plain count.
    p = F.col("penalized")
    per_meter = weekly.groupBy("userId", "ssno").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(p).alias("_penalized"),
        F.count_if(~p).alias("_clear"),
        F.count_if(p.isNull()).alias("_unknown"),
    )
    return per_meter.groupBy("userId").agg(
        F.sum("_rows").alias("weeks"),
        F.sum("_penalized").alias("penalized_weeks"),
        F.sum("_clear").alias("clear_weeks"),
        F.sum("_unknown").alias("unknown_weeks"),
        F.count(F.lit(1)).alias("meters"),
    )


def penalty_count_by_district(monthly: DataFrame) -> DataFrame:
    """Per district exactly as stored (NULL as one): meters and their latest-month status."""
    return monthly.groupBy("district").agg(
        F.count(F.lit(1)).alias("meters"), *_status_counts("", "")
    )


def top_consumers(monthly: DataFrame, n: int = TOP_CONSUMERS) -> DataFrame:
    """The ``n`` meters with the largest active consumption in their latest month.

    Spark keeps a running top-n per task and merges them, so no task sorts
    the whole report.
    """
    order = [F.col("active_cons").desc(), F.col("ssno").asc()]
    top = monthly.where(F.col("active_cons").isNotNull()).orderBy(*order).limit(n)
    # At most n rows remain, so a window without partitioning is harmless here.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "ssno", "userId", "facility", "active_cons",
    )


def district_daily_consumption(daily_calendar: DataFrame) -> DataFrame:
    """Per district and calendar day: consumption sums and the meters reporting."""
    sums = ("active_cons", "inductive_cons", "capacitive_cons")
    # Per (district, day, meter) first, so distinct meters are a plain count.
    per_meter = daily_calendar.groupBy("district", F.to_date("date").alias("day"), "ssno").agg(
        *[F.sum(c).alias(c) for c in sums]
    )
    return per_meter.groupBy("district", "day").agg(
        *[F.sum(c).alias(c) for c in sums], F.count(F.lit(1)).alias("meters")
    )


def _after_baseline(history: DataFrame) -> DataFrame:
    """Monthly history without each meter's first row, whose delta is its whole register."""
    return history.where(F.col("_rn") > 1).withColumn("month", month_start(F.col("date")))


def owner_monthly_consumption(history: DataFrame) -> DataFrame:
    """Per owner and calendar month: consumption, meters and penalized meters.

    ``history`` is ``monthly_history(..., keep_position=True)``.
    """
    sums = ("active_cons", "inductive_cons", "capacitive_cons")
    # Per (owner, month, meter) first, so distinct meters are plain counts.
    per_meter = _after_baseline(history).groupBy("userId", "month", "ssno").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.max(F.coalesce(F.col("penalized"), F.lit(False))).alias("_penalized"),
    )
    return per_meter.groupBy("userId", "month").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.count(F.lit(1)).alias("meters"),
        F.count_if("_penalized").alias("penalized_meters"),
    )


def month_over_month_change(history: DataFrame) -> DataFrame:
    """Each meter's calendar-month active consumption against the month before.

    ``history`` is ``monthly_history(..., keep_position=True)``. The previous
    month is the calendar month before, NULL when the meter has no row there.
    """
    monthly = _after_baseline(history).groupBy("ssno", "month").agg(
        F.sum("active_cons").alias("active_cons")
    )
    w = Window.partitionBy("ssno").orderBy(F.col("month").asc_nulls_first())
    prev_month = F.lag("month").over(w)
    prev_cons = F.lag("active_cons").over(w)
    with_prev = monthly.select(
        "ssno",
        "month",
        "active_cons",
        F.when(prev_month == F.add_months(F.col("month"), -1), prev_cons).alias(
            "prev_active_cons"
        ),
    )
    change = F.col("active_cons") - F.col("prev_active_cons")
    return with_prev.withColumn("change", change).withColumn(
        "change_pct",
        F.when(
            F.col("prev_active_cons") != 0, F.col("change") / F.col("prev_active_cons") * 100.0
        ),
    )


def weekly_penalty_streaks(weekly_calendar: DataFrame) -> DataFrame:
    """Each meter's longest run of consecutive penalized calendar weeks (earliest if tied)."""
    weeks = (
        weekly_calendar.where(F.col("penalized"))
        .select("ssno", week_start(F.col("date")).alias("week"))
        .distinct()
    )
    # Consecutive weeks share week - 7 * position: the classic gaps-and-islands key.
    position = F.row_number().over(Window.partitionBy("ssno").orderBy("week"))
    islands = weeks.withColumn("_island", F.date_sub(F.col("week"), position * 7))
    runs = islands.groupBy("ssno", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("longest_streak"),
        F.min("week").alias("streak_start"),
        F.max("week").alias("streak_end"),
    )
    best = Window.partitionBy("ssno").orderBy(
        F.col("longest_streak").desc(), F.col("streak_start").asc()
    )
    return (
        runs.withColumn("_best", F.row_number().over(best))
        .where(F.col("_best") == 1)
        .select("ssno", "longest_streak", "streak_start", "streak_end")
    )


def hourly_load_profile(hourly_calendar: DataFrame) -> DataFrame:
    """Each meter's average active consumption per hour of day over calendar hours."""
    rows = hourly_calendar.where(F.col("date").isNotNull())
    # Per calendar hour first, so distinct hours are a plain count.
    per_hour = rows.groupBy(
        "ssno", hour_of_day(F.col("date")).alias("hour"), hour_start(F.col("date")).alias("_start")
    ).agg(F.sum("active_cons").alias("_sum"))
    profile = per_hour.groupBy("ssno", "hour").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("_sum").alias("_sum")
    )
    return profile.select(
        "ssno", "hour", "hours", (F.col("_sum") / F.col("hours")).alias("avg_active_cons")
    )


def owner_dashboard(users: DataFrame, registry: DataFrame, monthly: DataFrame) -> DataFrame:
    """One line per known user: registered meters and their latest-month totals."""
    meters = (
        registered(registry)
        .where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.countDistinct("ssno").alias("meters"))
    )
    latest = monthly.groupBy("userId").agg(
        F.sum("active_cons").alias("latest_active_cons"),
        F.count_if(F.col("penalized")).alias("penalized_meters"),
    )
    owners = users.select(F.col("id").cast("int").alias("userId"))
    return (
        owners.join(meters, "userId", "left")
        .join(latest, "userId", "left")
        .select(
            "userId",
            F.coalesce("meters", F.lit(0)).cast("bigint").alias("meters"),
            "latest_active_cons",
            F.coalesce("penalized_meters", F.lit(0)).cast("bigint").alias("penalized_meters"),
        )
    )


def penalty_status_changes(history: DataFrame) -> DataFrame:
    """Meters whose penalty status in their latest calendar month differs from the month before.

    ``history`` is ``monthly_history(..., keep_position=True)``; per meter and
    month the first row in the meter's order speaks for the month.
    """
    months = (
        history.where(F.col("date").isNotNull())
        .withColumn("month", month_start(F.col("date")))
        .groupBy("ssno", "month")
        .agg(F.min_by("penalized", "_rn").alias("penalized"))
    )
    w = Window.partitionBy("ssno").orderBy("month")
    with_prev = months.select(
        "ssno",
        "month",
        "penalized",
        F.lag("month").over(w).alias("previous_month"),
        F.lag("penalized").over(w).alias("previous_penalized"),
        F.max("month").over(Window.partitionBy("ssno")).alias("_latest"),
    )
    return with_prev.where(
        (F.col("month") == F.col("_latest"))
        & F.col("penalized").isNotNull()
        & F.col("previous_penalized").isNotNull()
        & (F.col("penalized") != F.col("previous_penalized"))
    ).select("ssno", "month", "penalized", "previous_month", "previous_penalized")


def owner_penalty_history(history: DataFrame) -> DataFrame:
    """Per owner and calendar month, the meters penalized then and how many were the month before too.

    ``history`` is the calendar ``monthly_history``. Months without a
    penalized meter have no row; a missing owner is an owner of its own.
    """
    penalized = (
        history.where("penalized")
        .select("userId", "ssno", month_start(F.col("date")).alias("month"))
        .distinct()
    )
    before = F.lag("month").over(Window.partitionBy("userId", "ssno").orderBy("month"))
    return (
        penalized.withColumn("repeated", before.eqNullSafe(F.add_months("month", -1)))
        .groupBy("userId", "month")
        .agg(
            F.count(F.lit(1)).alias("penalized_meters"),
            F.count_if("repeated").alias("repeated_meters"),
            F.array_sort(F.collect_list("ssno")).alias("ssnos"),
        )
    )


def stale_cyclic_buckets(daily: DataFrame, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Cyclic day buckets still holding an old month, so the next row spans months.

    A bucket is stale when its date is more than ``days`` days before the
    meter's newest daily row.
    """
    latest = F.max("date").over(Window.partitionBy("ssno"))
    behind_us = microseconds_between(F.col("date"), F.col("latest_date"))
    day_us = 86_400_000_000
    return (
        daily.select("ssno", "date", latest.alias("latest_date"))
        .where(F.col("date").isNotNull())
        .where(behind_us > F.lit(days * day_us))
        .select(
            "ssno",
            "date",
            "latest_date",
            F.floor(behind_us / F.lit(day_us)).cast("int").alias("days_behind"),
        )
        .distinct()
    )


def penalty_near_misses(monthly: DataFrame, share: float = NEAR_MISS_SHARE) -> DataFrame:
    """Meters not penalized in their latest month with a ratio at ``share`` of its limit or more.

    An early warning: ``*_headroom`` is how many percentage points a ratio
    may still rise before the meter is penalized.
    """
    near = (F.col("inductive_ratio") >= F.lit(share * INDUCTIVE_LIMIT)) | (
        F.col("capacitive_ratio") >= F.lit(share * CAPACITIVE_LIMIT)
    )
    return monthly.where(~F.col("penalized") & near).select(
        "ssno", "userId", "facility", "district", "date", "inductive_ratio", "capacitive_ratio",
        (F.lit(float(INDUCTIVE_LIMIT)) - F.col("inductive_ratio")).alias("inductive_headroom"),
        (F.lit(float(CAPACITIVE_LIMIT)) - F.col("capacitive_ratio")).alias("capacitive_headroom"),
    )


def corrected_monthly_consumption(readings: DataFrame) -> DataFrame:
    """Each meter's real consumption per calendar month, with reactive ratios and penalty.

    See ``operators.corrections`` for what counts: meter swaps add nothing,
    spikes and dips are left out. A register without readings to compare in a
    month has NULL consumption.
    """

    def used(x: str) -> F.Column:
        inside = F.col(x)["inside"]
        first = risen(F.col(x)["first"]["value"] - F.col(x)["before"]["value"])
        return F.sum(F.coalesce(inside + first, inside, first)).alias(f"{x}_cons")

    def ratio(x: str) -> F.Column:
        share = F.try_divide(F.lit(100.0) * F.col(f"{x}_cons"), F.col("active_cons"))
        return F.when(F.col("active_cons") == 0, F.lit(0.0)).otherwise(share).alias(f"{x}_ratio")

    months = hourly_rises(readings).groupBy("ssno", month_start(F.col("hour")).alias("month")).agg(*map(used, REGISTERS))
    rows = months.where(F.coalesce(*[f"{x}_cons" for x in REGISTERS]).isNotNull())
    rows = rows.select("*", ratio("inductive"), ratio("capacitive"))
    reaches = lambda x, limit: round_half_even(F.col(f"{x}_ratio"), 4) >= F.lit(limit)
    penalized = reaches("inductive", INDUCTIVE_LIMIT) | reaches("capacitive", CAPACITIVE_LIMIT)
    return rows.select(
        "ssno", "month", "active_cons", "inductive_cons", "capacitive_cons",
        "inductive_ratio", "capacitive_ratio", penalized.alias("penalized"),
    )


def city_load_curve(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Active energy used in each city and calendar hour, and how many meters tell about it.

    A rise between two readings is spread evenly over the time between them,
    so meters read at any interval add up. A meter counts once in every city
    it is registered in.
    """
    hours = hourly_rises(readings, ["active"]).select("ssno", "hour", "active.*").where("first IS NOT NULL")
    # One row for each hour with readings: what its own readings tell, and the rise since the reading before, which
    # may cover many hours. Only the first of these can be told of twice: it is the hour of the row before.
    across = F.coalesce(F.col("first.value") >= F.col("before.value"), F.lit(False))
    told = (F.col("rises") > 0) | (across & (F.col("first.date") > F.col("hour")))
    hours = hours.select(
        "ssno", "hour", "inside", "rises", "first", "before", across.alias("across"),
        F.lag(told).over(Window.partitionBy("ssno").orderBy("hour")).alias("told_before"),
    )
    from_hour = F.when(F.col("across"), hour_start(F.col("before.date"))).otherwise(F.col("hour"))
    rises = hours.where("across OR rises > 0").select(
        "ssno",
        from_hour.alias("from_hour"),
        (microseconds_between(from_hour, F.col("hour")) / F.lit(_HOUR_US)).cast("int").alias("steps"),
        F.when(F.col("rises") > 0, F.col("inside")).alias("inside"),
        F.when(F.col("across"), F.col("first.value") - F.col("before.value")).alias("rise"),
        F.when(F.col("across"), microseconds_between(F.col("before.date"), F.col("first.date"))).alias("span"),
        F.when(F.col("across"), microseconds_between(from_hour, F.col("before.date"))).alias("begins"),
        (F.col("across") & F.col("told_before")).alias("told_before"),
    )
    cities = registry.where(F.col("ssno").isNotNull()).select("ssno", "city").distinct()
    # Each task adds the hours up by city as it lists them, so they are never kept or sent by meter.
    spread = rises.join(cities, "ssno").withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps"))))
    begins = F.greatest(F.col("begins"), F.col("step") * F.lit(_HOUR_US))
    ends = F.least(F.col("begins") + F.col("span"), (F.col("step") + 1) * F.lit(_HOUR_US))
    part = F.when(F.col("span").isNotNull() & (ends > begins), F.col("rise") * (ends - begins) / F.col("span"))
    own = F.when(F.col("step") == F.col("steps"), F.col("inside"))
    return (
        spread.select(
            "city",
            (F.col("from_hour") + F.make_dt_interval(F.lit(0), F.col("step"))).alias("hour_start"),
            F.coalesce(part + own, part, own).alias("used"),
            F.when((F.col("step") == 0) & F.col("told_before"), 0).otherwise(1).alias("meter"),
        )
        .where("used IS NOT NULL")
        .groupBy("city", "hour_start")
        .agg(F.sum("used").alias("active_cons"), F.sum("meter").alias("meters"))
    )
