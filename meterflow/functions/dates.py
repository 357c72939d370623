"""Date parts and time-bucket keys of zone-less reading times.

Readings carry wall-clock ``TIMESTAMP_NTZ`` values. Every expression here works
on date parts so that no session time zone is ever involved; ``date_trunc`` is
avoided because it returns a zoned timestamp.

Two bucket modes exist:

* ``cyclic`` buckets key on a bare date part: hour of day, day of month, week of
  year or month of year. 10:00 of every day is one bucket, February of every
  year is one bucket. This is how the summary tables have always been built.
* ``calendar`` buckets key on the real calendar hour, day, Sunday-week or month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("hour", "day", "week", "month")
BUCKET_MODES = ("cyclic", "calendar")


def hour_of_day(ts: Column) -> Column:
    """Hour of day, 0-23."""
    return F.hour(ts)


def day_of_month(ts: Column) -> Column:
    """Day of month, 1-31."""
    return F.dayofmonth(ts)


def month_of_year(ts: Column) -> Column:
    """Month of year, 1-12."""
    return F.month(ts)


def sunday_week(ts: Column) -> Column:
    """Week of year with weeks starting on Sunday, 0-53.

    Days before the year's first Sunday are week 0, so a week that spans New
    Year is split in two. ISO ``weekofyear`` is a different numbering.
    """
    return F.floor((F.dayofyear(ts) + F.lit(7) - F.dayofweek(ts)) / F.lit(7)).cast("int")


def hour_start(ts: Column) -> Column:
    """The reading time truncated to the hour, still zone-less."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def calendar_day(ts: Column) -> Column:
    """Calendar date of the reading time."""
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """The Sunday on or before the reading time, as a date."""
    return F.date_sub(F.to_date(ts), F.dayofweek(ts) - F.lit(1))


def month_start(ts: Column) -> Column:
    """First day of the reading time's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours as a double, exact to the microsecond."""
    return microseconds_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def microseconds_between(start: Column, end: Column) -> Column:
    """``end - start`` by the clock, without the hours a time zone skips or repeats."""
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


_CYCLIC = {
    "hour": hour_of_day,
    "day": day_of_month,
    "week": sunday_week,
    "month": month_of_year,
}
_CALENDAR = {
    "hour": hour_start,
    "day": calendar_day,
    "week": week_start,
    "month": month_start,
}


def bucket_key(ts: Column, grain: str, buckets: str = "cyclic") -> Column:
    """Bucket key of a reading time for a grain and bucket mode.

    NULL times give a NULL key, so they form one bucket of their own. Every key
    depends only on the time truncated to the hour, which is what lets hourly
    register maxima stand in for raw readings.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    if buckets == "cyclic":
        return _CYCLIC[grain](ts)
    if buckets == "calendar":
        return _CALENDAR[grain](ts)
    raise ValueError(f"buckets must be one of {BUCKET_MODES}, not {buckets!r}")


_CALENDAR_NUMBERS = {
    "hour": lambda ts: F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts),
    "day": lambda ts: F.unix_date(F.to_date(ts)).cast("bigint"),
    "week": lambda ts: F.unix_date(week_start(ts)).cast("bigint"),
    "month": lambda ts: F.year(ts).cast("bigint") * 12 + F.month(ts),
}


def bucket_number(ts: Column, grain: str, buckets: str = "cyclic") -> Column:
    """The bucket of ``bucket_key`` as a BIGINT, one number per bucket.

    Calendar buckets are numbered from the epoch with date arithmetic only
    (days, hours since 1970, months since year 0), so no time zone is
    involved; NULL times give NULL.
    """
    if buckets == "calendar":
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
        return _CALENDAR_NUMBERS[grain](ts)
    return bucket_key(ts, grain, buckets).cast("bigint")
