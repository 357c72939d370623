"""Column expressions shared by the operators: date parts, bucket keys and rounding."""

from meterflow.functions.dates import (
    BUCKET_MODES,
    GRAINS,
    bucket_key,
    bucket_number,
    calendar_day,
    day_of_month,
    hour_of_day,
    hour_start,
    hours_between,
    month_of_year,
    month_start,
    sunday_week,
    week_start,
)
from meterflow.functions.numeric import round_half_even

__all__ = [
    "BUCKET_MODES",
    "GRAINS",
    "bucket_key",
    "bucket_number",
    "calendar_day",
    "day_of_month",
    "hour_of_day",
    "hour_start",
    "hours_between",
    "month_of_year",
    "month_start",
    "round_half_even",
    "sunday_week",
    "week_start",
]
