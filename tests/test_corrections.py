"""Real consumption of made-up meters with a swap, a spike, a dip and a re-read."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import functions as F

from meterflow.operators import corrections
from meterflow.plans import analytics
from meterflow.schemas import READINGS, REGISTRY


def at(day: int, hour: int, minute: int = 0, month: int = 1) -> datetime:
    return datetime(2024, month, day, hour, minute)


def readings(spark, rows):
    filled = [(k, when, value, None, None, None, meter, None, None, None) for k, (meter, when, value) in enumerate(rows)]
    return spark.createDataFrame(filled, READINGS)


def test_swaps_spikes_and_rereads(spark):
    rows = [
        (1, at(1, 8), 100.0),
        (1, at(1, 9), 100000.0),  # spike
        (1, at(1, 10), 120.0),
        (1, at(1, 11), 1.0),  # dip
        (1, at(1, 12), 999.0),  # read again below
        (1, at(1, 12), 150.0),
        (1, at(1, 13), 160.0),
        (1, at(2, 0), 5.0),  # new meter
        (1, at(2, 0, month=2), 25.0),
        (2, at(1, 8), 7.0),  # nothing to compare
        (None, at(1, 8), 7.0),
        (1, None, 7.0),
    ]
    got = {(r.ssno, r.month): r for r in analytics.corrected_monthly_consumption(readings(spark, rows)).collect()}
    assert {k: r.active_cons for k, r in got.items()} == {(1, date(2024, 1, 1)): 60.0, (1, date(2024, 2, 1)): 20.0}
    assert got[1, date(2024, 1, 1)].inductive_ratio is None


def test_rises_spread_over_hours(spark):
    rows = [(1, at(1, 8, 30), 0.0), (1, at(1, 10, 30), 4.0), (1, at(1, 10, 45), 5.0), (1, at(1, 11), 5.0)]
    place = lambda city: (None, 1, city, None, None, None, None, None, None, None)
    registry = spark.createDataFrame([place("A"), place("A"), place(None)], REGISTRY)
    curve = analytics.city_load_curve(readings(spark, rows), registry).collect()
    for city in ("A", None):
        own = {r.hour_start: (r.active_cons, r.meters) for r in curve if r.city == city}
        assert own == {at(1, 8): (1.0, 1), at(1, 9): (2.0, 1), at(1, 10): (2.0, 1)}


def test_meters_read_rarely_are_added_up_by_city_in_each_task(spark, capsys):
    rows = [
        (1, at(1, 8, 30), 0.0), (1, at(1, 10, 30), 4.0), (1, at(1, 12, 30), 8.0),  # two rises meet in one hour
        (2, at(1, 9), 5.0), (2, at(1, 11), 7.0), (2, at(1, 11, 30), 1.0), (2, at(1, 13), 1.0),  # up to a full hour, then a fall
    ]
    registry = spark.createDataFrame([(None, meter, "A", *[None] * 7) for meter in (1, 2)], REGISTRY)
    curve = analytics.city_load_curve(readings(spark, rows), registry)
    own = {r.hour_start.hour: (r.active_cons, r.meters) for r in curve.collect()}
    assert own == {8: (1.0, 1), 9: (3.0, 2), 10: (3.0, 2), 11: (2.0, 2), 12: (1.0, 2)}
    # Hours of single meters would be many times the readings, so none are kept or sent.
    curve.explain()
    assert not re.search(r"keys=\[ssno#\w+, hour_start#", capsys.readouterr().out)


def test_small_readings_are_not_merged_into_few_tasks(spark):
    rows = [(meter, at(day, hour), 1.0) for meter in range(9) for day in (1, 2, 3) for hour in range(24)]
    # Tasks hold much more than they read, so the number of tasks must not depend on how little that is.
    tasks = corrections._without_glitches(readings(spark, rows), ["active"]).select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
