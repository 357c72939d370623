"""Properties of the reports that hold for any readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.operators.snapshots import as_readings, hourly_register_maxima
from meterflow.plans import reports
from meterflow.schemas import READINGS
from tests import golden
from tests.helpers import assert_same_rows

START = datetime(2023, 1, 1)

reading = st.tuples(
    st.sampled_from([1, 2, 3]),
    st.integers(0, 400 * 24),
    st.integers(0, 10_000),
    st.integers(0, 3_000),
    st.integers(0, 3_000),
)


def _frame(spark, rows):
    data = [
        (i, START + timedelta(hours=h), a / 100, ind / 100, cap / 100, 1, m, None, None, None)
        for i, (m, h, a, ind, cap) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(data, READINGS)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=1, max_size=40))
def test_repeats_order_and_partitions_change_nothing(spark, rows):
    readings = _frame(spark, rows)
    registry = golden.registry(spark).where(F.col("ssno") <= 3)
    noisy = readings.unionByName(readings.where(F.col("id") % 2 == 0)).repartition(7, "id")
    for build in (reports.weekly_report, reports.monthly_report, reports.hourly_report):
        assert_same_rows(build(noisy, registry).collect(), build(readings, registry).collect())
    # Hourly maxima stand in for raw readings exactly.
    compact = as_readings(hourly_register_maxima(readings))
    for grain_report in (reports.daily_report, reports.weekly_report):
        assert_same_rows(
            grain_report(compact, registry, buckets="calendar").collect(),
            grain_report(readings, registry, buckets="calendar").collect(),
        )


def test_one_meter_equals_fleet_filtered(spark):
    readings, registry = golden.readings(spark), golden.registry(spark)
    for meter in (1, 17, 19, 3000000000, 16, 999):
        for build in (reports.weekly_report, reports.daily_report, reports.monthly_report):
            one = build(readings, registry, meter=meter).collect()
            fleet = build(readings, registry).where(F.col("ssno") == meter).collect()
            assert_same_rows(one, fleet)


def test_calendar_deltas_telescope(spark):
    readings, registry = golden.readings(spark), golden.registry(spark)
    rows = reports.consumption_rows(readings, registry, "day", "calendar").where(F.col("ssno") == 19)
    kept = rows.where(F.col("_rn") >= 2).agg(F.sum("_d_active")).first()[0]
    ends = rows.agg(F.max("active"), F.min("active")).first()
    assert kept == ends[0] - ends[1]


def test_fan_out_equals_row_by_row_deltas(spark):
    """The copy-free fan-out equals the row-by-row window over every registry pairing."""
    from meterflow.operators.deltas import register_deltas
    from meterflow.operators.fanout import fan_out_deltas
    from meterflow.operators.joins import attach_facility, attach_owner
    from meterflow.operators.snapshots import snapshot
    from meterflow.sources.tables import Tables
    from tests.conftest import data_dir

    cols = ["ssno", "userId", "facility", "district", "date", "active", "inductive", "capacitive",
            "active_cons", "inductive_cons", "capacitive_cons", "_d_active", "_d_inductive",
            "_d_capacitive", "_prev_active", "_rn"]
    odd = Tables(spark, data_dir("odd"))
    for readings, registry in ((odd.readings(), odd.registry()),
                               (golden.readings(spark), golden.registry(spark))):
        for grain in ("hour", "day", "week", "month"):
            for buckets in ("cyclic", "calendar"):
                snaps = snapshot(readings, grain, buckets)
                brute = register_deltas(attach_facility(attach_owner(snaps, registry), registry))
                fast = fan_out_deltas(snaps, registry)
                assert_same_rows(fast.select(*cols).collect(), brute.select(*cols).collect())
