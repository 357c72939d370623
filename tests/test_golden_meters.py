"""Reports over the hand-built fleet of ``tests.golden``, checked against values worked by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterflow.plans import reports
from meterflow.plans.refresh import refresh_daily
from tests import golden

# Monthly report per meter: consumption triple, ratios, penalized.
MONTHLY = {
    1: ((200, 40, 10), (20, 5), True),
    2: ((200, 10, 30), (5, 15), True),
    3: ((10000, 1999.99, 1499.99), (19.9999, 14.9999), False),
    4: ((100000, 19999.96, 0), (20, 0), True),
    5: ((0, 80, 0), (0, 0), False),
    6: ((500, 200, 10), (None, None), None),
    7: ((0, 5, 5), (0, 0), False),
    8: ((-800, -80, -80), (10, 10), False),
    9: ((1400, 0, 0), (0, 0), False),
    10: ((200, 50, 5), (25, 2.5), True),
    11: ((100, None, 20), (None, 20), True),
    12: ((100, None, 1), (None, 1), None),
    13: ((200, 40, 10), (None, None), None),
    14: ((50, 5, 5), (10, 10), False),
    15: ((180, 0, 0), (None, None), None),
    17: ((100, 30, 10), (30, 10), True),
    18: ((0.12, 1.01, 1.0), (812, 804), True),
    19: ((150, 0, 0), (0, 0), False),
    20: ((300, 0, 0), (None, None), None),
    21: ((20, 0, 0), (0, 0), False),
    22: ((0, 0, 0), (50, 0), True),
    3000000000: ((100, 10, 10), (10, 10), False),
}


@pytest.fixture(scope="module")
def fleet(spark):
    return golden.readings(spark), golden.registry(spark)


def _f(v):
    return None if v is None else float(v)


def test_monthly_report(fleet):
    rows = {r.ssno: r for r in reports.monthly_report(*fleet).collect()}
    assert set(rows) == set(MONTHLY)
    for meter, (cons, ratios, penalized) in MONTHLY.items():
        r = rows[meter]
        assert (r.active_cons, r.inductive_cons, r.capacitive_cons) == tuple(map(_f, cons)), meter
        assert (r.inductive_ratio, r.capacitive_ratio) == tuple(map(_f, ratios)), meter
        assert r.penalized is penalized, meter


def test_row_counts(fleet):
    assert reports.hourly_report(*fleet).count() == 6
    assert reports.daily_report(*fleet).count() == 59
    assert reports.weekly_report(*fleet).count() == 37
    assert reports.weekly_report_unguarded(*fleet).count() == 37
    assert reports.monthly_report(*fleet).count() == 22


def _meter_rows(df, meter, *cols):
    return sorted(tuple(r) for r in df.where(F.col("ssno") == meter).select(*cols).collect())


def test_weekly_cases(fleet):
    weekly = reports.weekly_report(*fleet)
    cols = ("date", "active_cons", "inductive_cons", "capacitive_cons",
            "inductive_ratio", "capacitive_ratio", "penalized")
    assert _meter_rows(weekly, 1, *cols) == [
        (datetime(2023, 2, 14), 100.0, 10.0, 5.0, 10.0, 5.0, False),
        (datetime(2023, 2, 28), 100.0, 30.0, 5.0, 30.0, 5.0, True),
    ]
    assert _meter_rows(weekly, 5, "active_cons", "inductive_cons", "inductive_ratio",
                       "capacitive_ratio", "penalized") == [(0.0, 80.0, 1.0, 1.0, False)]
    unguarded = reports.weekly_report_unguarded(*fleet)
    assert _meter_rows(unguarded, 5, "inductive_ratio", "capacitive_ratio", "penalized") == [
        (None, None, None)
    ]
    # Sunday-based weeks: Saturday 01-07 is week 0, Sunday and Monday are week 1.
    assert _meter_rows(weekly, 15, "date", "active_cons") == [(datetime(2023, 1, 9), 80.0)]
    assert _meter_rows(weekly, 21, "date", "active_cons") == [
        (datetime(2023, 12, 31), 10.0),
        (datetime(2024, 1, 1), 20.0),
    ]
    calendar = reports.weekly_report(*fleet, buckets="calendar")
    assert _meter_rows(calendar, 21, "date", "active_cons") == [(datetime(2024, 1, 1), 30.0)]
    # Meter 17 is registered twice: seven rows, one carrying the real February delta.
    m17 = weekly.where(F.col("ssno") == 17).collect()
    assert len(m17) == 7
    real = [r for r in m17 if r.active_cons != 0]
    assert [(r.userId, r.facility, r.active_cons, r.inductive_cons) for r in real] == [
        (1, "F17", 100.0, 30.0)
    ]
    assert all(r.inductive_ratio == 1.0 for r in m17 if r.active_cons == 0)


def test_daily_and_hourly_cases(fleet):
    daily = reports.daily_report(*fleet)
    assert _meter_rows(daily, 14, "date", "active_cons", "inductive_cons") == [
        (datetime(2023, 1, 31), 50.0, 5.0)
    ]
    m19 = _meter_rows(daily, 19, "date", "active_cons")
    assert len(m19) == 30
    assert [c for d, c in m19 if c != 10.0] == [160.0]
    assert [d for d, c in m19 if c != 10.0] == [datetime(2023, 2, 16)]
    calendar = reports.daily_report(*fleet, buckets="calendar")
    m19c = _meter_rows(calendar, 19, "active_cons")
    assert len(m19c) == 73 and set(m19c) == {(10.0,)}
    hourly = reports.hourly_report(*fleet)
    assert _meter_rows(hourly, 20, "date", "active_cons") == [
        (datetime(2023, 1, 1, 12), 15.0),
        (datetime(2023, 1, 2, 10), 175.0),
    ]
    assert _meter_rows(hourly, 6, "date") == []


def test_monthly_calendar_uses_previous_real_month(fleet):
    calendar = reports.monthly_report(*fleet, buckets="calendar")
    assert _meter_rows(calendar, 9, "active_cons") == [(1300.0,)]


def test_refresh_ids_and_rerun(spark, fleet, scratch_dir):
    path = f"{scratch_dir}/data_by_dates"
    first = refresh_daily(*fleet, path).collect()
    ids = sorted(r.id for r in first)
    assert ids == list(range(1, 60))
    top = next(r for r in first if r.id == 1)
    assert (top.ssno, top.date) == (1, datetime(2023, 2, 28))
    assert all(r.createdAt is None and r.updatedAt is None for r in first)
    again = refresh_daily(*fleet, path).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_refresh_after_unregistering_a_meter(spark, fleet, scratch_dir):
    readings, registry = fleet
    path = f"{scratch_dir}/data_by_dates"
    before = refresh_daily(readings, registry, path).collect()
    after = refresh_daily(readings, registry.where(F.col("ssno") != 1), path).collect()
    assert not [r for r in after if r.ssno == 1]
    assert _without_ids(after) == _without_ids(before)


def _without_ids(rows):
    return sorted(tuple(r)[1:] for r in rows if r.ssno != 1)
