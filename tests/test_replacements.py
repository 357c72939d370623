"""Replacement pairs equal those picked one by one, shortest gap first."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from meterflow.plans import jobs
from meterflow.plans.replacements import meter_replacements
from tests.conftest import data_dir


def picked(readings, registry, days=30):
    runs = {}
    for ssno, date in readings:
        if ssno is not None and date is not None:
            first, last = runs.get(ssno, (date, date))
            runs[ssno] = min(first, date), max(last, date)
    found = set()
    for facility in {f for f, _ in registry if f is not None}:
        meters = {s for f, s in registry if f == facility and s in runs}
        gaps = sorted((runs[b][0] - runs[a][1], a, b) for a in meters for b in meters)
        olds, news = set(), set()
        for gap, a, b in gaps:
            if timedelta(0) < gap <= timedelta(days=days) and a not in olds and b not in news:
                olds.add(a)
                news.add(b)
                found.add((facility, a, b, runs[a][1], runs[b][0]))
    return found


def test_pairs_are_those_picked_one_by_one(spark):
    """Few distinct days, so that many gaps and moments are equal."""
    rng = random.Random(5)
    readings, registry = [(None, datetime(2024, 1, 1)), (3, None)], [(None, 4), (1, None), (1, 10**6)]
    for ssno in range(1, 400):
        start = rng.randint(0, 70)
        readings += [(ssno, datetime(2024, 1, 1) + timedelta(days=start + d)) for d in (0, rng.choice([0, 0, 1, 5, 20]))]
        registry += [(rng.randint(1, 25), ssno) for _ in range(rng.choice([1, 1, 2]))] * rng.choice([1, 2])
    got = meter_replacements(
        spark.createDataFrame(readings, "ssno bigint, date timestamp_ntz"), spark.createDataFrame(registry, "facility_id bigint, ssno bigint")
    ).collect()
    assert len(got) > 50 and len(got) == len(set(got))
    assert set(map(tuple, got)) == picked(readings, registry)


def test_given_tables(spark):
    for dataset in ("sf0.01", "odd"):
        folder = data_dir(dataset)
        t = jobs.Tables(spark, folder)
        readings = t.readings().groupBy("ssno").agg({"date": "min"}).union(t.readings().groupBy("ssno").agg({"date": "max"})).collect()
        registry = t.registry().select("facility_id", "ssno").collect()
        got = jobs.meter_replacements(spark, folder).collect()
        assert set(map(tuple, got)) == picked(map(tuple, readings), list(map(tuple, registry)))
