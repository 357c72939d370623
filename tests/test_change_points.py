"""Daily use against a plain computation, and change points against all possible cuts."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, time, timedelta
from itertools import combinations

import numpy as np

from meterflow.operators.corrections import daily_usage
from meterflow.plans import jobs
from meterflow.plans.change_points import stretches
from meterflow.sources.tables import Tables
from tests.conftest import data_dir


def _plain_days(rows):
    """Daily use of one meter from (date, id, active), reading by reading."""
    stored = {}
    for date, _, value in sorted(r for r in rows if r[0] and r[2] is not None):
        stored[date] = value
    times = sorted(stored)
    values = [stored[t] for t in times]
    glitch = {i for i in range(1, len(times) - 1) if values[i - 1] <= values[i + 1] and not values[i - 1] <= values[i] <= values[i + 1]}
    kept = [(t, v) for i, (t, v) in enumerate(zip(times, values)) if i not in glitch]
    used, covered = defaultdict(float), defaultdict(timedelta)
    for (a, x), (b, y) in zip(kept, kept[1:]):
        day = a.date()
        while y >= x and day <= b.date():
            midnight = datetime.combine(day, time())
            span = min(b, midnight + timedelta(1)) - max(a, midnight)
            used[day] += (y - x) * (span / (b - a))
            covered[day] += span
            day += timedelta(1)
    return {d: used[d] for d in used if covered[d] == timedelta(1)}


def test_daily_usage_equals_plain_one(spark):
    readings = Tables(spark, data_dir("odd")).readings()
    rows = defaultdict(list)
    for r in readings.where("ssno IS NOT NULL").select("ssno", "date", "id", "active").collect():
        rows[r.ssno].append(tuple(r)[1:])
    want = {(m, d): u for m, own in rows.items() for d, u in _plain_days(own).items()}
    got = {(r.ssno, r.day): r.used for r in daily_usage(readings).collect()}
    assert len(want) > 1000 and got.keys() == want.keys()
    assert all(abs(got[k] - u) <= 1e-6 * max(1, abs(u)) for k, u in want.items())


def _cost(used, starts, cost):
    parts = np.split(used, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + cost * used.mean() ** 2 * (len(parts) - 1)


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(1, 15))
        used = np.repeat(rng.integers(0, 6, 5), 3)[:n] + rng.choice([0, 0.5], n)
        every = [[0, *c] for k in range(5) for c in combinations(range(1, n), k) if all(b - a >= 3 for a, b in zip([0, *c], [*c, n]))] or [[0]]
        least = min(_cost(used, s, 0.3) for s in every)
        good = [s for s in every if _cost(used, s, 0.3) <= least + 1e-9 * used.var() * n]
        assert stretches(used, 3, 0.3) == min(good, key=lambda s: (len(s), s))
        assert stretches(used * 1000, 3, 0.3) == stretches(used, 3, 0.3)


def test_levels_of_all_meters(spark):
    got = jobs.consumption_change_points(spark, data_dir("sf0.01")).orderBy("ssno", "first_day").collect()
    assert sum(r.days for r in got) == daily_usage(Tables(spark, data_dir("sf0.01")).readings()).count()
    for before, row in zip([None, *got], got):
        if before and before.ssno == row.ssno:
            assert row.previous_level == before.level and before.last_day < row.first_day and min(row.days, before.days) >= 28
        else:
            assert row.previous_level is None
