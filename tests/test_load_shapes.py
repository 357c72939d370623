"""Groups of load shapes against every possible grouping and against many random starts."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from meterflow.plans import jobs, load_shapes
from meterflow.schemas import READINGS
from tests.conftest import data_dir


def readings(spark, curves):
    """Hourly readings over one day of made-up meters that use ``curves[ssno][hour]``."""
    rows = []
    for meter, curve in curves.items():
        for hour, register in enumerate([0.0, *np.cumsum(curve, dtype=float).tolist()]):
            rows.append((len(rows), datetime(2024, 5, 1) + timedelta(hours=hour), register, None, None, None, meter, None, None, None))
    return spark.createDataFrame(rows, READINGS)


def within(shapes, labels):
    return sum(((shapes[labels == g] - shapes[labels == g].mean(axis=0)) ** 2).sum() for g in np.unique(labels))


def checked(rows, groups):
    """Check what holds for every result and return the squared distances from the centres."""
    shapes, labels = np.array([r.shape for r in rows]), np.array([r.group_id for r in rows])
    centres = {r.group_id: np.array(r.centre) for r in rows}
    for g, centre in centres.items():
        assert np.allclose(centre, shapes[labels == g].mean(axis=0), rtol=1e-8, atol=1e-10)
    away = np.array([np.sqrt(((shapes - centres[g]) ** 2).sum(axis=1)) for g in sorted(centres)])
    own = away[np.searchsorted(sorted(centres), labels), np.arange(len(rows))]
    assert (own <= 1.01 * away.min(axis=0) + 1e-9).all()
    same = defaultdict(set)
    for r in rows:
        same[tuple(np.round(r.shape, 9))].add(r.group_id)
    assert all(len(g) == 1 for g in same.values())
    assert len(centres) == min(groups, len(same))
    return within(shapes, labels)


def partitions(n, groups):
    def extend(labels):
        if len(labels) == n:
            yield np.array(labels)
            return
        for g in range(min(max(labels, default=-1) + 2, groups)):
            yield from extend([*labels, g])
    return extend([])


def test_groups_are_the_best_of_all(spark):
    rng = np.random.default_rng(5)
    curves = {m: rng.integers(0, 4, 24) + 8 * np.eye(24, dtype=int)[m % 4] for m in range(1, 10)}
    rows = load_shapes.load_shape_groups(readings(spark, curves), groups=3).collect()
    shapes = np.array([r.shape for r in rows])
    assert checked(rows, 3) <= 1.1 * min(within(shapes, labels) for labels in partitions(9, 3))


def test_copies_scaled_meters_and_few_shapes(spark):
    flat, night = np.ones(24, dtype=int), np.repeat([4, 1], 12)
    curves = {1: flat, 2: 8 * flat, 3: night, 4: 0 * flat, 5: flat[:20]}
    rows = {r.ssno: r for r in load_shapes.load_shape_groups(readings(spark, curves)).collect()}
    assert rows.keys() == {1, 2, 3}  # one used nothing, one has no late hours
    assert rows[1].group_id == rows[2].group_id != rows[3].group_id
    assert np.allclose(rows[3].centre, night / night.sum())
    assert load_shapes.load_shape_groups(readings(spark, curves).where("ssno > 3")).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_groups_of_all_meters(spark, dataset):
    rows = jobs.load_shape_groups(spark, data_dir(dataset)).collect()
    got = checked(rows, 6)
    shapes, rng, least = np.array([r.shape for r in rows]), np.random.default_rng(1), np.inf
    for _ in range(100):
        centres = shapes[rng.choice(len(shapes), min(6, len(shapes)), replace=False)]
        for _ in range(30):
            labels = ((shapes[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([shapes[labels == g].mean(axis=0) if (labels == g).any() else c for g, c in enumerate(centres)])
        least = min(least, within(shapes, labels))
    assert got <= 1.1 * least


def test_order_of_rows_does_not_matter(spark):
    rng = np.random.default_rng(8)
    rows = readings(spark, {m: rng.integers(0, 9, 24) for m in range(1, 41)})
    one = load_shapes.load_shape_groups(rows).select("ssno", "group_id").collect()
    other = load_shapes.load_shape_groups(rows.orderBy("active", "id").repartition(5)).select("ssno", "group_id").collect()
    assert sorted(one) == sorted(other)
