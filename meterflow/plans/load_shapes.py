"""Groups of meters whose daily load curves have the same shape."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.dates import hour_of_day
from meterflow.operators.corrections import hourly_usage
from meterflow.sources.workspace import ensure_checkpoint_dir

#: Shapes are grouped as whole numbers of this fraction, so that their sums don't depend on the order of rows.
_UNIT = 2.0**-36


def load_shapes(readings: DataFrame) -> DataFrame:
    """(ssno, shape): each hour of day's part, 0 to 23, in a meter's mean daily use.

    Meters without a wholly told hour for some hour of day, and those that used nothing, have none.
    """
    means = hourly_usage(readings).groupBy("ssno", hour_of_day(F.col("hour_start")).alias("hour")).agg(F.avg("used").alias("mean"))
    days = means.groupBy("ssno").agg(F.array_sort(F.collect_list(F.struct("hour", "mean"))).alias("hours"), F.sum("mean").alias("total"))
    whole = days.where((F.size("hours") == 24) & (F.col("total") > 0))
    return whole.select("ssno", F.transform("hours.mean", lambda x: x / F.col("total")).alias("shape"))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every centre."""
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)


def _add_centres(points: DataFrame, starts: list[np.ndarray], groups: int) -> list[np.ndarray]:
    """Give every start ``groups`` centres, or as many as there are different points.

    A new centre is a point drawn with a chance in proportion to its squared distance from the centres so far. The
    draw hangs on the point's own hash, so it is the same for any order and partitioning of the rows.
    """
    for turn in range(groups):
        short = [s for s, centres in enumerate(starts) if len(centres) < groups]
        if not short:
            break
        odd = np.random.default_rng(turn).integers(2**63, size=len(starts), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

        def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at = np.array(batch["point"].tolist(), dtype=float).reshape(len(batch), -1)
                for s in short:
                    chance = (_distances(at, starts[s]).min(axis=1) if len(starts[s]) else 1.0) * batch["meters"].to_numpy(float)
                    luck = (batch["hash"].to_numpy().astype(np.uint64) * odd[s] >> np.uint64(11)) / 2.0**53
                    some = chance > 0
                    wait = -np.log1p(-luck[some]) / chance[some]
                    yield pd.DataFrame({"start": s, "wait": wait, "point": batch["point"][some]}).nsmallest(1, "wait", keep="all")

        drawn = points.mapInPandas(draw, "start int, wait double, point array<bigint>")
        found = drawn.groupBy("start").agg(F.min(F.struct("wait", "point")).alias("first")).collect()
        if not found:
            break
        for row in found:
            starts[row.start] = np.array([*starts[row.start], row["first"].point], dtype=float)
    return starts


def _group_sums(points: DataFrame, starts: list[np.ndarray]) -> list[dict[int, tuple[int, list[int]]]]:
    """For every start, the number of meters and the summed points of each group that is not empty."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.array(batch["point"].tolist(), dtype=np.int64).reshape(len(batch), -1)
            meters = batch["meters"].to_numpy()
            for s, centres in enumerate(starts):
                nearest = _distances(at, centres).argmin(axis=1)
                for g in np.unique(nearest):
                    own = nearest == g
                    yield pd.DataFrame({"start": s, "group": g, "meters": meters[own].sum(), "sums": [meters[own] @ at[own]]})

    sums = points.mapInPandas(add, "start int, group int, meters bigint, sums array<bigint>")
    hours = [F.sum(F.get("sums", F.lit(h))).alias(f"h{h}") for h in range(24)]
    result: list[dict] = [{} for _ in starts]
    for start, group, meters, *total in sums.groupBy("start", "group").agg(F.sum("meters"), *hours).collect():
        result[start][group] = (meters, total)
    return result


def _settled(before: np.ndarray, after: np.ndarray) -> bool:
    """Whether centres moved so little that no point is noticeably nearer to another group's."""
    if len(before) != len(after):
        return False
    apart = _distances(after, after)[~np.eye(len(after), dtype=bool)]
    return ((before - after) ** 2).sum(axis=1).max() <= 1e-6 * (apart.min() if len(apart) else 0)


def _best_centres(points: DataFrame, groups: int, tries: int) -> tuple[np.ndarray, np.ndarray]:
    """The centres that part the points best, and the means of the groups around them."""
    starts = _add_centres(points, [np.empty((0, 24)) for _ in range(tries)], groups)
    while True:
        sums = _group_sums(points, starts)
        means = [np.array([[x / n for x in total] for _, (n, total) in sorted(own.items())]) for own in sums]
        if all(map(_settled, starts, means)):
            break
        emptied = any(len(a) < len(b) for a, b in zip(means, starts))
        starts = _add_centres(points, means, groups) if emptied else means
    # The squared distances within groups are least where those of the means from zero, times meters, are greatest.
    spread = [sum(Fraction(sum(x * x for x in total), n) for n, total in own.values()) for own in sums]
    best = spread.index(max(spread))
    return starts[best], means[best]


def load_shape_groups(readings: DataFrame, groups: int = 6, tries: int = 12) -> DataFrame:
    """Each meter's load shape, its group of like shapes and the group's mean shape: (ssno, shape, group_id, centre).

    k-means from ``tries`` starts at once; the one with the least squared distances counts. Every pass reads all
    shapes, equal ones once, and brings only the sums of each group to the driver. Groups are numbered from 1 by
    centre. With fewer different shapes than ``groups``, each is a group; without any the result is empty.
    """
    ensure_checkpoint_dir(readings.sparkSession)
    shapes = load_shapes(readings).checkpoint()
    point = F.transform("shape", lambda x: F.round(x / _UNIT).cast("bigint"))
    points = shapes.groupBy(point.alias("point")).agg(F.count(F.lit(1)).alias("meters")).withColumn("hash", F.xxhash64("point")).checkpoint()
    if points.isEmpty():
        return shapes.select("*", F.lit(None).cast("int").alias("group_id"), F.col("shape").alias("centre"))
    centres, means = _best_centres(points, groups, tries)
    order = sorted(range(len(means)), key=lambda g: tuple(means[g]))
    centres, means = centres[order], means[order] * _UNIT

    @F.pandas_udf("int")
    def nearest(points: pd.Series) -> pd.Series:
        return pd.Series(_distances(np.array(points.tolist(), dtype=float).reshape(len(points), -1), centres).argmin(axis=1) + 1)

    centre = F.element_at(F.array(*[F.array(*map(F.lit, mean.tolist())) for mean in means]), F.col("group_id"))
    return shapes.withColumn("group_id", nearest(point)).withColumn("centre", centre)
