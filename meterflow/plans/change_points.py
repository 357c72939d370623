"""Lasting changes in how much a meter uses."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from meterflow.operators.corrections import daily_usage

#: Days that a level must last at least, and what a change costs in squares of the mean use.
LEAST_DAYS, CHANGE_COST = 28, 7.0
_SCHEMA = "ssno bigint, first_day date, last_day date, days bigint, level double, previous_level double"


def stretches(used: np.ndarray, least: int = LEAST_DAYS, cost: float = CHANGE_COST) -> list[int]:
    """Where the stretches of one level begin, the first at 0.

    The cuts make the squared distances from each stretch's mean, plus ``cost`` times the squared mean of
    all values for every cut, as small as possible. Of equally good ones (to nine digits)
    the fewest and then the earliest cuts are taken. A stretch has ``least`` values or more.
    """
    n, mean = len(used), used.mean()
    off = used - mean
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (off, off * off))
    a_cut, close = cost * mean * mean, 1e-9 * squares[-1]
    best, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    best[n], cuts[n] = -a_cut, -1  # the last stretch is not followed by a cut
    for i in range(n - min(least, n), -1, -1):
        ends = np.arange(i + min(least, n), n + 1)
        apart = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = np.maximum(apart, 0) + a_cut + best[ends]
        good = ends[total <= total.min() + close]
        end = good[np.argmin(cuts[good])]  # the first of those with the fewest cuts
        best[i], cuts[i], following[i] = total[end - ends[0]], cuts[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _levels(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    used, day = days["used"].to_numpy(), days["day"].to_numpy()
    starts = stretches(used)
    ends = [*starts[1:], len(used)]
    levels = [float(used[a:b].mean()) for a, b in zip(starts, ends)]
    return pd.DataFrame({
        "ssno": days["ssno"].iloc[0], "first_day": day[starts], "last_day": [day[b - 1] for b in ends],
        "days": np.diff([*starts, len(used)]), "level": levels, "previous_level": [None, *levels[:-1]],
    })


def consumption_change_points(readings: DataFrame) -> DataFrame:
    """Stretches of days on which each meter's daily use stayed at one level, with the level before.

    Every row but a meter's first marks a lasting change on ``first_day``. Only days that the
    readings wholly tell about count (see ``daily_usage``): a few hundred a year, so a meter's days fit one task.
    """
    return daily_usage(readings).groupBy("ssno").applyInPandas(_levels, _SCHEMA)
