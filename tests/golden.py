"""A small hand-built fleet with one meter per tricky rule.

Meter n has ssno n and one registry row (owner 1, facility "F<n>", district
"D"), except: meter 16 is not registered, meter 17 is registered twice (the
second time with owner 2 and facility "F17b"), meter 23 is registered but
never read, and one registry row has no meter number. Triples are (active,
inductive, capacitive); times are midnight unless given.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from meterflow.schemas import READINGS, REGISTRY

JAN = "2023-01-31"
FEB = "2023-02-28"

READINGS_BY_METER = {
    1: [(JAN, 1000, 100, 50), ("2023-02-14", 1100, 110, 55), (FEB, 1200, 140, 60)],
    2: [(JAN, 1000, 100, 50), (FEB, 1200, 110, 80)],
    3: [(JAN, 0, 0, 0), (FEB, 10000, 1999.99, 1499.99)],
    4: [(JAN, 0, 0, 0), (FEB, 100000, 19999.96, 0)],
    5: [(JAN, 500, 10, 10), (FEB, 500, 90, 10)],
    6: [(JAN, 500, 200, 10)],
    7: [(JAN, 0, 5, 5)],
    8: [(JAN, 900, 90, 90), (FEB, 100, 10, 10)],
    9: [("2022-01-31", 100, 0, 0), ("2022-02-28", 200, 0, 0), (FEB, 1500, 0, 0)],
    10: [(JAN, 100, 10, 10), ("2023-02-10", 300, 20, 15), (FEB, 250, 60, 12)],
    11: [(JAN, 100, 10, 10), (FEB, 200, None, 30)],
    12: [(JAN, 100, 10, 10), (FEB, 200, None, 11)],
    13: [(JAN, None, 10, 10), (FEB, 200, 50, 20)],
    14: [(None, 50, 5, 5), (JAN, 100, 10, 10)],
    15: [("2023-01-07", 100, 0, 0), ("2023-01-08", 150, 0, 0), ("2023-01-09", 180, 0, 0)],
    16: [(JAN, 1, 1, 1), (FEB, 2, 2, 2)],
    17: [(JAN, 100, 10, 10), (FEB, 200, 40, 20)],
    18: [(JAN, 0, 0, 0), (FEB, 0.125, 1.015, 1.005)],
    19: [
        ((datetime(2023, 1, 1) + timedelta(days=i)).strftime("%Y-%m-%d"), 10 * (i + 1), 0, 0)
        for i in range(74)
    ],
    20: [
        ("2023-01-01 10:00", 100, 0, 0),
        ("2023-01-01 11:00", 110, 0, 0),
        ("2023-01-01 12:00", 125, 0, 0),
        ("2023-01-02 10:00", 300, 0, 0),
    ],
    21: [("2023-12-30", 100, 0, 0), ("2023-12-31", 110, 0, 0), ("2024-01-01", 130, 0, 0)],
    22: [(JAN, 0, 0, 0), (FEB, 0.004, 0.002, 0)],
    3000000000: [(JAN, 100, 10, 10), (FEB, 200, 20, 20)],
}

REGISTERED = [m for m in READINGS_BY_METER if m != 16] + [23]


def _ts(text):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt)


def _num(v):
    return None if v is None else float(v)


def readings(spark):
    rows = []
    next_id = 1
    for meter, triples in READINGS_BY_METER.items():
        for when, a, i, c in triples:
            rows.append((next_id, _ts(when), _num(a), _num(i), _num(c), 1, meter, None, None, None))
            next_id += 1
    return spark.createDataFrame(rows, READINGS)


def registry(spark):
    rows = [(None, m, "City", "D", f"F{m}", None, 1, None, None, None) for m in REGISTERED]
    rows.append((None, 17, "City", "D", "F17b", None, 2, None, None, None))
    rows.append((None, None, "City", "D", "Fnull", None, 1, None, None, None))
    return spark.createDataFrame(rows, REGISTRY)
