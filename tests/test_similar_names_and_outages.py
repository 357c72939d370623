"""Similar facility names against a comparison of all pairs, and overlapping intervals by hand."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

from meterflow.operators.overlap import most_at_once
from meterflow.operators.registry import facility_name_matches
from meterflow.plans import jobs
from meterflow.sources.tables import Tables
from tests.conftest import data_dir


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _expected(rows):
    named = [(" ".join(name.split()).casefold(), code) for name, code in rows if name and name.strip()]
    counts = Counter(name for name, _ in named)
    codes = {name: {c for n, c in named if n == name and c is not None} for name in counts}
    names = sorted(counts)
    for k, a in enumerate(names):
        for b in names[k + 1 :]:
            allowed = max(len(a), len(b)) // 10
            if abs(len(a) - len(b)) <= allowed and (d := _distance(a, b)) <= allowed:
                yield a, b, d, counts[a], counts[b], bool(codes[a] & codes[b])


def test_all_pairs_of_mistyped_names_are_found(spark):
    rng = random.Random(4)
    letters = "abışç \U0001f600"
    rows = [(None, 1), ("", 1), ("   ", 2), ("Short", 1), ("Shors", 1)]
    for length in (9, 10, 11, 19, 20, 21, 30, 45, 120, 330):
        for _ in range(6):
            name = "x" + "".join(rng.choices(letters, k=length - 2)) + "y"
            rows.append((name.upper() if rng.random() < 0.3 else name, rng.choice([None, 1, 2, 3])))
            for _ in range(4):
                typed = list(name)
                for _ in range(rng.randint(1, max(1, length // 10))):
                    at, kind = rng.randrange(len(typed)), rng.randrange(3)
                    typed[at : at + (kind != 1)] = [] if kind == 0 else [rng.choice("qwe")]
                rows.append(("".join(typed), rng.choice([None, 1, 2, 3])))
    rows += rows[5:9]
    registry = spark.createDataFrame(rows, "facility string, facility_id long")
    got = [tuple(r) for r in facility_name_matches(registry).collect()]
    want = list(_expected(rows))
    assert len(want) > 100 and sorted(got) == sorted(want)


def test_very_long_names_need_rows_in_proportion_to_their_length(spark):
    """With a row for each length, piece and place that a partner might have, one of these names would need over ten million."""
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefgh", k=3000)) for _ in range(8)]
    typed = [name[:700] + "xyz" + name[702:2500] + name[2504:] for name in names]
    registry = spark.createDataFrame([(name, 1) for name in names + typed], "facility string, facility_id long")
    got = {(r.name_a, r.name_b, r.distance) for r in facility_name_matches(registry).collect()}
    assert got == {(min(pair), max(pair), 7) for pair in zip(names, typed)}


def test_names_of_the_registry(spark):
    for tables in ("sf0.1", "odd"):
        rows = [tuple(r) for r in Tables(spark, data_dir(tables)).registry().select("facility", "facility_id").collect()]
        got = [tuple(r) for r in jobs.facility_name_matches(spark, data_dir(tables)).collect()]
        assert sorted(got) == sorted(_expected(rows))


def test_most_at_once(spark):
    at = lambda day, hour=0: datetime(2024, 5, day, hour)
    rows = [
        ("a", at(1), at(9)), ("a", at(2), at(4)), ("a", at(4), at(6)),  # one begins as another ends: two from the 2nd to the 6th
        ("a", at(7), at(8)),  # two again, but later
        (None, at(3, 1), at(3, 5)), (None, at(3, 2), at(3, 4)), (None, at(3, 3), at(5)),
        ("b", at(1), at(3)), ("b", at(3), at(5)),  # unbroken
    ]
    got = most_at_once(spark.createDataFrame(rows, "k string, s timestamp_ntz, e timestamp_ntz"), "k", "s", "e").collect()
    assert {tuple(r) for r in got} == {("a", 2, at(2), at(6)), (None, 3, at(3, 3), at(3, 4)), ("b", 1, at(1), at(5))}
