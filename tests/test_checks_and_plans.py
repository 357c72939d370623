"""Registry checks, owner cascades, approximate statistics, schema enforcement and plan shape."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterflow.operators import cascade_delete, cascade_update, orphan_rows
from meterflow.operators.registry import count_meters, key_violations, text_variants
from meterflow.operators.selection import drop_baseline
from meterflow.operators.snapshots import grain_snapshots, snapshot
from meterflow.plans import jobs, reports
from meterflow.schemas import READINGS
from meterflow.sources.tables import SchemaMismatch, Tables, scan_readings
from tests import golden
from tests.conftest import data_dir


def test_registry_counts_and_keys(spark):
    registry = golden.registry(spark)
    assert tuple(count_meters(registry).first()) == (24, 23)
    assert sorted(map(tuple, key_violations(registry, "ssno").collect()), key=str) == sorted(
        [(17, 2), (None, 1)], key=str
    )


@pytest.fixture
def summary(spark):
    return spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "userId int, tag string")


def test_owner_cascades(spark, summary):
    users = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert [r.userId for r in orphan_rows(summary, users).collect()] == [3]
    deleted = spark.createDataFrame([(2, None, None)], "old_id bigint, new_id bigint, changed_at timestamp_ntz")
    assert sorted(map(str, (r.userId for r in cascade_delete(summary, deleted).collect()))) == [
        "1", "3", "None"
    ]
    renumbered = spark.createDataFrame([(1, 10, None)], "old_id bigint, new_id bigint, changed_at timestamp_ntz")
    out = cascade_update(summary, renumbered)
    assert out.schema["userId"].dataType.simpleString() == "int"
    assert sorted(map(str, (r.userId for r in out.collect()))) == ["10", "2", "3", "None"]


def test_drop_baseline_keeps_rows_two_to_cap_plus_one(spark):
    rows = spark.range(1, 106).select(F.lit(1).alias("ssno"), F.col("id").alias("t"))
    ranked = rows.withColumn("_rn", F.row_number().over(Window.partitionBy("ssno").orderBy("t")))
    kept = sorted(r.t for r in drop_baseline(ranked, 100).collect())
    assert kept == list(range(2, 102))


def test_text_variants_match_python_case_folding(spark):
    t = Tables(spark, data_dir("odd"))
    got = {(r.field, r.norm): (tuple(r.spellings), r.rows) for r in text_variants(t.registry()).collect()}
    rows = t.registry().select("city", "district", "facility").collect()
    spellings, counts = defaultdict(set), Counter()
    for row in rows:
        for field in ("city", "district", "facility"):
            raw = row[field]
            if raw is not None:
                key = (field, " ".join(raw.split()).casefold())
                spellings[key].add(raw)
                counts[key] += 1
    expected = {k: (tuple(sorted(v)), counts[k]) for k, v in spellings.items() if len(v) > 1}
    assert got == expected


def test_text_variants_keep_dotless_i_apart(spark):
    # Made-up registry names for the test. Without a locale, I folds to i and
    # dotless ı stays ı, so "IŞIK" (işik) is not a spelling of "işık".
    registry = spark.createDataFrame(
        [("Işık ",), ("IŞIK",), ("işık",), ("Isik",), (None,)], "district string"
    )
    got = [(r.field, r.norm, list(r.spellings), r.rows) for r in text_variants(registry, fields=("district",)).collect()]
    assert got == [("district", "işık", ["Işık ", "işık"], 2)]


def test_scan_rejects_mismatched_files(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.001"))
    wrong = t.readings().withColumn("ssno", F.col("ssno").cast("string"))
    wrong.write.parquet(f"{scratch_dir}/bad")
    with pytest.raises(SchemaMismatch):
        scan_readings(spark, f"{scratch_dir}/bad")
    t.readings().drop("hno").write.parquet(f"{scratch_dir}/missing")
    with pytest.raises(SchemaMismatch):
        scan_readings(spark, f"{scratch_dir}/missing")
    assert scan_readings(spark, t.path("consumptions")).schema == READINGS


def test_approx_distinct_meters_within_bounds(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    exact = {
        r.district: r.n
        for r in t.registry()
        .where(F.col("ssno").isNotNull())
        .select("ssno", "district")
        .distinct()
        .join(t.readings().select("ssno").distinct(), "ssno")
        .groupBy("district")
        .agg(F.count("ssno").alias("n"))
        .collect()
    }
    got = {r.district: r.meters_estimate for r in jobs.approx_distinct_meters_by_district(spark, folder).collect()}
    assert set(got) == set(exact)
    for district, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(got[district] - n) <= allowed


def test_approx_quantiles_within_rank_bounds(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    daily = reports.daily_report(t.readings(), t.registry(), buckets="calendar")
    values = defaultdict(list)
    for r in daily.where(F.col("active_cons").isNotNull()).select("district", "active_cons").collect():
        values[r.district].append(r.active_cons)
    got = {r.district: r for r in jobs.approx_daily_consumption_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for district, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[district]
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= slack


def test_heavy_meters_within_bounds(spark):
    folder = data_dir("sf0.01")
    counts = Counter(r.ssno for r in Tables(spark, folder).readings().select("ssno").collect())
    total = sum(counts.values())
    got = {r.ssno: r.share_pct for r in jobs.approx_heavy_meters(spark, folder).collect()}
    for meter, n in counts.items():
        share = 100.0 * n / total
        if share >= 1.0:
            assert abs(got[meter] - share) <= 0.25
        if share < 0.5:
            assert meter not in got


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_push_the_meter_filter(spark):
    t = Tables(spark, data_dir("sf0.01"))
    one = reports.weekly_report(t.readings(), t.registry(), meter=10000001)
    plan = _plan(one)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = plan.count("FileScan parquet")
    assert scans >= 2 and plan.count("EqualTo(ssno,10000001)") >= scans
    assert "ReadSchema: struct<date:timestamp_ntz,active:double,inductive:double,capacitive:double,ssno:bigint>" in plan


@pytest.mark.parametrize("buckets", ["cyclic", "calendar"])
def test_snapshots_of_all_grains_equal_single_ones(spark, buckets):
    readings = Tables(spark, data_dir("odd")).readings()
    every = grain_snapshots(readings, ("month", "week", "day", "hour"), buckets)
    for grain in ("month", "week", "day", "hour"):
        got = Counter(map(tuple, every.where(F.col("grain") == grain).drop("grain", "bucket").collect()))
        assert got == Counter(map(tuple, snapshot(readings, grain, buckets).collect()))
