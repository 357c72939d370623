"""First deliveries, per-file schema checks, clock differences and reports without a row limit."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import pytest
from tests.conftest import data_dir
from pyspark.sql import functions as F

from meterflow.functions.dates import hours_between
from meterflow.plans import jobs
from meterflow.plans.quality import first_deliveries
from meterflow.schemas import FEED, READINGS
from meterflow.sources.tables import SchemaMismatch, read_if_written, scan_readings, unconfirmed_files


def test_a_message_keeps_the_nulls_of_its_first_delivery(spark):
    at = lambda hour: datetime(2024, 5, 1, hour)
    names = FEED.fieldNames()
    row = lambda **values: tuple(values.get(n) for n in names)
    feed = spark.createDataFrame(
        [
            row(message_id=1, received_at=at(9), ssno=5, date=at(8), active=2.0, inductive=1.0, capacitive=1.0),
            row(message_id=1, received_at=at(3), ssno=5, date=at(2), active=None, inductive=7.0, capacitive=1.0),
            row(message_id=2, received_at=at(4)),
            row(message_id=2, received_at=at(4)),
        ],
        FEED,
    )
    got = {r.message_id: r for r in first_deliveries(feed).collect()}
    assert len(got) == 2
    assert (got[1].received_at, got[1].date, got[1].active, got[1].inductive) == (at(3), at(2), None, 7.0)
    assert (got[2].received_at, got[2].ssno) == (at(4), None)


def test_one_incomplete_file_among_others_is_an_error(spark, scratch_dir):
    readings = scan_readings(spark, f"{data_dir('sf0.001')}/consumptions.parquet").limit(20)
    path = f"{scratch_dir}/readings"
    readings.write.parquet(path)
    assert scan_readings(spark, path).schema == READINGS
    readings.drop("capacitive").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="capacitive"):
        scan_readings(spark, path)


def test_tasks_confirm_many_files(spark, scratch_dir):
    readings = scan_readings(spark, f"{data_dir('sf0.001')}/consumptions.parquet").limit(400)
    path = f"{scratch_dir}/many readings, 100%"
    readings.repartition(80).write.parquet(path)
    files = spark.read.parquet(path).inputFiles()
    assert len(files) == 80 and unconfirmed_files(spark, files, READINGS) == []
    assert scan_readings(spark, path).count() == 400
    elsewhere = "unknown://storage/part.parquet"
    assert unconfirmed_files(spark, [*files, elsewhere], READINGS) == [elsewhere]
    assert len(unconfirmed_files(spark, files, FEED)) == 80


@pytest.mark.parametrize("change", ["missing", "type"])
def test_one_wrong_file_among_many_is_an_error(spark, scratch_dir, change):
    readings = scan_readings(spark, f"{data_dir('sf0.001')}/consumptions.parquet").limit(400)
    path = f"{scratch_dir}/readings"
    readings.repartition(80).write.parquet(path)
    wrong = readings.drop("capacitive") if change == "missing" else readings.withColumn("capacitive", F.col("capacitive").cast("float"))
    wrong.limit(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="capacitive"):
        scan_readings(spark, path)


def test_only_a_missing_table_counts_as_not_written(spark, scratch_dir):
    assert read_if_written(spark, f"{scratch_dir}/none") is None
    with open(f"{scratch_dir}/broken.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        read_if_written(spark, f"{scratch_dir}/broken.parquet").count()


def test_skipped_hours_count_by_the_clock(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS a, timestamp_ntz'2024-03-11 02:45:00' AS b")
        assert times.select(hours_between(F.col("a"), F.col("b"))).first()[0] == 24.25
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_newest_weeks_are_kept_without_the_row_limit(spark, name):
    every = [tuple(r) for r in jobs.weekly_report_all_weeks(spark, data_dir(name)).collect()]
    limited = [tuple(r) for r in jobs.weekly_report(spark, data_dir(name)).collect()]
    rows = defaultdict(int)
    for r in every:
        rows[r[6]] += 1
    assert set(limited) <= set(every)
    assert all(rows[m] > 100 for m in {r[6] for r in set(every) - set(limited)})


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_owner_penalty_history(spark, name):
    months = defaultdict(set)
    for r in jobs.monthly_history_calendar(spark, data_dir(name)).where("penalized").collect():
        months[r.userId, date(r.date.year, r.date.month, 1)].add(r.ssno)
    earlier = lambda m: date(m.year - (m.month == 1), (m.month - 2) % 12 + 1, 1)
    want = {
        (owner, m, len(s), len(s & months.get((owner, earlier(m)), set())), tuple(sorted(s))) for (owner, m), s in list(months.items())
    }
    got = jobs.owner_penalty_history(spark, data_dir(name)).collect()
    assert {(r.userId, r.month, r.penalized_meters, r.repeated_meters, tuple(r.ssnos)) for r in got} == want
    assert len(got) == len(want) > 0
