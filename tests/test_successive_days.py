"""Two daily runs end where one run over the whole feed does."""

from __future__ import annotations

from meterflow.plans import jobs
from tests.conftest import data_dir


def test_second_run_equals_one_daily_update(spark):
    folder = data_dir("odd")
    both = jobs.successive_daily_updates(spark, folder).cache()
    sizes = {r.run: r.readings for r in both.select("run", "readings").distinct().collect()}
    assert sizes[1] < sizes[2] == jobs.ingest_feed(spark, folder).count()
    second = both.where("run = 2").drop("run", "readings").collect()
    for _ in range(2):
        assert sorted(map(str, second)) == sorted(map(str, jobs.daily_update(spark, folder).collect()))
