"""The difference between two refreshes equals the one between their SQL statements."""

from __future__ import annotations

from pathlib import Path

from meterflow.plans import jobs
from meterflow.plans.refresh import summary_diff
from tests.conftest import data_dir

PACKAGE = Path(jobs.__file__).parents[1]


def test_equal_refreshes_do_not_differ(spark):
    summaries = jobs.refresh_all(spark, data_dir("odd"))
    assert summary_diff(summaries, summaries).isEmpty()
