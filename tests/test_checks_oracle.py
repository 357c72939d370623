"""Checks, owner jobs and analytics equal their SQL statements run by DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from meterflow.plans import jobs
from tests.conftest import data_dir
from tests.helpers import assert_close_rows, duck_views

SQL_DIR = Path(jobs.__file__).parent / "sql"

EXACT = [
    "scan_readings",
    "scan_registry",
    "hourly_register_maxima",
    "reading_date_parts",
    "count_meters",
    "distinct_meters",
    "registry_key_violations",
    "unregistered_meters",
    "never_read_meters",
    "validate_readings",
    "duplicate_readings",
    "meter_resets",
    "late_readings",
    "reading_gaps",
    "meter_reading_profile",
    "facility_id_mismatches",
    "feed_redeliveries",
    "orphan_registry_rows",
    "orphan_summary_rows",
    "cascade_delete_owners",
    "cascade_update_owners",
    "owner_changes_monthly_summary",
    "penalized_meters_latest_month",
    "penalty_count_by_owner",
    "penalty_near_misses",
    "penalty_count_by_district",
    "top_consumers_latest_month",
    "penalty_status_changes",
    "weekly_penalty_streaks",
    "stale_cyclic_buckets",
    "concurrent_outages",
]
# These sum doubles; the last bits depend on the order of addition.
SUMMED = [
    "district_daily_consumption",
    "owner_monthly_consumption",
    "month_over_month_change",
    "hourly_load_profile",
    "owner_dashboard",
    "corrected_monthly_consumption",
    "city_load_curve",
    "unusual_hours",
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cube_matches_sql(spark, dataset):
    folder = data_dir(dataset)
    got = jobs.consumption_cube(spark, folder).collect()
    con = duck_views(folder)
    con.execute("CREATE VIEW corrected_monthly_consumption AS " + (SQL_DIR / "corrected_monthly_consumption.sql").read_text())
    assert_close_rows(got, con.execute((SQL_DIR / "consumption_cube.sql").read_text()).fetchall())
    assert len({r.level for r in got}) == 16
