"""Runnable jobs over a folder of meter tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the tables
as ``<name>.parquet`` (consumptions, firm_list, users, owner_changes,
reading_feed), and returns a DataFrame. Jobs that write tables keep them in the
session's workspace (see ``sources.workspace``), in a folder keyed by the input
location, and return what they wrote as read back.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import streaming
from meterflow.operators import registry as registry_checks
from meterflow.operators import sketches
from meterflow.operators.snapshots import hourly_register_maxima as compact_hourly
from meterflow.plans import analytics, change_points, cube, load_shapes, outages, owners, quality, replacements, reports
from meterflow.plans import refresh as refresh_plans
from meterflow.plans import unusual_hours as unusual
from meterflow.sources.summaries import read_summary, write_table
from meterflow.sources.tables import Tables
from meterflow.sources.workspace import content_key, input_key, workspace

# The meter the one-meter reports describe unless told otherwise: the bulk
# meter, which sends the most readings.
DEFAULT_METER = 10000001


def job_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Workspace folder of a job over the tables in ``tables_dir``."""
    return workspace(spark, input_key(tables_dir), job)


def run_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A new folder for one run of a streaming job.

    A stream resumed from an old checkpoint would process nothing and return
    what an earlier run wrote, so each call of a streaming job here starts its
    own stream. Deployments that resume a long-lived stream call the
    ``meterflow.streaming`` functions with fixed paths instead.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job_folder(spark, tables_dir, job)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


# Consumption reports over all meters, cyclic buckets.


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.hourly_report(t.readings(), t.registry())


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.daily_report(t.readings(), t.registry())


def weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.weekly_report(t.readings(), t.registry())


def weekly_report_all_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.weekly_report(t.readings(), t.registry(), all_rows=True)


def weekly_report_unguarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.weekly_report_unguarded(t.readings(), t.registry())


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.monthly_report(t.readings(), t.registry())


# The same reports for one meter, newest first.


def hourly_report_meter(spark: SparkSession, tables_dir: str, meter: int = DEFAULT_METER) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.meter_report(reports.hourly_report(t.readings(), t.registry(), meter=meter))


def daily_report_meter(spark: SparkSession, tables_dir: str, meter: int = DEFAULT_METER) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.meter_report(reports.daily_report(t.readings(), t.registry(), meter=meter))


def weekly_report_meter(spark: SparkSession, tables_dir: str, meter: int = DEFAULT_METER) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.meter_report(reports.weekly_report(t.readings(), t.registry(), meter=meter))


def weekly_report_unguarded_meter(
    spark: SparkSession, tables_dir: str, meter: int = DEFAULT_METER
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.meter_report(
        reports.weekly_report_unguarded(t.readings(), t.registry(), meter=meter)
    )


def monthly_report_meter(spark: SparkSession, tables_dir: str, meter: int = DEFAULT_METER) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.meter_report(reports.monthly_report(t.readings(), t.registry(), meter=meter))


# Reports over true calendar buckets.


def hourly_report_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.hourly_report(t.readings(), t.registry(), buckets="calendar")


def daily_report_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.daily_report(t.readings(), t.registry(), buckets="calendar")


def weekly_report_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.weekly_report(t.readings(), t.registry(), buckets="calendar")


def monthly_report_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.monthly_report(t.readings(), t.registry(), buckets="calendar")


def monthly_history_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.monthly_history(t.readings(), t.registry(), buckets="calendar")


# Summary refreshes.


def refresh_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    path = job_folder(spark, tables_dir, "summaries") + "/data_by_months"
    return refresh_plans.refresh_monthly(t.readings(), t.registry(), path)


def refresh_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    path = job_folder(spark, tables_dir, "summaries") + "/data_by_weeks"
    return refresh_plans.refresh_weekly(t.readings(), t.registry(), path)


def refresh_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    path = job_folder(spark, tables_dir, "summaries") + "/data_by_dates"
    return refresh_plans.refresh_daily(t.readings(), t.registry(), path)


def refresh_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    path = job_folder(spark, tables_dir, "summaries") + "/data_by_hours"
    return refresh_plans.refresh_hourly(t.readings(), t.registry(), path)


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = job_folder(spark, tables_dir, "full_refresh")
    return refresh_plans.refresh_all(t.readings(), t.registry(), root)


def refresh_all_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = job_folder(spark, tables_dir, "full_refresh_calendar")
    return refresh_plans.refresh_all(t.readings(), t.registry(), root, buckets="calendar")


# Scans, compaction and date parts.


def scan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).readings()


def scan_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).registry()


def hourly_register_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compact_hourly(Tables(spark, tables_dir).readings())


def reading_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reading_date_parts(Tables(spark, tables_dir).readings())


# Registry coverage and keys.


def count_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_checks.count_meters(Tables(spark, tables_dir).registry())


def distinct_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_checks.distinct_meters(Tables(spark, tables_dir).registry())


def registry_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_checks.key_violations(Tables(spark, tables_dir).registry(), "ssno")


def registry_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_checks.text_variants(Tables(spark, tables_dir).registry())


def unregistered_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return registry_checks.unregistered_meters(t.readings(), t.registry())


def never_read_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return registry_checks.never_read_meters(t.readings(), t.registry())


# Reading quality.


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing readings with their reasons to a quarantine table and read it back."""
    t = Tables(spark, tables_dir)
    path = job_folder(spark, tables_dir, "quarantine") + "/readings"
    write_table(quality.reading_violations(t.readings(), t.registry()), path)
    return spark.read.parquet(path)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_readings(Tables(spark, tables_dir).readings())


def meter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.meter_resets(Tables(spark, tables_dir).readings())


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_readings(Tables(spark, tables_dir).readings())


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reading_gaps(Tables(spark, tables_dir).readings())


def meter_reading_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.meter_reading_profile(Tables(spark, tables_dir).readings())


def facility_id_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.facility_id_mismatches(t.readings(), t.registry())


def feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_redeliveries(Tables(spark, tables_dir).feed())


# Owners.


def orphan_registry_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return owners.orphan_registry_rows(t.registry(), t.users())


def orphan_summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    path = job_folder(spark, tables_dir, "owner_check") + "/data_by_months"
    summary = refresh_plans.refresh_monthly(t.readings(), t.registry(), path)
    return owners.orphan_summary_rows(summary, t.users())


def cascade_delete_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    path = job_folder(spark, tables_dir, "owner_changes") + "/firm_list_without_deleted"
    return owners.delete_owners(t.registry(), t.owner_changes(), path)


def cascade_update_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    path = job_folder(spark, tables_dir, "owner_changes") + "/firm_list_renumbered"
    return owners.renumber_owners(t.registry(), t.owner_changes(), path)


def owner_changes_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder = job_folder(spark, tables_dir, "owner_changes")
    return owners.apply_owner_changes(
        t.readings(),
        t.registry(),
        t.owner_changes(),
        folder + "/firm_list",
        folder + "/data_by_months",
    )


# Fleet analytics.


def penalized_meters_latest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.penalized_meters(monthly_report(spark, tables_dir))


def penalty_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.penalty_near_misses(monthly_report_calendar(spark, tables_dir))


def penalty_count_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.penalty_count_by_owner(weekly_report(spark, tables_dir))


def penalty_count_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.penalty_count_by_district(monthly_report(spark, tables_dir))


def top_consumers_latest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_consumers(monthly_report(spark, tables_dir))


def district_daily_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.district_daily_consumption(daily_report_calendar(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.monthly_history(t.readings(), t.registry(), keep_position=True)


def owner_monthly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.owner_monthly_consumption(_history(spark, tables_dir))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.month_over_month_change(_history(spark, tables_dir))


def penalty_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.penalty_status_changes(_history(spark, tables_dir))


def weekly_penalty_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_penalty_streaks(weekly_report_calendar(spark, tables_dir))


def hourly_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_load_profile(hourly_report_calendar(spark, tables_dir))


def owner_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    monthly = reports.monthly_report(t.readings(), t.registry())
    return analytics.owner_dashboard(t.users(), t.registry(), monthly)


def owner_penalty_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.owner_penalty_history(reports.monthly_history(t.readings(), t.registry()))


def corrected_monthly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.corrected_monthly_consumption(Tables(spark, tables_dir).readings())


def city_load_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.city_load_curve(t.readings(), t.registry())


def stale_cyclic_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.stale_cyclic_buckets(daily_report(spark, tables_dir))


# Approximate statistics.


def approx_distinct_meters_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sketches.distinct_meters_by_district(t.readings(), t.registry())


def approx_daily_consumption_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.consumption_quantiles(
        daily_report_calendar(spark, tables_dir), "active_cons", "district"
    )


def approx_heavy_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_meters(Tables(spark, tables_dir).readings())


# Streaming over the arrival feed. Each job drains the feed that is there
# (trigger availableNow) in a run folder of its own and returns the table the
# stream keeps current.


def _feed(spark: SparkSession, t: Tables) -> DataFrame:
    return streaming.feed_stream(spark, t.path("reading_feed"))


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings with every feed message loaded once; the readings' own files stay as they are."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, tables_dir, "ingest")
    table = folder + "/loaded"
    query = streaming.ingest_feed(_feed(spark, t), t.readings(), table, folder + "/state", folder + "/checkpoint")
    query.awaitTermination()
    return streaming.with_loaded(t.readings(), table)


def daily_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load what is new in the feed since the last call, then refresh all summaries.

    Loaded messages are kept for as long as the readings table is the same;
    a changed one starts afresh.
    """
    t = Tables(spark, tables_dir)
    root = job_folder(spark, tables_dir, "daily") + "/" + content_key(spark, t.path("consumptions"))
    return streaming.daily_update(_feed(spark, t), t.readings(), t.registry(), root)


def summary_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the feed and applying the owner changes does to the summaries."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, tables_dir, "summary_diff")
    before = refresh_plans.refresh_all(t.readings(), t.registry(), folder + "/before")
    changes = t.owner_changes()
    kept = owners.delete_owners(t.registry(), changes, folder + "/firm_list_without_deleted")
    registry = owners.renumber_owners(kept, changes, folder + "/firm_list_renumbered")
    after = refresh_plans.refresh_all(ingest_feed(spark, tables_dir), registry, folder + "/after")
    return refresh_plans.summary_diff(before, after)


def stream_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly register maxima of the readings with the feed folded in, day by day."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, tables_dir, "compaction")
    return streaming.compact_feed(_feed(spark, t), t.readings(), folder, folder + "/checkpoint")


def validate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, tables_dir, "feed_quarantine")
    query = streaming.quarantine_feed(_feed(spark, t), folder, folder + "/checkpoint")
    query.awaitTermination()
    return streaming.monitors.read_batches(spark, folder + "/quarantine")


def stream_arrival_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, tables_dir, "arrival_stats")
    query = streaming.arrival_stats(_feed(spark, t), folder, folder + "/checkpoint")
    query.awaitTermination()
    return streaming.monitors.read_arrival_stats(spark, folder)


def _stream_summaries(spark: SparkSession, tables_dir: str, job: str, grains) -> str:
    """Run the summary stream for ``grains`` in a new run folder; return that folder."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, tables_dir, job)
    query = streaming.incremental_refresh(
        _feed(spark, t), t.readings(), t.registry, folder, folder + "/checkpoint", grains
    )
    query.awaitTermination()
    return folder


def _one_summary(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    folder = _stream_summaries(spark, tables_dir, f"stream_{grain}", (grain,))
    path = f"{folder}/{refresh_plans.SUMMARY_TABLES[grain]}"
    return read_summary(spark, path, refresh_plans.SUMMARY_SCHEMAS[grain])


def stream_refresh_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_summary(spark, tables_dir, "month")


def stream_refresh_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_summary(spark, tables_dir, "week")


def stream_refresh_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_summary(spark, tables_dir, "day")


def stream_refresh_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_summary(spark, tables_dir, "hour")


def stream_refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    grains = tuple(refresh_plans.SUMMARY_TABLES)
    folder = _stream_summaries(spark, tables_dir, "stream_all", grains)
    tables = [
        refresh_plans.tag_grain(
            g, read_summary(spark, f"{folder}/{name}", refresh_plans.SUMMARY_SCHEMAS[g])
        )
        for g, name in refresh_plans.SUMMARY_TABLES.items()
    ]
    union = tables[0]
    for table in tables[1:]:
        union = union.unionByName(table)
    return union


def stream_penalty_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, tables_dir, "penalty_alerts")
    history = streaming.history_snapshots(t.readings(), folder + "/history_snapshots", ("week",))
    query = streaming.stream_penalty_alerts(
        _feed(spark, t), history, t.registry, folder, folder + "/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(folder + "/penalty_alerts")


def silent_meter_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for meters that fell silent, with the time they were heard again."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, tables_dir, "silence")
    streaming.watch_silence(_feed(spark, t), t.readings(), folder, folder + "/checkpoint").awaitTermination()
    return streaming.read_alerts(spark, folder)


def concurrent_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return outages.concurrent_outages(t.readings(), t.registry())


def facility_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_checks.facility_name_matches(Tables(spark, tables_dir).registry())


def consumption_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_points.consumption_change_points(Tables(spark, tables_dir).readings())


def successive_daily_updates(spark: SparkSession, tables_dir: str, second_day: str = "2024-11-24 05:11:06") -> DataFrame:
    """The daily job on two days: all summaries after each run, and how many readings were loaded by then.

    The first run sees what arrived before ``second_day``, the second the whole feed and the tables the first one left.
    """
    t = Tables(spark, tables_dir)
    tables = streaming.DailyTables(t.readings(), run_folder(spark, tables_dir, "successive_days"))
    first_day = t.feed().where(F.col("received_at") < F.lit(second_day).cast("timestamp_ntz"))
    results = []
    for run, feed in enumerate((first_day, t.feed()), 1):
        tables.load(feed)
        after = tables.refresh(t.registry())
        tags = [F.lit(run).alias("run"), F.lit(tables.readings().count()).cast("bigint").alias("readings")]
        results.append(after.select(*tags, *after.columns).checkpoint())  # the next run replaces the tables
    return results[0].unionByName(results[1])


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual.unusual_hours(Tables(spark, tables_dir).readings())


def meter_replacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return replacements.meter_replacements(t.readings(), t.registry())


def consumption_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cube.consumption_cube(t.readings(), t.registry())


def load_shape_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_shapes.load_shape_groups(Tables(spark, tables_dir).readings())
