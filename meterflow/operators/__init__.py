"""DataFrame-to-DataFrame building blocks of the meter reports and checks."""

from meterflow.operators.deltas import (
    CAPACITIVE_LIMIT,
    INDUCTIVE_LIMIT,
    UNGUARDED,
    ZERO_GUARD_MONTHLY,
    ZERO_GUARD_WEEKLY,
    meter_order,
    penalty_flag,
    previous_registers,
    ratios_monthly,
    ratios_unguarded,
    ratios_weekly,
    reactive_ratios,
    register_deltas,
)
from meterflow.operators.ids import assign_ids, number_rows
from meterflow.operators.joins import (
    attach_facility,
    attach_owner,
    cascade_delete,
    cascade_update,
    orphan_rows,
    registered,
)
from meterflow.operators.selection import drop_baseline, latest_period, newest_first
from meterflow.operators.snapshots import (
    as_readings,
    hourly_register_maxima,
    merge_maxima,
    snapshot,
    snapshot_calendar,
    snapshot_daily,
    snapshot_hourly,
    snapshot_monthly,
    snapshot_weekly,
)

__all__ = [
    "CAPACITIVE_LIMIT",
    "INDUCTIVE_LIMIT",
    "UNGUARDED",
    "ZERO_GUARD_MONTHLY",
    "ZERO_GUARD_WEEKLY",
    "as_readings",
    "assign_ids",
    "attach_facility",
    "attach_owner",
    "cascade_delete",
    "cascade_update",
    "drop_baseline",
    "hourly_register_maxima",
    "latest_period",
    "merge_maxima",
    "meter_order",
    "newest_first",
    "number_rows",
    "orphan_rows",
    "penalty_flag",
    "previous_registers",
    "ratios_monthly",
    "ratios_unguarded",
    "ratios_weekly",
    "reactive_ratios",
    "register_deltas",
    "registered",
    "snapshot",
    "snapshot_calendar",
    "snapshot_daily",
    "snapshot_hourly",
    "snapshot_monthly",
    "snapshot_weekly",
]
