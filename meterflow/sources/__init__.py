"""Reading the meter tables with fixed schemas, and writing summary tables."""

from meterflow.sources.tables import (
    SchemaMismatch,
    Tables,
    read_fixed,
    scan_feed,
    scan_owner_changes,
    scan_readings,
    scan_registry,
    scan_users,
)
from meterflow.sources.summaries import read_summary, write_summary, write_table
from meterflow.sources.workspace import ensure_checkpoint_dir, workspace

__all__ = [
    "SchemaMismatch",
    "Tables",
    "ensure_checkpoint_dir",
    "read_fixed",
    "read_summary",
    "scan_feed",
    "scan_owner_changes",
    "scan_readings",
    "scan_registry",
    "scan_users",
    "workspace",
    "write_summary",
    "write_table",
]
