"""Owner maintenance: foreign-key style checks and cascades on the registry.

The registry has no foreign key to the users table, and a full refresh loads
unknown owners, so these jobs report orphans and apply owner deletions and
renumbering to the registry itself, where a later refresh picks them up. A
changed registry is always written to a new location, never over its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.operators.joins import cascade_delete, cascade_update, orphan_rows
from meterflow.plans.refresh import refresh_monthly
from meterflow.schemas import REGISTRY
from meterflow.sources.summaries import read_summary, write_table


def orphan_registry_rows(registry: DataFrame, users: DataFrame) -> DataFrame:
    """Registry rows whose owner is not a known user; repeated rows stay repeated."""
    return orphan_rows(registry, users)


def orphan_summary_rows(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Summary rows whose owner is not a known user."""
    return orphan_rows(summary, users)


def _store_registry(registry: DataFrame, path: str) -> DataFrame:
    write_table(registry, path, REGISTRY)
    return read_summary(registry.sparkSession, path, REGISTRY)


def delete_owners(registry: DataFrame, owner_changes: DataFrame, path: str) -> DataFrame:
    """Write the registry without the rows of deleted owners to ``path``."""
    return _store_registry(cascade_delete(registry, owner_changes), path)


def renumber_owners(registry: DataFrame, owner_changes: DataFrame, path: str) -> DataFrame:
    """Write the registry with renumbered owner ids to ``path``."""
    return _store_registry(cascade_update(registry, owner_changes), path)


def apply_owner_changes(
    readings: DataFrame,
    registry: DataFrame,
    owner_changes: DataFrame,
    registry_path: str,
    summary_path: str,
) -> DataFrame:
    """Delete, then renumber owners in the registry, and rebuild the monthly summary from it."""
    changed = cascade_update(cascade_delete(registry, owner_changes), owner_changes)
    stored = _store_registry(changed, registry_path)
    return refresh_monthly(readings, stored, summary_path)
