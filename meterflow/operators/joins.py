"""Joins with the meter registry and owner maintenance.

The registry has no key: a meter may be registered several times, with other
owners or facility texts. Reports keep that fan-out on purpose. No join here
carries a broadcast hint; Spark broadcasts a side only when its measured size
is under ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by
adaptive execution) and otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registered(registry: DataFrame) -> DataFrame:
    """Registry rows with a meter number; rows with a NULL ssno never join."""
    return registry.where(F.col("ssno").isNotNull())


def attach_owner(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Pair each snapshot with every distinct owner registered for its meter.

    Unregistered meters drop out. A NULL owner is an owner of its own.
    """
    owners = registered(registry).select("ssno", "userId").distinct()
    return snapshots.join(owners, "ssno", "inner")


def attach_facility(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Pair each row with every registry row of its meter, for facility and district."""
    labels = registered(registry).select("ssno", "facility", "district")
    return rows.join(labels, "ssno", "inner")


def orphan_rows(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Rows whose non-NULL userId is no known user, as a foreign key would reject."""
    known = users.select(F.col("id").alias("_known_id"))
    return rows.where(F.col("userId").isNotNull()).join(
        known, F.col("userId") == F.col("_known_id"), "left_anti"
    )


def cascade_delete(rows: DataFrame, owner_changes: DataFrame) -> DataFrame:
    """Drop the rows of deleted owners (changes with a NULL new_id); NULL owners stay."""
    deleted = owner_changes.where(F.col("new_id").isNull()).select(
        F.col("old_id").alias("_deleted_id")
    )
    return rows.join(deleted, F.col("userId") == F.col("_deleted_id"), "left_anti")


def cascade_update(rows: DataFrame, owner_changes: DataFrame) -> DataFrame:
    """Rewrite renumbered owner ids; old_id is unique, so each row changes at most once."""
    renumbered = owner_changes.where(F.col("new_id").isNotNull()).select(
        F.col("old_id").alias("_old_id"), F.col("new_id").alias("_new_id")
    )
    user_type = rows.schema["userId"].dataType
    joined = rows.join(renumbered, F.col("userId") == F.col("_old_id"), "left")
    return joined.select(
        *[
            F.coalesce(F.col("_new_id").cast(user_type), F.col("userId")).alias("userId")
            if c == "userId"
            else F.col(c)
            for c in rows.columns
        ]
    )
