"""Report rows of every registration of a meter, without a window over the copies.

A meter registered k times with u distinct owners appears k·u times per
bucket, and all copies of a bucket carry the same register maxima. In the
meter's order (date, owner, facility, district) the first copy of a bucket
follows the last copy of the previous bucket, and every other copy follows
an identical copy. So:

* lags run over the meter's buckets only (one row per bucket);
* owners and registry rows are ranked separately (registry-sized);
* a row's position is (bucket rank − 1)·k·u + (owner rank − 1)·k + row rank;
* the first copy of a bucket gets the delta from the previous bucket, every
  other copy x − x (0, or NULL when the register is NULL).

This equals ``register_deltas`` over the fanned-out rows (the row-by-row
definition) but no window ever holds more than one meter's buckets or its
registry rows, however many copies the registry holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.numeric import round_half_even
from meterflow.operators.joins import registered
from meterflow.schemas import REGISTERS


def bucket_steps(snapshots: DataFrame) -> DataFrame:
    """Each meter's buckets in date order (NULL first) with the previous bucket's registers.

    Adds ``_snap_prev_<x>``, ``_bucket_rank`` (1-based) and ``_buckets``.
    Distinct buckets never share a snapshot date, so the order is strict.
    """
    ordered = Window.partitionBy("ssno").orderBy(F.col("date").asc_nulls_first())
    return snapshots.select(
        "ssno", "date", *REGISTERS,
        *[F.lag(x).over(ordered).alias(f"_snap_prev_{x}") for x in REGISTERS],
        F.row_number().over(ordered).alias("_bucket_rank"),
        F.count(F.lit(1)).over(Window.partitionBy("ssno")).alias("_buckets"),
    )


def registry_copies(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranked distinct owners and ranked registry rows (facility, district) per meter.

    One pass over the registry partitioned by meter: owners are ranked with
    ``dense_rank`` (NULL first) and registry rows with ``row_number``.
    """
    meter = Window.partitionBy("ssno")
    ranked = registered(registry).select(
        "ssno",
        "userId",
        "facility",
        "district",
        F.dense_rank().over(meter.orderBy(F.col("userId").asc_nulls_first())).alias("_owner_rank"),
        F.row_number()
        .over(meter.orderBy(F.col("facility").asc_nulls_first(), F.col("district").asc_nulls_first()))
        .alias("_label_rank"),
        F.count(F.lit(1)).over(meter).alias("_labels"),
    )
    ranked = ranked.withColumn("_owners", F.max("_owner_rank").over(meter))
    owners = ranked.select("ssno", "userId", "_owner_rank", "_owners").distinct()
    labels = ranked.select("ssno", "facility", "district", "_label_rank", "_labels")
    return owners, labels


def fan_out_deltas(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Report rows with ``<x>_cons``, ``_d_<x>``, ``_prev_active``, ``_rn`` and ``_latest``.

    ``_latest`` marks the meter's newest bucket's first copy: the row a
    latest-period report keeps.
    """
    owners, labels = registry_copies(registry)
    rows = bucket_steps(snapshots).join(owners, "ssno").join(labels, "ssno")
    first = (F.col("_owner_rank") == 1) & (F.col("_label_rank") == 1)
    per_bucket = F.col("_owners") * F.col("_labels")
    position = (
        (F.col("_bucket_rank") - 1) * per_bucket
        + (F.col("_owner_rank") - 1) * F.col("_labels")
        + F.col("_label_rank")
    )
    deltas = {
        f"_d_{x}": F.when(first, F.col(x) - F.coalesce(F.col(f"_snap_prev_{x}"), F.lit(0.0)))
        .otherwise(F.col(x) - F.col(x))
        for x in REGISTERS
    }
    out = rows.withColumns(
        {
            "_rn": position.cast("bigint"),
            "_prev_active": F.when(first, F.col("_snap_prev_active")).otherwise(F.col("active")),
            "_latest": first & (F.col("_bucket_rank") == F.col("_buckets")),
            **deltas,
        }
    )
    out = out.withColumns({f"{x}_cons": round_half_even(F.col(f"_d_{x}"), 2) for x in REGISTERS})
    return out.drop(
        *[f"_snap_prev_{x}" for x in REGISTERS],
        "_bucket_rank", "_buckets", "_owner_rank", "_owners", "_label_rank", "_labels",
    )
