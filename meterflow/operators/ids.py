"""Gapless row numbers in a global order, without pulling rows into one task.

A global ``row_number()`` window would sort every row in a single task.
Instead rows are range-partitioned and sorted on the full order, each row's
position inside its partition comes from ``monotonically_increasing_id`` (the
lower 33 bits count rows within a partition), and each partition's offset is a
running total over one count per partition. The range bounds come from
sampling, so the partitioned rows are checkpointed before they are counted:
a recomputation after a lost executor then sees the same partitions.

Range partitioning on the whole order also splits one meter's rows over
several tasks when that meter is very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.sources.workspace import ensure_checkpoint_dir

_ROW_BITS = 33


def number_rows(
    rows: DataFrame,
    order: Sequence[Column],
    name: str = "id",
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: ``start``, ``start`` + 1, ... in ``order``; ties are numbered arbitrarily.

    The result is range-partitioned and sorted by ``order``, which is what a
    clustered table write wants.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    # Range partitioning reads its input twice: to sample it, then to move it.
    rows = rows.persist()
    # Without a fixed count adaptive execution sizes the range partitions from
    # the data; merged partitions stay contiguous ranges, so the order holds.
    ranged = (
        rows.repartitionByRange(*order)
        if partitions is None
        else rows.repartitionByRange(partitions, *order)
    )
    ranged = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    rows.unpersist()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_count"))
    # One row per partition: an unpartitioned window and a broadcast are both bounded.
    before = F.sum("_count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_col + F.col("_offset") + position).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_offset").sortWithinPartitions(*order)


def assign_ids(rows: DataFrame, order_within_meter: Sequence[Column]) -> DataFrame:
    """Number rows 1..n by ssno ascending, then ``order_within_meter``."""
    return number_rows(rows, [F.col("ssno").asc(), *order_within_meter])
