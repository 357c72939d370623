"""Stored hourly register maxima that take in the arrival feed day by day.

Each micro-batch is reduced to its own hourly maxima. Once a later day begins
to arrive, those of the days before are folded into the stored ones. Two
folders take turns: a fold reads one and writes the other, and counts as done
when a row tells so, with the parts it took in. A stopped stream goes on from the last
finished fold, and what arrives late with an older arrival time is taken in once like the rest.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.snapshots import hourly_register_maxima, merge_maxima
from meterflow.schemas import HOURLY_MAXIMA
from meterflow.sources.summaries import read_summary, write_table
from meterflow.sources.tables import read_if_written
from meterflow.streaming.feed import start

_FOLD = "number bigint, slot int, parts array<struct<batch:bigint,day:date>>"


class HourlyCompaction:
    """``foreachBatch`` function keeping hourly register maxima of readings and feed under ``root``.

    ``readings`` is the history; it is read once, before the first micro-batch.
    """

    def __init__(self, readings: DataFrame, root: str):
        self.spark = readings.sparkSession
        self.root = root.rstrip("/")
        if self._last_fold() is None:
            self._store(hourly_register_maxima(readings), 0, 0, [])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("day", F.to_date("received_at"))
        (
            hourly_register_maxima(arrived, "day")
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "day")
            .parquet(f"{self.root}/arrivals")
        )
        newest = arrived.agg(F.date_sub(F.max("day"), 1).alias("day")).first().day
        if newest is not None:
            self._fold(newest, batch_id)

    def finish(self) -> DataFrame:
        """Fold the last day too, as far as it has arrived, and return the stored maxima."""
        arrivals = read_if_written(self.spark, f"{self.root}/arrivals")
        if arrivals is not None:
            last = arrivals.agg(F.max("day").alias("day"), F.max("batch").alias("batch")).first()
            if last.day is not None:
                self._fold(last.day, last.batch)
        return self.maxima()

    def maxima(self) -> DataFrame:
        """The stored maxima as of the last finished fold."""
        return read_summary(self.spark, self._path(self._last_fold().slot), HOURLY_MAXIMA)

    def _last_fold(self):
        folds = read_if_written(self.spark, f"{self.root}/folds")
        return None if folds is None else folds.orderBy(F.desc("number")).select("number", "slot").first()

    def _fold(self, day, batch: int) -> None:
        """Take in what arrived up to ``day`` in micro-batches up to ``batch`` and is not stored yet."""
        arrivals = read_if_written(self.spark, f"{self.root}/arrivals")
        if arrivals is None:
            return
        taken = self.spark.read.parquet(f"{self.root}/folds").select(F.explode("parts").alias("p")).select("p.*")
        waiting = arrivals.where((F.col("day") <= F.lit(day)) & (F.col("batch") <= F.lit(batch))).select("batch", "day").distinct()
        parts = [(r.batch, r.day) for r in waiting.join(taken, ["batch", "day"], "left_anti").collect()]  # those since the last fold
        if not parts:
            return
        batches: dict = {}
        for b, d in parts:
            batches.setdefault(d, []).append(b)
        of_parts = reduce(or_, [(F.col("day") == F.lit(d)) & F.col("batch").isin(b) for d, b in batches.items()])
        done = self._last_fold()
        new = arrivals.where(of_parts).drop("day", "batch")
        self._store(merge_maxima(self.maxima(), new), 1 - done.slot, done.number + 1, parts)

    def _store(self, maxima: DataFrame, slot: int, number: int, parts: list) -> None:
        write_table(maxima, self._path(slot), HOURLY_MAXIMA)
        row = self.spark.createDataFrame([(number, slot, parts)], _FOLD)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/folds")

    def _path(self, slot: int) -> str:
        return f"{self.root}/maxima_{slot}"


def compact_feed(feed: DataFrame, readings: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Fold the streamed ``feed`` into the stored hourly maxima and return them when it ends."""
    compaction = HourlyCompaction(readings, root)
    start(feed.writeStream.foreachBatch(compaction), checkpoint, trigger).awaitTermination()
    return compaction.finish()
