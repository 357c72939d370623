"""The daily job over tables that it keeps from one day to the next.

Loaded messages are added beside the readings, which stay where they are. The
bucket maxima of all readings loaded so far are kept too, so a day's refresh
costs what the new messages and the number of meters cost, not the history.
Every load has a number: one that was stopped is repeated under the same number
and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.snapshots import grain_snapshots, merge_snapshots
from meterflow.plans.refresh import SUMMARY_TABLES, refresh_all, refresh_all_from_snapshots
from meterflow.schemas import GRAIN_SNAPSHOTS, READINGS
from meterflow.sources.summaries import read_summary, write_table
from meterflow.sources.tables import read_if_written
from meterflow.streaming.feed import start
from meterflow.streaming.ingest import FeedLoader

_GRAINS = tuple(SUMMARY_TABLES)


class DailyTables:
    """Readings, their bucket maxima and the summaries, kept under ``root``.

    ``history`` holds the readings from before the first load. An instance is
    also the ``foreachBatch`` function of a stream that loads the feed.
    """

    def __init__(self, history: DataFrame, root: str):
        self.spark = history.sparkSession
        self.history = history
        self.root = root.rstrip("/")
        self.loader = FeedLoader(history, f"{self.root}/loaded", f"{self.root}/state")

    def loads(self) -> int:
        """How many loads are finished."""
        finished = read_if_written(self.spark, f"{self.root}/finished")
        return 0 if finished is None else finished.select("load").distinct().count()

    def readings(self) -> DataFrame:
        """The history and the messages of all finished loads."""
        paths = [self.loader.batch_path(k) for k in range(self.loads())]
        if not paths:
            return self.history
        return self.history.unionByName(self.spark.read.schema(READINGS).parquet(*paths))

    def load(self, feed: DataFrame) -> None:
        """Add the messages of ``feed`` that no finished load has added."""
        self(feed, self.loads())

    def __call__(self, feed: DataFrame, number: int) -> None:
        self.loader(feed, number)
        new = read_summary(self.spark, self.loader.batch_path(number), READINGS)
        before = self._snapshots(number - 1) if number else grain_snapshots(self.history, _GRAINS)
        merged = merge_snapshots(before, grain_snapshots(new, _GRAINS))
        write_table(merged, self._snapshot_path(number), GRAIN_SNAPSHOTS, partition_by="grain")
        self.spark.range(1).select(F.lit(number).alias("load")).write.mode("append").parquet(f"{self.root}/finished")

    def refresh(self, registry: DataFrame) -> DataFrame:
        """Replace the four summaries by those of all readings loaded so far, and read them back."""
        summaries, loads = f"{self.root}/summaries", self.loads()
        if not loads:
            return refresh_all(self.history, registry, summaries)
        return refresh_all_from_snapshots(self._snapshots(loads - 1), registry, summaries)

    def _snapshot_path(self, number: int) -> str:
        # Two folders take turns: the last finished load's maxima stay whole while the next are written.
        return f"{self.root}/snapshots_{number % 2}"

    def _snapshots(self, number: int) -> DataFrame:
        return read_summary(self.spark, self._snapshot_path(number), GRAIN_SNAPSHOTS)


def daily_update(feed: DataFrame, history: DataFrame, registry: DataFrame, root: str) -> DataFrame:
    """One day's run: load what is new in the streamed ``feed``, then refresh all summaries.

    Call it with the same ``root`` every day. Feed files taken by an earlier
    run are not read again, and messages delivered again add nothing.
    """
    tables = DailyTables(history, root)
    start(feed.writeStream.foreachBatch(tables), f"{tables.root}/checkpoint", None).awaitTermination()
    return tables.refresh(registry)
