"""Alerts for meters that stop sending, raised while they are still silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.sequence import gaps
from meterflow.plans.quality import GAP_HOURS
from meterflow.sources.summaries import write_table
from meterflow.streaming.feed import start
from meterflow.streaming.ledger import MessageLedger, new_messages
from meterflow.streaming.monitors import read_batches, write_batch

ALERTS = "ssno bigint, silent_since timestamp_ntz, resumed_at timestamp_ntz"


class SilenceWatch:
    """``foreachBatch`` function that logs when a meter falls silent and when it is heard again.

    What it remembers is one row per meter, the time it was last heard, and in
    the row without ssno the greatest arrival time of the feed: the clock. The rows
    of the last two micro-batches are kept, so one that is replayed starts
    from the same rows again. Meters that only ``history`` knows are watched too.
    """

    def __init__(self, history: DataFrame, root: str, hours: float = GAP_HOURS):
        self.history, self.root, self.hours = history, root.rstrip("/"), hours
        self.spark = history.sparkSession
        self.ledger = MessageLedger(self.spark, f"{self.root}/seen")

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def _state_path(self, batch_id: int) -> str:
        return f"{self.root}/heard-{batch_id % 2}"

    def _heard_before(self, batch_id: int) -> DataFrame:
        if batch_id:
            return self.spark.read.schema("ssno bigint, heard timestamp_ntz").parquet(self._state_path(batch_id - 1))
        known = self.history.where(F.col("ssno").isNotNull() & F.col("createdAt").isNotNull())
        return known.groupBy("ssno").agg(F.max("createdAt").alias("heard"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self._heard_before(batch_id).checkpoint()
        clock = before.where("ssno IS NULL").agg(F.max("heard")).first()[0]
        latest = batch.agg(F.max("received_at")).first()[0]
        now = max((t for t in (clock, latest) if t), default=None)
        if now is None:
            return write_table(before, self._state_path(batch_id))
        fresh = new_messages(batch, batch_id, self.ledger).checkpoint()
        meters = before.where("ssno IS NOT NULL")
        later = fresh.where("ssno IS NOT NULL").select("ssno", "received_at").join(meters, "ssno", "left")
        later = later.where(F.col("heard").isNull() | (F.col("received_at") > F.col("heard")))
        times = meters.select("ssno", F.col("heard").alias("date")).unionAll(later.select("ssno", F.col("received_at").alias("date")))
        resumed = gaps(times, self.hours).select("ssno", F.col("gap_start").alias("silent_since"), F.col("gap_end").alias("resumed_at"))
        after = times.groupBy("ssno").agg(F.max("date").alias("heard")).checkpoint()
        # Silent by now, but not yet by the last micro-batch's clock: that one has raised the others.
        at = lambda t: F.lit(t).cast("timestamp_ntz")
        due = F.col("heard") + F.make_dt_interval(hours=F.lit(self.hours).cast("int"))
        raised = after.where((due < at(now)) & (due >= at(clock) if clock else F.lit(True)))
        raised = raised.select("ssno", F.col("heard").alias("silent_since"), F.lit(None).cast("timestamp_ntz").alias("resumed_at"))
        write_batch(resumed.unionAll(raised), self.log_path, batch_id)
        tick = self.spark.range(1).select(F.lit(None).cast("bigint").alias("ssno"), at(now).alias("heard"))
        write_table(after.unionAll(tick), self._state_path(batch_id))
        self.ledger.record(fresh.select("message_id"), batch_id)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts so far: ssno, silent_since, and resumed_at, which is NULL while the meter is silent."""
    log = read_batches(spark, f"{root.rstrip('/')}/log")
    if log is None:
        return spark.createDataFrame([], ALERTS)
    return log.groupBy("ssno", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))


def watch_silence(feed: DataFrame, history: DataFrame, root: str, checkpoint: str, hours: float = GAP_HOURS, trigger: dict | None = None):
    """Start raising an alert for every meter not heard for more than ``hours`` (whole hours).

    A meter is heard when a message of it arrives for the first time, and before the feed began when
    its latest reading in ``history`` was inserted. The feed must come in order of arrival.
    """
    return start(feed.writeStream.foreachBatch(SilenceWatch(history, root, hours)), checkpoint, trigger)
