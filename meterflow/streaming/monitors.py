"""Monitoring the arrival feed as it streams: quarantine and daily arrival counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.dates import hours_between
from meterflow.plans.quality import LATE_AFTER_HOURS, feed_violations
from meterflow.sources.summaries import write_table
from meterflow.sources.tables import read_if_written
from meterflow.streaming.feed import start
from meterflow.streaming.ledger import MessageLedger, new_messages


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Replace what this micro-batch wrote to the table at ``path``."""
    (
        rows.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batch partitions written under ``path``, without the batch column."""
    rows = read_if_written(spark, path)
    return None if rows is None else rows.drop("batch")


class FeedQuarantine:
    """``foreachBatch`` function writing each new message that breaks a feed rule once."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.ledger = MessageLedger(spark, f"{self.root}/seen")

    @property
    def table_path(self) -> str:
        return f"{self.root}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = new_messages(batch, batch_id, self.ledger).checkpoint(eager=True)
        write_batch(feed_violations(fresh), self.table_path, batch_id)
        self.ledger.record(fresh.select("message_id"), batch_id)


def quarantine_feed(feed: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start quarantining feed messages that break basic rules, once per message."""
    quarantine = FeedQuarantine(feed.sparkSession, root)
    return start(feed.writeStream.foreachBatch(quarantine), checkpoint, trigger)


# Per-day arrival counts as stored: one partition folder per day.
ARRIVAL_STATS = "deliveries bigint, messages bigint, late bigint, meters bigint, day date"


class ArrivalTally:
    """``foreachBatch`` function counting deliveries, new messages and late readings per day.

    Only the days a micro-batch delivered on can change, so only their
    partitions of the day-partitioned result are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, late_after_hours: float = LATE_AFTER_HOURS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.late_after_hours = late_after_hours
        self.ledger = MessageLedger(spark, f"{self.root}/messages")

    @property
    def table_path(self) -> str:
        return f"{self.root}/arrival_stats"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = batch.groupBy(F.to_date("received_at").alias("day")).agg(
            F.count(F.lit(1)).alias("deliveries")
        )
        write_batch(deliveries, f"{self.root}/deliveries", batch_id)
        late = hours_between(F.col("date"), F.col("received_at")) > F.lit(
            float(self.late_after_hours)
        )
        fresh = new_messages(batch, batch_id, self.ledger).select(
            "message_id",
            F.to_date("received_at").alias("day"),
            F.coalesce(late, F.lit(False)).alias("late"),
            "ssno",
        )
        self.ledger.record(fresh, batch_id)
        touched = deliveries.select("day")
        (
            self.stats(touched)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.table_path)
        )

    def stats(self, days: DataFrame) -> DataFrame:
        """Arrival counts of ``days`` (a frame of one ``day`` column) over all batches so far."""
        delivered = (
            read_batches(self.spark, f"{self.root}/deliveries")
            .join(days, "day", "left_semi")
            .groupBy("day")
            .agg(F.sum("deliveries").alias("deliveries"))
        )
        taken = read_batches(self.spark, f"{self.root}/messages").join(days, "day", "left_semi")
        per_day = taken.groupBy("day").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("late").alias("late"),
            F.countDistinct("ssno").alias("meters"),
        )
        return delivered.join(per_day, "day", "left").select(
            F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
            F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
            F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
            F.coalesce("meters", F.lit(0)).cast("bigint").alias("meters"),
            "day",
        )


def read_arrival_stats(spark: SparkSession, root: str) -> DataFrame:
    """The per-day arrival counts kept under ``root``, day first."""
    table = spark.read.schema(ARRIVAL_STATS).parquet(f"{root.rstrip('/')}/arrival_stats")
    return table.select("day", "deliveries", "messages", "late", "meters")


def arrival_stats(feed: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start keeping per-day arrival counts of the feed current."""
    tally = ArrivalTally(feed.sparkSession, root)
    return start(feed.writeStream.foreachBatch(tally), checkpoint, trigger)
