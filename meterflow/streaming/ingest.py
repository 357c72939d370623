"""Loading the arrival feed into the readings table exactly once per message.

The readings from before the first load stay where they are. Loaded messages
go to a table of their own, one subfolder per micro-batch, and
``with_loaded`` reads both as one. A message becomes one reading with
``createdAt = updatedAt`` = its earliest arrival, and id = the largest
id before the first load + the message's rank by (earliest arrival,
message_id). Values are loaded as they are; checking is a separate job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.ids import number_rows
from meterflow.schemas import READINGS
from meterflow.sources.summaries import write_table
from meterflow.sources.tables import read_if_written, scan_readings
from meterflow.streaming.feed import start
from meterflow.streaming.ledger import MessageLedger, new_messages


def with_loaded(history: DataFrame, table_path: str) -> DataFrame:
    """The readings from before the first load and all messages loaded to ``table_path``."""
    spark = history.sparkSession
    if read_if_written(spark, table_path, recursiveFileLookup="true") is None:
        return history
    return history.unionByName(scan_readings(spark, table_path))


def _start_id(history: DataFrame, state_path: str) -> int:
    """The largest id before the first load, recorded once so restarts agree on it."""
    spark, marker = history.sparkSession, f"{state_path}/start"
    recorded = read_if_written(spark, marker)
    if recorded is None:
        largest = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("largest_id"))
        largest.write.mode("overwrite").parquet(marker)
        recorded = spark.read.parquet(marker)
    return int(recorded.first()["largest_id"])


class FeedLoader:
    """The ``foreachBatch`` function of the feed load; callable as ``(batch, batch_id)``."""

    def __init__(self, history: DataFrame, table_path: str, state_path: str):
        self.table_path = table_path
        self.largest_id = _start_id(history, state_path)
        self.ledger = MessageLedger(history.sparkSession, f"{state_path}/ledger")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.table_path}/feed_batch_{batch_id:012d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = new_messages(batch, batch_id, self.ledger)
        prior = self.ledger.prior(batch_id)
        loaded = 0 if prior is None else prior.count()
        numbered = number_rows(
            fresh,
            [F.col("received_at").asc(), F.col("message_id").asc()],
            start=self.largest_id + loaded + 1,
        )
        self.ledger.record(numbered.select("message_id", "id"), batch_id)
        rows = numbered.withColumn("createdAt", F.col("received_at")).withColumn(
            "updatedAt", F.col("received_at")
        )
        write_table(rows, self.batch_path(batch_id), READINGS)


def ingest_feed(
    feed: DataFrame,
    history: DataFrame,
    table_path: str,
    state_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start loading the streamed ``feed`` into the table at ``table_path``.

    ``history`` holds the readings from before the first load. ``state_path`` keeps the message ledger and the starting id; ``checkpoint``
    is the stream's checkpoint. Redeliveries and copies add nothing, and a
    stop and restart anywhere loads no message twice and misses none.
    """
    loader = FeedLoader(history, table_path, state_path)
    return start(feed.writeStream.foreachBatch(loader), checkpoint, trigger)
