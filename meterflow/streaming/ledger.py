"""A ledger of the feed messages a stream has already taken, one partition per batch.

Delivery is at least once: a message may arrive again in a later batch, and
exact copies occur. The ledger records each message when its first delivery
is processed. A batch consults only the ledger partitions of earlier batches
and replaces its own partition, so replaying a batch gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans.quality import first_deliveries
from meterflow.sources.tables import read_if_written


class MessageLedger:
    """Messages already taken by one stream, stored under ``path`` by batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prior(self, batch_id: int) -> DataFrame | None:
        """Ledger rows recorded by batches before ``batch_id``; None if there are none."""
        rows = read_if_written(self.spark, self.path)
        return None if rows is None else rows.where(F.col("batch") < F.lit(batch_id))

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Replace this batch's ledger partition with ``rows``."""
        (
            rows.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.path)
        )


def new_messages(batch: DataFrame, batch_id: int, ledger: MessageLedger) -> DataFrame:
    """Messages whose first delivery is in this batch, one row each with its earliest arrival.

    The ledger grows with every message ever taken, so it is never shuffled
    against the batch: it is semi-joined with the batch's own message ids
    (small, so Spark can broadcast them) and only the hits are anti-joined.
    """
    messages = first_deliveries(batch)
    seen = ledger.prior(batch_id)
    if seen is None:
        return messages
    ids = messages.select("message_id")
    repeated = seen.select("message_id").join(ids, "message_id", "left_semi")
    return messages.join(repeated, "message_id", "left_anti")
