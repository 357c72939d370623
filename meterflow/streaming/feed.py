"""The arrival feed as a streaming DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterflow.schemas import FEED


def feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the feed files at ``path`` with the fixed feed schema.

    ``path`` is normally a landing folder that receives new Parquet files;
    they are taken oldest first, which is arrival order. A single local file
    is streamed by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start(query_writer, checkpoint: str, trigger: dict | None):
    """Start a ``DataStreamWriter`` with a checkpoint and a trigger (default: all available data)."""
    trigger = trigger or {"availableNow": True}
    return query_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
