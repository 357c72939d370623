"""Keeping the summary tables current from the arrival feed.

``lag`` cannot run on a stream, and a late reading changes both its own bucket
and the next bucket's consumption, so the stream keeps only what is
associative: the register maxima per (meter, grain, bucket), as Spark-managed
state of one streaming aggregation over all grains. The history's maxima per
bucket are computed once when the stream starts. Each micro-batch merges the
two (a maximum of maxima is exact) and rebuilds the summaries from the merged
snapshots with the same plans as a batch refresh.

With cyclic buckets a meter has at most 24 + 31 + 54 + 12 buckets (plus one
NULL bucket per grain), so the state, the history snapshots and the work of a
micro-batch grow with the number of meters, not with the length of the
history or of the feed. No watermark is used: late readings always count.
Registry changes apply to all history at the next batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.snapshots import grain_snapshots, merge_snapshots
from meterflow.plans.refresh import (
    SUMMARY_SCHEMAS,
    SUMMARY_TABLES,
    refresh_from_snapshots,
    tag_grain,
)
from meterflow.plans.reports import rows_from_snapshots, shape_report
from meterflow.schemas import GRAIN_SNAPSHOTS
from meterflow.sources.summaries import read_summary, write_table
from meterflow.streaming.feed import start

# Columns of a penalty alert.
ALERT_COLUMNS = (
    "ssno", "userId", "facility", "district", "date", "inductive_ratio", "capacitive_ratio",
)

ALL_GRAINS = tuple(SUMMARY_TABLES)


def history_snapshots(
    readings: DataFrame, path: str, grains: Sequence[str] = ALL_GRAINS, buckets: str = "cyclic"
) -> DataFrame:
    """Bucket maxima of the loaded readings for ``grains``, written to ``path`` and read back.

    Built once when a stream starts: one pass over the history.
    """
    write_table(grain_snapshots(readings, grains, buckets), path, GRAIN_SNAPSHOTS)
    return read_summary(readings.sparkSession, path, GRAIN_SNAPSHOTS)


class SummaryPublisher:
    """``foreachBatch`` function rebuilding summaries from history plus feed snapshots.

    ``registry_reader`` returns the current registry each batch. ``grains``
    are the summaries kept; ``alerts`` also keeps the weekly penalty alerts.
    """

    def __init__(
        self,
        history: DataFrame,
        registry_reader: Callable[[], DataFrame],
        root: str,
        grains: Sequence[str] = ALL_GRAINS,
        buckets: str = "cyclic",
        alerts: bool = False,
    ):
        self.history = history
        self.registry_reader = registry_reader
        self.root = root.rstrip("/")
        self.grains = tuple(grains)
        self.buckets = buckets
        self.alerts = alerts

    @property
    def tracked_grains(self) -> tuple[str, ...]:
        return self.grains + (("week",) if self.alerts and "week" not in self.grains else ())

    def __call__(self, state: DataFrame, batch_id: int) -> None:
        spark = state.sparkSession
        path = f"{self.root}/feed_snapshots"
        write_table(state, path, GRAIN_SNAPSHOTS)
        merged = merge_snapshots(self.history, read_summary(spark, path, GRAIN_SNAPSHOTS))
        merged = merged.checkpoint(eager=True)
        registry = self.registry_reader().checkpoint(eager=True)
        for grain in self.grains:
            snaps = merged.where(F.col("grain") == grain)
            refresh_from_snapshots(grain, snaps, registry, self.table_path(grain), self.buckets)
        if self.alerts:
            weekly = merged.where(F.col("grain") == "week")
            report = shape_report("week", rows_from_snapshots(weekly, registry), self.buckets)
            flagged = report.where(F.col("penalized")).select(*ALERT_COLUMNS)
            write_table(flagged, self.alerts_path)

    def table_path(self, grain: str) -> str:
        return f"{self.root}/{SUMMARY_TABLES[grain]}"

    @property
    def alerts_path(self) -> str:
        return f"{self.root}/penalty_alerts"

    def tables(self, spark: SparkSession) -> DataFrame:
        """All published summaries tagged by grain, as ``refresh_all`` returns them."""
        union = None
        for grain in self.grains:
            table = tag_grain(grain, read_summary(spark, self.table_path(grain), SUMMARY_SCHEMAS[grain]))
            union = table if union is None else union.unionByName(table)
        return union


def stream_summaries(
    feed: DataFrame,
    publisher: SummaryPublisher,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start keeping ``publisher``'s tables current from the streamed ``feed``."""
    state = grain_snapshots(feed, publisher.tracked_grains, publisher.buckets)
    writer = state.writeStream.outputMode("complete").foreachBatch(publisher)
    return start(writer, checkpoint, trigger)


def incremental_refresh(
    feed: DataFrame,
    readings: DataFrame,
    registry_reader: Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    grains: Sequence[str] = ALL_GRAINS,
    buckets: str = "cyclic",
    trigger: dict | None = None,
):
    """Keep the summaries of ``grains`` under ``root`` current from the streamed ``feed``.

    ``readings`` is the loaded history; its bucket maxima are computed once
    here. After the stream has taken the whole feed, each table equals a full
    refresh over the history plus every feed reading. Returns the query.
    """
    history = history_snapshots(readings, f"{root.rstrip('/')}/history_snapshots", grains, buckets)
    publisher = SummaryPublisher(history, registry_reader, root, grains, buckets)
    return stream_summaries(feed, publisher, checkpoint, trigger)


def stream_penalty_alerts(
    feed: DataFrame,
    history: DataFrame,
    registry_reader: Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start flagging weeks whose reactive ratios reach the penalty limits.

    The alert table always equals the penalized rows of the weekly report over
    history plus feed; a week flagged earlier but not any more drops out.
    ``history`` holds at least the weekly snapshots (``history_snapshots``).
    """
    publisher = SummaryPublisher(history, registry_reader, root, grains=(), alerts=True)
    return stream_summaries(feed, publisher, checkpoint, trigger)
