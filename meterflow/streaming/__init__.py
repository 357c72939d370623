"""Structured Streaming jobs over the reading arrival feed.

Every job runs ``foreachBatch`` with writes that are keyed by the micro-batch
id: a batch replayed after a failure replaces exactly what its first attempt
wrote, and the stream checkpoint records which batches are done. Together this
makes each job's output exactly-once across stops and restarts.
"""

from meterflow.streaming.compaction import HourlyCompaction, compact_feed
from meterflow.streaming.daily import DailyTables, daily_update
from meterflow.streaming.feed import feed_stream
from meterflow.streaming.ingest import FeedLoader, ingest_feed, with_loaded
from meterflow.streaming.ledger import MessageLedger, new_messages
from meterflow.streaming.monitors import (
    ArrivalTally,
    FeedQuarantine,
    arrival_stats,
    quarantine_feed,
)
from meterflow.streaming.silence import SilenceWatch, read_alerts, watch_silence
from meterflow.streaming.summaries import (
    SummaryPublisher,
    history_snapshots,
    incremental_refresh,
    stream_penalty_alerts,
    stream_summaries,
)

__all__ = [
    "ArrivalTally",
    "DailyTables",
    "FeedLoader",
    "FeedQuarantine",
    "HourlyCompaction",
    "MessageLedger",
    "SilenceWatch",
    "SummaryPublisher",
    "arrival_stats",
    "compact_feed",
    "daily_update",
    "feed_stream",
    "history_snapshots",
    "incremental_refresh",
    "ingest_feed",
    "new_messages",
    "quarantine_feed",
    "read_alerts",
    "stream_penalty_alerts",
    "stream_summaries",
    "watch_silence",
    "with_loaded",
]
