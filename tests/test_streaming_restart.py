"""Streams stopped and restarted from their checkpoints, and replayed batches.

The feed is split by arrival time into several files in a landing folder;
half of them arrive, the stream drains them one file per micro-batch and
stops, the rest arrive and the stream resumes from its checkpoint. The final
tables must equal the SQL statements over the whole feed.
"""

from __future__ import annotations

import glob
import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterflow import streaming
from meterflow.schemas import FEED
from meterflow.sources.tables import Tables, scan_readings
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_views

SQL_DIR = Path(streaming.__file__).parent / "sql"
PARTS = 4


def split_feed(spark, tables: Tables, scratch: str) -> list[str]:
    """Write the feed as PARTS files cut at arrival-time quantiles, oldest first."""
    feed = tables.feed()
    cuts = feed.select(
        F.percentile_approx(F.unix_micros(F.col("received_at").cast("timestamp")),
                            [i / PARTS for i in range(1, PARTS)], 10000)
    ).first()[0]
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    files = []
    bounds = [None, *cuts, None]
    for i in range(PARTS):
        part = feed
        if bounds[i] is not None:
            part = part.where(micros >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(micros < bounds[i + 1])
        out = f"{scratch}/parts/{i}"
        part.coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/*.parquet")[0])
    return files


def deliver(files: list[str], landing: str, first: int) -> None:
    """Copy feed files into the landing folder with increasing modification times."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(files):
        target = f"{landing}/feed-{first + i:04d}.parquet"
        shutil.copy(path, target)
        stamp = 1_700_000_000 + 60 * (first + i)
        os.utime(target, (stamp, stamp))


def run_in_two_phases(spark, files, landing, start_stream):
    deliver(files[: PARTS // 2], landing, 0)
    start_stream(streaming.feed_stream(spark, landing, max_files_per_trigger=1)).awaitTermination()
    deliver(files[PARTS // 2 :], landing, PARTS // 2)
    start_stream(streaming.feed_stream(spark, landing, max_files_per_trigger=1)).awaitTermination()


@pytest.fixture
def odd_tables(spark):
    return Tables(spark, data_dir("odd"))


def test_ingest_survives_restart(spark, odd_tables, scratch_dir):
    files = split_feed(spark, odd_tables, scratch_dir)
    table, state = f"{scratch_dir}/consumptions", f"{scratch_dir}/state"
    run_in_two_phases(
        spark, files, f"{scratch_dir}/landing",
        lambda feed: streaming.ingest_feed(feed, odd_tables.readings(), table, state, f"{scratch_dir}/checkpoint"),
    )
    expected = duck_views(data_dir("odd")).execute((SQL_DIR / "ingest_feed.sql").read_text())
    assert_same_rows(streaming.with_loaded(odd_tables.readings(), table).collect(), expected.fetchall())


def test_replayed_batch_loads_nothing_twice(spark, odd_tables, scratch_dir):
    table, state = f"{scratch_dir}/consumptions", f"{scratch_dir}/state"
    loader = streaming.FeedLoader(odd_tables.readings(), table, state)
    batch = odd_tables.feed()
    loader(batch, 0)
    once = scan_readings(spark, table).collect()
    loader(batch, 0)
    assert_same_rows(scan_readings(spark, table).collect(), once)
    # A later batch that only redelivers loaded messages adds nothing.
    loader(batch, 1)
    assert_same_rows(scan_readings(spark, table).collect(), once)


def test_feed_monitors_survive_restart(spark, odd_tables, scratch_dir):
    files = split_feed(spark, odd_tables, scratch_dir)
    root = f"{scratch_dir}/monitors"

    def both(feed):
        quarantine = streaming.quarantine_feed(feed, f"{root}/q", f"{root}/q-checkpoint")
        quarantine.awaitTermination()
        return streaming.arrival_stats(feed, f"{root}/a", f"{root}/a-checkpoint")

    run_in_two_phases(spark, files, f"{scratch_dir}/landing", both)
    con = duck_views(data_dir("odd"))
    quarantined = streaming.monitors.read_batches(spark, f"{root}/q/quarantine")
    assert_same_rows(
        quarantined.collect(), con.execute((SQL_DIR / "validate_feed.sql").read_text()).fetchall()
    )
    stats = streaming.monitors.read_arrival_stats(spark, f"{root}/a")
    assert_same_rows(
        stats.collect(), con.execute((SQL_DIR / "stream_arrival_stats.sql").read_text()).fetchall()
    )


@pytest.mark.parametrize("late", [False, True])
def test_compaction_survives_restart(spark, odd_tables, scratch_dir, late):
    """Also where the files that come after the restart are older than those folded before it."""
    files = split_feed(spark, odd_tables, scratch_dir)
    if late:
        files = files[PARTS // 2 :] + files[: PARTS // 2]
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/compaction"
    for half, first in ((files[: PARTS // 2], 0), (files[PARTS // 2 :], PARTS // 2)):
        deliver(half, landing, first)
        feed = streaming.feed_stream(spark, landing, max_files_per_trigger=1)
        # Only the first start may read the history.
        history = odd_tables.readings() if not first else odd_tables.readings().where("false")
        stored = streaming.compact_feed(feed, history, root, f"{root}/checkpoint")
    expected = duck_views(data_dir("odd")).execute((SQL_DIR / "stream_compaction.sql").read_text())
    assert_same_rows(stored.collect(), expected.fetchall())


def test_silence_alerts_survive_restart(spark, odd_tables, scratch_dir):
    files, root = split_feed(spark, odd_tables, scratch_dir), f"{scratch_dir}/silence"
    run_in_two_phases(
        spark, files, f"{scratch_dir}/landing",
        lambda feed: streaming.watch_silence(feed, odd_tables.readings(), root, f"{root}/checkpoint"),
    )
    expected = duck_views(data_dir("odd")).execute((SQL_DIR / "silent_meter_alerts.sql").read_text()).fetchall()
    assert_same_rows(streaming.read_alerts(spark, root).collect(), expected)


def test_silence_is_told_before_the_meter_returns(spark, scratch_dir):
    at = lambda day: datetime(2024, 3, day, 12)
    feed = lambda *rows: spark.createDataFrame([(k, at(d), m, at(d), 1.0, 1.0, 1.0, 1, 1) for k, d, m in rows], FEED)
    history = spark.createDataFrame([(7, at(1)), (8, at(1)), (None, at(1)), (9, None)], "ssno long, createdAt timestamp_ntz")
    watch = streaming.SilenceWatch(history, scratch_dir)
    alerts = lambda: sorted(tuple(r) for r in streaming.read_alerts(spark, scratch_dir).collect())
    watch(feed((1, 2, 7), (2, 4, 7)), 0)
    assert alerts() == []  # three days exactly are not too long
    for _ in range(2):  # a replay changes nothing
        watch(feed((2, 5, 7), (3, 5, None)), 1)
        assert alerts() == [(8, at(1), None)]
    watch(feed((4, 9, 8), (1, 9, 7)), 2)  # meter 7 only sends a message again
    assert alerts() == [(7, at(4), None), (8, at(1), at(9))]
