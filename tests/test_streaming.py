"""Streaming jobs stopped and restarted over growing input give the batch answer.

The events below are made up for the test: redeliveries (same id, later
arrival), a late event, a clock-skewed one, odd action spellings, a null
followee and an unknown action.
"""

import datetime as dt
import os
import random
import tempfile

import pytest

from followgraph.operators import events
from followgraph.streaming import file_streams
from followgraph.sources import lines

T0 = dt.datetime(2026, 1, 5, 10, 0, tzinfo=dt.timezone.utc)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


EVENTS = [
    # event_id, follower, followee, action, event_time, ingest_time
    (1, 10, 20, "follow", ts(0), ts(0.1)),
    (2, 11, 20, " Follow", ts(1), ts(1.1)),
    (1, 10, 20, "follow", ts(0), ts(30)),  # redelivery
    (3, 10, 20, "unfollow", ts(5), ts(5.1)),
    (4, 12, 21, "FOLLOW\t", ts(6), ts(5.5)),  # clock skew
    (5, 13, 22, "follow", ts(7), ts(7 + 180)),  # three hours late
    (6, 14, None, "follow", ts(8), ts(8.1)),  # null followee
    (7, 15, 20, "mute", ts(9), ts(9.1)),  # not a follow action
    (3, 10, 20, "unfollow", ts(5), ts(60 * 24)),  # a day-late redelivery
    (8, 10, 20, "follow", ts(61), ts(61.2)),
    (9, 16, 23, None, ts(62), ts(62.1)),
]
SCHEMA = "event_id bigint, follower bigint, followee bigint, action string, event_time timestamp, ingest_time timestamp"


def write_parts(spark, folder, rows, start):
    for i, chunk in enumerate([rows[j : j + 3] for j in range(0, len(rows), 3)]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part-{start + i:03d}"))


def stage_input(spark):
    base = tempfile.mkdtemp(prefix="stream-in-")
    src = os.path.join(base, "events")
    os.makedirs(src)
    return base, src


def run_twice(spark, job):
    """Feed the first half, run, feed the rest, run again with the same folders."""
    base, src = stage_input(spark)
    out = os.path.join(base, "out")
    write_parts(spark, src, EVENTS[:6], 0)
    job(spark, src + "/*", out)
    write_parts(spark, src, EVENTS[6:], 10)
    return job(spark, src + "/*", out)


def test_edge_file_ingest_restart(spark):
    # made-up raw lines of two delivered files, one with a byte-order mark and junk
    files = {
        "a.csv": ["﻿follower,followee", "1,2", "3,4,5", "", "007,8\r"],
        "b.csv": ["follower,followee", "9,10", "x,1", "99999999999999999999,1"],
    }
    base = tempfile.mkdtemp(prefix="edge-stream-")
    src, out = os.path.join(base, "lines"), os.path.join(base, "out")
    schema = "file_name string, line_no bigint, line string"
    for i, (name, text) in enumerate(files.items()):
        rows = [(name, n + 1, t) for n, t in enumerate(text)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
        got = file_streams.ingest_edge_files(spark, src + "/*", out)
    edges = sorted((r.file_name, r.line_no, r.follower, r.followee) for r in got.collect())
    assert edges == [("a.csv", 2, 1, 2), ("a.csv", 5, 7, 8), ("b.csv", 2, 9, 10)]
    bad = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert bad == 3
    every = spark.createDataFrame(
        [(n, i + 1, t) for n, text in files.items() for i, t in enumerate(text)], schema
    )
    assert lines.edge_file_report(every).groupBy().sum("quarantined").collect()[0][0] == 3
