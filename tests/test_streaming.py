"""Streaming jobs fed in chunks (out of order, re-sent, interrupted) end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pitwall.operators import laps
from pitwall.plans import archive
from pitwall.streaming import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(df, folder, name, parts):
    """Append ``parts`` (filters over ``df``) as separate files of table ``name``, in arrival order."""
    target = os.path.join(folder, f"{name}.parquet")
    for cond in parts:
        df.where(cond).coalesce(1).write.mode("append").parquet(target)


def drain(start, stream, root):
    q = start(stream, root, {"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None


def telemetry_chunks(spark, sf0001):
    t = spark.read.parquet(f"{sf0001}/telemetry.parquet")
    edges = [0, 400, 900, 1500, 2200, 10**9]
    bands = [(F.col("seq") >= a) & (F.col("seq") < b) for a, b in zip(edges, edges[1:])]
    # later chunks first, then the early ones late, then a re-sent copy
    return t, [bands[2], bands[4], bands[0], bands[3]], [bands[1], bands[2]]


def test_ingest_survives_restart_with_late_and_resent_chunks(spark, sf0001):
    t, first, second = telemetry_chunks(spark, sf0001)
    landing, root = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="ingest-")
    land(t, landing, "telemetry", first)
    drain(jobs.start_ingest, jobs.table_stream(spark, landing, "telemetry", 1), root)
    partial = jobs.ingested_table(spark, root).count()
    land(t, landing, "telemetry", second)
    drain(jobs.start_ingest, jobs.table_stream(spark, landing, "telemetry", 1), root)
    want = archive.samples(spark, sf0001).drop("received_at")
    got = jobs.ingested_table(spark, root).drop("received_at")
    assert partial < got.count()
    assert rows(got) == rows(want)


def test_best_laps_and_tc_events_streams(spark, sf0001):
    t, first, second = telemetry_chunks(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="land-")
    land(t, landing, "telemetry", first + second)
    best_root, tc_root = tempfile.mkdtemp(prefix="best-"), tempfile.mkdtemp(prefix="tc-")
    drain(jobs.start_best_laps, jobs.table_stream(spark, landing, "telemetry", 2), best_root)
    drain(jobs.start_tc_events, jobs.table_stream(spark, landing, "telemetry", 2), tc_root)
    assert rows(jobs.best_laps_table(spark, best_root)) == rows(laps.best_laps_of(t))
    assert rows(jobs.tc_events_table(spark, tc_root)) == rows(archive.tc_events_raw(spark, sf0001))


def test_compaction_keeps_the_view_and_later_batches(spark, sf0001):
    t, first, second = telemetry_chunks(spark, sf0001)
    landing, root = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="compact-")
    land(t, landing, "telemetry", first)
    drain(jobs.start_ingest, jobs.table_stream(spark, landing, "telemetry", 1), root)
    before = rows(jobs.ingested_table(spark, root).drop("received_at"))
    jobs.compact_ingest(spark, root)
    assert rows(jobs.ingested_table(spark, root).drop("received_at")) == before
    land(t, landing, "telemetry", second)
    drain(jobs.start_ingest, jobs.table_stream(spark, landing, "telemetry", 1), root)
    want = archive.samples(spark, sf0001).drop("received_at")
    assert rows(jobs.ingested_table(spark, root).drop("received_at")) == rows(want)
