"""Plan shape: jobs stay in the JVM, never funnel into one partition, and prune their scans."""

from __future__ import annotations

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall import session
from pitwall.operators import scan, signals
from pitwall.operators.scan import Running, ordered_scan
from pitwall.plans import archive
from pitwall.sources.tables import clean_samples, nan_as_null, with_lap_key


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_best_laps_reads_only_what_it_needs(spark, sf0001):
    text = plan(archive.best_laps(spark, sf0001))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("Latitude" not in s and "received_at" not in s for s in schema)


def test_event_filter_reaches_the_scan(spark, sf0001):
    text = plan(archive.tc_events_raw(spark, sf0001))
    assert "PushedFilters: [IsNotNull(TC_Intervention), EqualTo(TC_Intervention,34)]" in text


def test_best_laps_aggregate_partially_before_the_shuffle(spark, sf0001):
    text = plan(archive.best_laps(spark, sf0001))
    assert "partial_max" in text


@settings(max_examples=8, deadline=None)
@given(
    gaps=st.lists(st.integers(min_value=1, max_value=5), min_size=1, max_size=40),
    groups=st.integers(min_value=1, max_value=3),
    bits=st.integers(min_value=0, max_value=4),
    descending=st.booleans(),
    seed=st.integers(min_value=0, max_value=1000),
)
def test_ordered_scan_equals_a_plain_window(spark, gaps, groups, bits, descending, seed):
    rng = random.Random(seed)
    rows = []
    for g in range(groups):
        pos = 0
        for gap in gaps:
            pos += gap
            rows.append((g, pos, None if rng.random() < 0.2 else float(rng.randint(-3, 3))))
    df = spark.createDataFrame(rows, "g long, pos long, x double")
    jump = F.coalesce(F.col("x") - F.col("prev_x"), F.lit(0.0))
    got = ordered_scan(
        df, ["g"], "pos", previous=["x"], descending=descending, block_bits=bits,
        running=[Running("total", "sum", jump), Running("lo", "min", F.col("x"), inclusive=False)],
    )
    w = Window.partitionBy("g").orderBy(F.col("pos").desc() if descending else F.col("pos"))
    want = df.withColumn("prev_x", F.lag("x").over(w))
    want = want.select(
        "*",
        F.sum(jump).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.min("x").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("lo"),
    )
    assert sorted(got.collect(), key=by_position) == sorted(want.collect(), key=by_position)


def by_position(row):
    return row["g"], row["pos"]


def largest_task(df) -> int:
    """Rows of the fullest partition of ``df``."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_scan_tasks_stay_small_however_well_rows_compress(spark, monkeypatch):
    """Equal rows shrink to almost nothing when shuffled, yet must not be merged into one task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    df = spark.range(20_000).selectExpr("id % 200 AS g", "id DIV 200 AS pos", "0D AS x")
    for gaps in (False, True):
        assert largest_task(ordered_scan(df, ["g"], "pos", previous=["x"], drop_copies=True, gaps=gaps)) < 3000


def test_lap_starts_are_joined_without_shuffling_the_samples(spark, sf0001):
    """The only shuffle of samples is the one that gathers a bucket."""
    text = plan(archive.resample_laps(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1


def test_copies_are_dropped_after_samples_are_dealt_out(spark, monkeypatch):
    """A task that drops copies holds a bounded number of samples, not all that its part of a file has."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    df = spark.range(40_000).selectExpr("id DIV 10000 AS session_id", "id % 5000 AS seq", "1D AS Time")
    clean = clean_samples(df)
    text = plan(clean)
    assert text.rindex("HashAggregate") < text.index("Exchange")  # plans are printed from the last step to the first
    assert clean.count() == 20_000 and largest_task(clean) < 1000


def test_buckets_are_dealt_out_by_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    df = spark.range(20_000).selectExpr("id % 4 AS s", "id % 2 AS lap", "id DIV 4 AS seq", "(id DIV 4) / 10D AS Time", "1D AS RPM")
    buckets = signals.resample(df, ["s"], signals=["RPM"], dedupe=True)
    assert buckets.count() == 20_000 and buckets.rdd.getNumPartitions() >= 40


def test_laps_are_processed_with_one_shuffle_of_their_samples(spark, sf0001, monkeypatch):
    """Distance runs on where buckets were gathered; only samples without GPS are left to be shuffled after that."""
    written = {}
    keep = scan.materialize
    monkeypatch.setattr(scan, "materialize", lambda df, name: written.setdefault(name, df) and keep(df, name))
    samples = with_lap_key(nan_as_null(archive.telemetry(spark, sf0001)))
    laps = signals.processed_laps(samples, lap="lap_no", fill=False, dedupe=True)
    for rows in (laps, written["scanned_blocks"]):
        assert len(re.findall(r"Exchange hashpartitioning", plan(rows))) == 1


@pytest.mark.parametrize("fill", [True, False])
def test_distance_runs_on_from_block_to_block(spark, odd, monkeypatch, fill):
    samples = with_lap_key(nan_as_null(archive.telemetry(spark, odd)))

    def laps():
        rows = signals.processed_laps(samples, lap="lap_no", fill=fill, dedupe=True)
        return {tuple(r[:3]): r[3] for r in rows.select("session_id", "lap_no", "pos", "Distance").collect()}

    whole = laps()
    monkeypatch.setattr(signals, "BLOCK_BITS", 2)
    blocks = laps()
    assert blocks.keys() == whole.keys() != set()
    assert all(d == whole[k] or math.isclose(d, whole[k], rel_tol=1e-9) for k, d in blocks.items())
