"""Sample positions may lie anywhere in the range of a long."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pitwall.operators import scan, segments, signals
from pitwall.plans import archive


def values(rows):
    return sorted(map(repr, rows.collect()))


@pytest.mark.parametrize("shift", [1 << 40, (1 << 62) + 12345])
def test_resampling_does_not_depend_on_where_positions_start(spark, sf0001, shift):
    rows = archive.samples(spark, sf0001)
    moved = rows.withColumn("seq", F.col("seq") + shift)
    once = signals.resample(rows, ["session_id"], "Lap", "seq")
    again = signals.resample(moved, ["session_id"], "Lap", "seq")
    assert values(once) == values(again) != []


@pytest.mark.parametrize("job", [segments.split_on_every_reset, segments.gps_dropout_segments, segments.arrival_order_report])
def test_gaps_between_positions_change_nothing(spark, sf0001, job, monkeypatch):
    monkeypatch.setitem(scan.ordered_scan.__kwdefaults__, "block_bits", 6)
    rows = archive.samples(spark, sf0001)
    wide = job(rows.withColumn("seq", F.col("seq") * 1_000_000))
    positions = [c for c in wide.columns if c.endswith("seq")]
    near = job(rows).withColumns({c: F.col(c) * 1_000_000 for c in positions})
    assert values(wide) == values(near) != []


def test_blocks_follow_the_number_of_rows(spark):
    """Rows a million apart, a dense run behind a far jump, and a small group beside them."""
    rows = spark.range(40_000).selectExpr("0 AS g", "id * 1000000 AS at").union(
        spark.range(40_000).selectExpr("0 AS g", "id + 4000000000000000 AS at")).union(spark.range(3).selectExpr("1 AS g", "id AS at"))
    blocks = scan.row_blocks(rows, ["g"], "at", bits=8, name="block").groupBy("g", "block").agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")).orderBy("g", "first").collect()
    assert sum(b.n for b in blocks) == 80_003 and max(b.n for b in blocks) <= 256
    assert len(blocks) < 3 * 80_000 / 256
    assert all(a.last < b.first and a.block < b.block for a, b in zip(blocks, blocks[1:]) if a.g == b.g)
