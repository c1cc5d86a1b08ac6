"""Properties that hold for any archive: checked on the whole test tables."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.plans import archive


def test_best_lap_is_never_the_first_or_last(spark, sf001):
    bad = archive.best_laps(spark, sf001).where(
        (F.col("best_lap") <= F.col("first_lap")) | (F.col("best_lap") >= F.col("last_lap")) | (F.col("n_laps") < 3)
    )
    assert bad.count() == 0


def test_markers_are_at_least_200_m_apart(spark, sf001):
    m = archive.distance_markers(spark, sf001)
    w = Window.partitionBy("session_id", "Lap").orderBy("pos")
    gaps = m.select((F.col("Distance") - F.lag("Distance").over(w)).alias("gap")).where(F.col("gap").isNotNull())
    assert gaps.where(F.col("gap") < 200).count() == 0
    assert m.count() > 0


def test_distance_never_falls_along_a_gps_lap(spark, sf001):
    p = archive.processed(spark, sf001).where("gps")
    w = Window.partitionBy("session_id", "lap_no").orderBy("pos")
    falls = p.select((F.col("Distance") - F.lag("Distance").over(w)).alias("d")).where(F.col("d") < 0)
    assert falls.count() == 0


@pytest.mark.parametrize("job", ["best_laps", "split_on_every_reset", "gps_dropout_segments"])
def test_results_ignore_partitioning(spark, sf001, job):
    def run(partitions):
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return sorted(map(tuple, getattr(archive, job)(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)

    assert run(1) == run(13)


def test_require_columns(spark):
    from pitwall.sources.tables import missing_columns, require_columns

    df = spark.createDataFrame([(1.0,)], "Time double")
    assert missing_columns(df, ["Time", "Lap"]) == ["Lap"]
    with pytest.raises(ValueError):
        require_columns(df, ["Time", "Lap"])


def test_raw_lap_distance_equals_a_plain_window(spark, odd):
    from pitwall.functions.geo import geodesic_m, has_fix

    s = archive.samples(spark, odd).withColumn("lap", F.coalesce("Lap", F.lit(0)))
    s = s.where(has_fix(F.col("Latitude"), F.col("Longitude")))
    w = Window.partitionBy("session_id", "lap").orderBy("seq")
    plat, plon = F.lag("Latitude").over(w), F.lag("Longitude").over(w)
    step = F.when(plat.isNull(), F.lit(0.0)).otherwise(geodesic_m(plat, plon, F.col("Latitude"), F.col("Longitude")))
    want = s.select("session_id", "seq", "lap", step.alias("step"))
    want = want.select("session_id", "seq", F.sum("step").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("d"))
    got = archive.raw_lap_distance(spark, odd).select("session_id", "seq", F.col("distance").alias("d"))
    joined = got.alias("g").join(want.alias("w"), ["session_id", "seq"], "full_outer")
    diff = joined.where(F.col("g.d").isNull() | F.col("w.d").isNull() | (F.abs(F.col("g.d") - F.col("w.d")) > 1e-6))
    assert got.count() == want.count()
    assert diff.count() == 0


def _rank_error(values, q, got):
    """Distance in ranks between ``got`` and the exact q-quantile (smallest v with >= q*n values <= v)."""
    values = sorted(values)
    n = len(values)
    exact = values[max(0, math.ceil(q * n) - 1)]
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    want_lo, want_hi = bisect.bisect_left(values, exact), bisect.bisect_right(values, exact)
    if lo <= want_hi and want_lo <= hi:
        return 0, n
    return min(abs(lo - want_hi), abs(hi - want_lo)), n


def test_speed_percentiles_are_within_one_percent_of_rank(spark, sf001):
    from pitwall.operators.reports import current_sessions

    got = {r["track_id"]: r for r in archive.approx_speed_percentiles_by_track(spark, sf001).collect()}
    cur = current_sessions(spark.read.parquet(f"{sf001}/sessions.parquet")).select("session_id", "track_id")
    rows = archive.samples(spark, sf001).where(F.col("Speed_kmh").isNotNull()).join(cur, "session_id")
    by_track = {}
    for r in rows.select("track_id", "Speed_kmh").collect():
        by_track.setdefault(r["track_id"], []).append(r["Speed_kmh"])
    assert set(got) == set(by_track)
    for track, values in by_track.items():
        assert got[track]["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            err, n = _rank_error(values, q, got[track][col])
            assert err <= 0.01 * n
