"""The stored table of processed laps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.channels import SIGNALS
from pitwall.operators import events, signals
from pitwall.plans import archive, lapstore
from pitwall.sources.tables import nan_as_null, with_lap_key

KEY = ["session_id", "lap_no", "pos"]


def values(rows):
    numbers = [F.round(c, 6) for c in ("Time", "Distance", *SIGNALS)]
    return sorted(map(repr, rows.select(*KEY, *numbers, "gps").collect()))


def directly(telemetry, fill=True):
    return signals.processed_laps(with_lap_key(nan_as_null(telemetry)), lap="lap_no", fill=fill, dedupe=True)


def test_store_equals_processing_and_keeps_unfilled_rows(spark, odd):
    raw = archive.telemetry(spark, odd)
    for fill in (True, False):
        assert values(archive.processed(spark, odd, fill)) == values(directly(raw, fill)) != []


def test_only_changed_sessions_are_processed_again(spark, sf001, tmp_path):
    root = str(tmp_path / "laps")
    raw = archive.telemetry(spark, sf001)
    first, second, third = (r[0] for r in raw.select("session_id").distinct().orderBy("session_id").limit(3).collect())
    late = (F.col("session_id") == second) & (F.col("seq") % 3 == 0)
    early = raw.where(~late & (F.col("session_id") != third))
    n_sessions = early.select("session_id").distinct().count()
    assert lapstore.refresh(early, root) == n_sessions
    assert lapstore.refresh(early.union(early.where(F.col("session_id") == first)), root) == 0  # copies change nothing
    assert lapstore.refresh(raw, root) == 2
    rows = lapstore.read(spark, root)
    assert values(rows) == values(directly(raw))
    numbers = {r[0]: r[1] for r in rows.select("session_id", "refresh").distinct().collect()}
    assert numbers.pop(second) == numbers.pop(third) == 3 and set(numbers.values()) == {1}
    written = spark.read.parquet(f"{root}/laps").select("session_id", "laps_run").distinct()
    assert written.count() == n_sessions + 2  # each run holds the changed sessions only
    assert lapstore.refresh(raw.where(F.col("session_id") != first), root) == 1
    assert lapstore.read(spark, root).where(F.col("session_id") == first).isEmpty()


def test_jobs_read_the_store_without_samples(spark, sf0001):
    archive.processed(spark, sf0001)
    for job in (archive.tc_events, archive.lap_feature_table, archive.distance_markers):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "telemetry.parquet" not in plan and "processed_laps" in plan


def test_air_fuel_ratio_follows_the_sessions_sensor(spark, odd):
    raw = nan_as_null(archive.telemetry(spark, odd))
    want = events.with_afr(directly(raw), events.lambda_groups(raw, ["session_id"]), ["session_id"])
    got = archive.effective_afr(spark, odd).withColumnRenamed("Lap", "lap_no")
    rounded = lambda rows: sorted(map(repr, rows.select(*KEY, F.round("afr", 6)).collect()))
    assert rounded(got) == rounded(want) != []


def test_an_empty_archive_has_no_laps(spark, sf0001, tmp_path):
    root = str(tmp_path / "laps")
    lapstore.refresh(archive.telemetry(spark, sf0001).where("false"), root, "v1")
    assert lapstore.read(spark, root).count() == 0
    assert lapstore.refreshes(spark, root)[0] == 1 and lapstore.refreshes(spark, root)[1].endswith("-v1")


@pytest.mark.parametrize("name", ["process_laps", "peak_lean"])
def test_a_second_run_gives_the_same_rows(spark, sf0001, name):
    once, again = (sorted(map(repr, getattr(archive, name)(spark, sf0001).collect())) for _ in range(2))
    assert once == again != []
