"""Small hand-built cases with known answers for each operator."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StructField, StructType,
)

from pitwall.channels import SIGNALS
from pitwall.functions.geo import geodesic_m
from pitwall.functions.numbers import fixed
from pitwall.operators import events, laps, segments, signals

SAMPLE_SCHEMA = StructType(
    [StructField("session_id", LongType()), StructField("seq", LongType()), StructField("Time", DoubleType()),
     StructField("Lap", IntegerType())]
    + [StructField(c, IntegerType() if c in ("Gear_Position", "TC_Intervention") else DoubleType()) for c in SIGNALS]
)


def samples(spark, rows, session_id=1):
    """Rows of dicts (seq taken from position) into the sample schema, absent channels null."""
    data = []
    for i, r in enumerate(rows):
        full = {"session_id": session_id, "seq": i + 1, "Time": None, "Lap": None}
        full.update({c: None for c in SIGNALS})
        full.update(r)
        data.append(tuple(
            float(full[f.name]) if isinstance(f.dataType, DoubleType) and full[f.name] is not None else full[f.name]
            for f in SAMPLE_SCHEMA.fields
        ))
    return spark.createDataFrame(data, SAMPLE_SCHEMA)


def lap_rows(spark, lap_maxima, session_id=1):
    """Two samples per lap: Time 0 and the lap's largest Time."""
    rows = []
    for lap, t in lap_maxima:
        rows += [{"Lap": lap, "Time": 0.0}, {"Lap": lap, "Time": t}]
    return samples(spark, rows, session_id)


# ---------------------------------------------------------------- conversion


def export_lines(spark, header, data):
    lines = [f"preamble {i}" for i in range(1, 7)] + [header] + data
    return spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no bigint, line string"
    )


# ---------------------------------------------------------------- best laps


def best_of(df):
    return [(r["best_lap"], r["lap_time"]) for r in laps.best_laps_of(df).collect()]


def test_best_lap(spark):
    assert best_of(lap_rows(spark, [(1, 50), (2, 92.5), (3, 91.25), (4, 93), (5, 40)])) == [(3, 91.25)]


def test_tie_goes_to_lower_lap(spark):
    assert best_of(lap_rows(spark, [(1, 50), (2, 91), (3, 91), (4, 40)])) == [(2, 91.0)]


def test_laps_order_as_numbers(spark):
    assert best_of(lap_rows(spark, [(9, 10), (10, 20), (11, 5)])) == [(10, 20.0)]


def test_too_few_laps(spark):
    assert best_of(lap_rows(spark, [(1, 50), (2, 60)])) == []


def test_missing_time_disqualifies_lap(spark):
    rows = []
    for lap, t in [(1, 50), (2, 92.5), (3, 91.25), (4, 93), (5, 40)]:
        rows += [{"Lap": lap, "Time": 0.0}, {"Lap": lap, "Time": t}]
    rows.append({"Lap": 3, "Time": None})
    assert best_of(samples(spark, rows)) == [(2, 92.5)]


def test_blank_lap_counts_as_zero(spark):
    assert best_of(lap_rows(spark, [(None, 1), (1, 50), (2, 91), (3, 40)])) == [(1, 50.0)]


def test_copies_count_once(spark):
    df = lap_rows(spark, [(1, 50), (2, 92.5), (3, 91.25), (4, 93)])
    doubled = df.unionByName(df)
    assert best_of(doubled) == [(3, 91.25)]
    counts = {r["Lap"]: r["n_samples"] for r in laps.lap_times(doubled).collect()}
    assert counts == {1: 2, 2: 2, 3: 2, 4: 2}


# ---------------------------------------------------------------- splitting


def seg_of(spark, times, max_segments):
    df = samples(spark, [{"Time": t} for t in times])
    s = segments.segments(df.select("session_id", "seq", "Time"), max_segments=max_segments)
    return [r["segment"] for r in s.orderBy("seq").collect()]


def test_split_on_first_reset(spark):
    assert seg_of(spark, [0, 1, 1, 0, 1, 0, 1], 2) == [1, 1, 1, 2, 2, 2, 2]
    assert seg_of(spark, [0, 1, 1, 0, 1, 0, 1], None) == [1, 1, 1, 2, 2, 3, 3]


def test_missing_time_hides_reset(spark):
    assert seg_of(spark, [5, None, 0], 2) == [1, 1, 1]


# ---------------------------------------------------------------- resampling and distance


def test_resample_buckets(spark):
    rows = [
        {"Time": 0.03, "Speed_kmh": 100.0, "Gear_Position": 2, "TC_Intervention": 34},
        {"Time": 0.08, "Speed_kmh": 110.0, "Gear_Position": 3, "TC_Intervention": 81},
        {"Time": 0.12, "Speed_kmh": 120.0, "Gear_Position": None, "TC_Intervention": 0},
        {"Time": 0.13, "Speed_kmh": 130.0, "Gear_Position": 4, "TC_Intervention": 0},
        {"Time": 0.35, "Speed_kmh": None, "Gear_Position": 5, "TC_Intervention": 34},
    ]
    df = samples(spark, [dict(r, Lap=1) for r in rows])
    out = signals.resample(df, ["session_id"], "Lap").orderBy("bucket").collect()
    got = [(r["bucket"], round(r["Time"], 9), r["Speed_kmh"], r["Gear_Position"], r["TC_Intervention"]) for r in out]
    assert got == [(0, 0.03, 110.0, 3, 81), (1, 0.13, 130.0, 4, 0), (3, 0.33, None, 5, 34)]


def test_bucket_edge_is_exact(spark):
    df = samples(spark, [{"Lap": 1, "Time": 0.0}, {"Lap": 1, "Time": 0.3}])
    out = signals.resample(df, ["session_id"], "Lap").orderBy("bucket").collect()
    assert [r["bucket"] for r in out] == [0, 3]


def distances(spark, points, fill=True):
    df = samples(spark, [{"Lap": 1, "Latitude": a, "Longitude": b} for a, b in points])
    df = df.withColumnRenamed("seq", "pos")
    if fill:
        df = signals.zero_fill(df)
    out = signals.with_distance(df, ["session_id", "Lap"], "pos").orderBy("pos").collect()
    return [r["Distance"] for r in out]


def test_distance(spark):
    got = distances(spark, [(35, 137), (35.0001, 137), (35.0001, 137.0001)])
    assert got == pytest.approx([0, 11.094058, 20.222863], abs=1e-3)


def test_gps_dropout_is_zero_filled(spark):
    got = distances(spark, [(35, 137), (None, None), (35.0002, 137)])
    steps = [got[0], got[1] - got[0], got[2] - got[1]]
    assert steps == pytest.approx([0, 14111590.63, 0], abs=1e-2)


def test_invalid_latitude_gives_zero_steps(spark):
    assert distances(spark, [(35, 137), (95, 137), (35, 137)]) == [0, 0, 0]


def test_antimeridian(spark):
    df = spark.createDataFrame([(35.0, 179.9999, 35.0, -179.9999)], "a double, b double, c double, d double")
    got = df.select(geodesic_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()[0][0]
    assert got == pytest.approx(18.257634, abs=1e-3)


def test_elapsed_axis_without_gps(spark):
    df = samples(spark, [{"Lap": 1, "Time": t} for t in (2.0, 2.5, 4.0)])
    out = signals.with_elapsed(df, ["session_id", "Lap"], "seq").orderBy("seq").collect()
    assert [r["Distance"] for r in out] == [0.0, 0.5, 2.0]


def test_derived_g(spark):
    pts = [(0, 36), (1, 72), (2, 36), (3, None), (4, 36)]
    df = samples(spark, [{"Lap": 1, "Time": float(t), "Speed_kmh": None if v is None else float(v)} for t, v in pts])
    out = signals.with_derived_g(df, ["session_id", "Lap"], "seq").orderBy("seq").collect()
    assert [r["derived_g"] for r in out] == pytest.approx([0, 1.019716, -1.019716, 0, 0], abs=1e-6)


def test_process_laps_keeps_non_gps_rows(spark):
    df = samples(spark, [{"Lap": 1, "Time": t, "Speed_kmh": 10.0} for t in (2.0, 2.5, 4.0)])
    out = signals.processed_laps(df, lap="Lap").orderBy("pos").collect()
    assert [(r["pos"], r["Distance"], r["gps"]) for r in out] == [(1, 0.0, False), (2, 0.5, False), (3, 2.0, False)]


# ---------------------------------------------------------------- markers and events


def processed_rows(spark, rows):
    df = samples(spark, [dict(r, Lap=1) for r in rows]).withColumnRenamed("seq", "pos")
    return df.withColumn("Distance", F.coalesce(F.col("Time"), F.lit(0.0)))


def test_markers_are_greedy(spark):
    df = processed_rows(spark, [{"Time": d} for d in (0, 150, 210, 405, 410.9, 600, 611)])
    out = events.distance_markers(df, ["session_id", "Lap"]).orderBy("pos").collect()
    assert [int(r["Distance"]) for r in out] == [0, 210, 410, 611]


def test_markers_do_not_depend_on_blocks(spark):
    rng = random.Random(5)
    rows, expected = [], set()
    for lap in range(4):
        distance, last = 0.0, None
        for pos in range(0, 900, 1 + lap):
            distance += rng.choice([0.0, 0.0, 0.5, 30.0, 90.0, 700.0 if pos % 50 == 0 else 7.25])
            rows.append((lap, pos, distance, 1.0, 2.0))
            if last is None or distance >= last + 200:
                last = distance
                expected.add((lap, pos, distance))
    df = spark.createDataFrame(rows, "lap int, pos long, Distance double, Latitude double, Longitude double").repartition(3)
    for bits in (1, 4, 7, 16):
        got = events.distance_markers(df, ["lap"], block_bits=bits).collect()
        assert len(got) == len(expected) and {(r.lap, r.pos, r.Distance) for r in got} == expected


def test_track_line_and_center(spark):
    df = samples(spark, [{"Lap": 1, "Latitude": lat, "Longitude": 10.0 - lat} for lat in (3.0, 1.0, 5.0)])
    df = df.withColumnRenamed("seq", "pos").repartition(3)
    line = events.track_lines(df, ["session_id", "Lap"]).first()
    assert line.n_points == 3 and [(p.Latitude, p.Longitude) for p in line.points] == [(3.0, 7.0), (1.0, 9.0), (5.0, 5.0)]
    center = events.track_center(df, ["session_id", "Lap"]).first()
    assert (center.center_lat, center.center_lon) == (3.0, 7.0)


def test_event_codes(spark):
    df = processed_rows(spark, [{"TC_Intervention": c} for c in (0, 34, 81, 35)])
    assert [r["pos"] for r in events.tc_events(df).collect()] == [2]
    assert [r["pos"] for r in events.anti_jerk_events(df).collect()] == [3]


def test_afr_band_and_lambda(spark):
    df = processed_rows(spark, [{"AFR": a} for a in (12.99, 13.0, 13.9, 13.91)])
    lam = events.lambda_groups(df, ["session_id"])
    got = events.ideal_afr(events.with_afr(df, lam, ["session_id"])).orderBy("pos").collect()
    assert [r["pos"] for r in got] == [2, 3]
    df = processed_rows(spark, [{"LAF1": 0.9, "AFR": 20.0}, {"LAF1": 1.0, "AFR": 13.5}, {"LAF1": None, "AFR": 13.5}])
    lam = events.lambda_groups(df, ["session_id"])
    got = events.ideal_afr(events.with_afr(df, lam, ["session_id"])).collect()
    assert [(r["pos"], round(r["afr"], 2)) for r in got] == [(1, 13.23)]


def test_lean_layers(spark):
    df = processed_rows(spark, [{"Lean_Angle": v} for v in (0.0, 29.0, 30.0, 50.0, 50.0, -5.0, -15.0)])
    deep = events.deep_lean(df, ["session_id", "Lap"]).orderBy("pos").collect()
    assert [r["pos"] for r in deep] == [3, 4, 5, 6, 7]
    peaks = {r["side"]: r["pos"] for r in events.peak_lean(df, ["session_id", "Lap"]).collect()}
    assert peaks == {"right": 4, "left": 7}


def test_summary_means_and_deceleration(spark):
    df = processed_rows(spark, [{"Lean_Angle": 40.0, "GYXAC": 0.2}, {"Lean_Angle": -40.0, "GYXAC": 0.5}])
    df = df.withColumn("gps", F.lit(True))
    stats = events.channel_presence_means(df, ["session_id", "Lap"]).collect()[0]
    assert stats["mean_Lean_Angle"] == 0.0 and -stats["min_GYXAC"] == -0.2
    assert not stats["has_Speed_kmh"]


def test_fixed_decimals(spark):
    df = spark.createDataFrame([(0.125,), (2.675,)], "x double")
    assert [r[0] for r in df.select(fixed("x", 2)).collect()] == ["0.12", "2.67"]


# ---------------------------------------------------------------- comparisons


def test_geodesic_long_step_is_symmetric(spark):
    df = spark.createDataFrame([(35.0, 137.0, 0.0, 0.0)], "a double, b double, c double, d double")
    there, back = df.select(
        geodesic_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")),
        geodesic_m(F.col("c"), F.col("d"), F.col("a"), F.col("b")),
    ).collect()[0]
    assert math.isclose(there, 14111590.63, abs_tol=0.05)
    assert math.isclose(there, back, abs_tol=1e-6)


def fake_model(prompts):
    """A made-up model client for the test: echoes the prompt's last line."""
    return [p.splitlines()[-1] for p in prompts]


def failing_model(prompts):
    raise RuntimeError("made-up outage for the test")


def test_coaching_reports_from_a_model_client(spark):
    from pitwall.operators import coaching

    prompts = spark.createDataFrame([(1, "ask\nline one"), (2, "ask\nline two")], "request_id bigint, prompt string")
    got = sorted(map(tuple, coaching.model_reports(prompts, "tests.test_golden:fake_model").collect()))
    assert got == [(1, "line one", "model", "ok"), (2, "line two", "model", "ok")]
    bad = coaching.model_reports(prompts, "tests.test_golden:failing_model").collect()
    assert all(r["report"] is None and r["status"].startswith("error") for r in bad)


def test_offline_coaching_report(spark):
    from pitwall.operators import coaching

    metrics = spark.createDataFrame(
        [(1, "Speed_kmh", 1, 100.0, 101.5), (1, "max_decel", 2, 1.0, 1.25)],
        "request_id bigint, metric string, ord int, value_a double, value_b double",
    )
    req = spark.createDataFrame([(1, 1, 2, "A", "B")], "request_id bigint, session_a bigint, session_b bigint, label_a string, label_b string")
    text = coaching.offline_reports(metrics, req).collect()[0]["report"]
    assert "- Speed_kmh: B is higher than A (100.00 vs 101.50, difference 1.50)" in text
    assert "- max_decel: B is higher than A" in text and text.endswith("B carried more mean speed than A.")


def test_skipping_missing_fixes_measures_from_the_last_fix(spark):
    pts = [(35.0, 137.0), (None, None), (35.0002, 137.0)]
    df = samples(spark, [{"Lap": 1, "Time": 0.1 * i, "Latitude": a, "Longitude": b} for i, (a, b) in enumerate(pts)])
    out = signals.processed_laps(df, lap="Lap", missing="skip").orderBy("pos").collect()
    assert [r["Distance"] for r in out] == pytest.approx([0, 0, 22.188115], abs=1e-3)
    assert out[1]["Latitude"] is None


def test_derived_g_replaces_the_accelerometer(spark):
    pts = [(0, 36), (1, 72), (2, 36)]
    df = samples(spark, [{"Lap": 1, "Time": float(t), "Speed_kmh": float(v), "GYXAC": 5.0} for t, v in pts])
    out = signals.processed_laps(df, lap="Lap", derive_g=True).orderBy("pos").collect()
    assert [r["GYXAC"] for r in out] == pytest.approx([0, 1.019716, -1.019716], abs=1e-6)


def test_resample_rules(spark):
    rows = [{"Lap": 1, "Time": t, "RPM": v} for t, v in ((0.0, 1.0), (0.05, 3.0))]
    out = signals.resample(samples(spark, rows), ["session_id"], "Lap", rules={"RPM": "max"}).collect()
    assert out[0]["RPM"] == 3.0
