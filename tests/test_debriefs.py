"""Debriefs of made-up sessions, against values worked out by hand or by the jobs they sum up."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.operators import debriefs

SCHEMA = ("session_id long, seq long, Lap int, Time double, Latitude double, Longitude double, "
          "Speed_kmh double, GYXAC double, TC_Intervention int")


def session(number: int, seconds: float) -> list[tuple]:
    """Three laps without GPS; the middle one takes ``seconds``."""
    lap = lambda k, end: [(number, k * 10, k, 0.0, None, None, None, -0.25 * k, 34), (number, k * 10 + 1, k, end, None, None, None, 0.5, 0)]
    return lap(1, 200.0) + lap(2, seconds) + lap(3, 10.0)


def test_bests_of_rider_and_track(spark):
    times = {1: 95.0, 2: 91.5, 3: 93.0, 4: 90.0, 5: 99.0}
    samples = spark.createDataFrame([r for s, t in times.items() for r in session(s, t)], SCHEMA)
    day = lambda n: dt.datetime(2026, 5, n)
    rides = [(1, day(1), 5, 8), (2, day(2), 5, 8), (3, day(2), 5, 8), (4, day(3), 5, None), (5, day(4), 5, 8), (6, day(5), 6, 8), (7, day(6), 5, 8)]
    sessions = spark.createDataFrame(
        [(s, at, track, f"track {track}", rider, None) for s, at, track, rider in rides],
        "session_id long, started_at timestamp, track_id long, track_name string, rider_id long, rider_name string")
    got = {r["session_id"]: r for r in debriefs.session_debriefs(samples, sessions).collect()}
    assert {s: r["duration"] for s, r in got.items()} == times | {6: None, 7: None}
    assert {s: r["rider_best"] for s, r in got.items()} == {1: None, 2: 95.0, 3: 95.0, 4: None, 5: 91.5, 6: None, 7: 91.5}
    assert {s: r["track_best"] for s, r in got.items()} == {s: None if s == 6 else 90.0 for s in got}
    assert [got[1][c] for c in ("best_lap", "ideal", "mean_speed", "max_decel", "tc_count")] == [2, None, None, 0.5, 1]
    assert [got[6][c] for c in ("best_lap", "max_decel", "tc_count")] == [None] * 3
