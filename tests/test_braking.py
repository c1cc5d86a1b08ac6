"""Brakes of two laps side by side, against a plain search over made-up laps on the equator."""

from __future__ import annotations

import math
import random

import pytest

from pitwall.operators import braking, laps

METRES = math.radians(1) * 6378137.0  # of a degree on the equator
SCHEMA = "session_id long, seq long, Lap int, Time double, Latitude double, Longitude double, PBKF double, Speed_kmh double"
Brake = tuple[float, float, float]


def ride(session: int, lap: int, points: list[tuple]) -> list[tuple]:
    """One sample every 100 ms; a point is (metres moved, pressure, speed), with None metres for no fix."""
    rows, at = [], 0.0
    for i, (move, bar, speed) in enumerate(points):
        at += move or 0.0
        fix = (None, None) if move is None else (0.0, 10 + at / METRES)
        rows.append((session, lap * 100_000 + i, lap, 5 + i / 10, *fix, bar, speed))
    return rows


def brakes_of(points: list[tuple]) -> list[Brake]:
    found, at, on = [], 0.0, False
    for move, bar, speed in points:
        if move is None:
            continue
        at += move
        pressed = bar is not None and bar >= 1
        if pressed and on:
            found[-1] = (*found[-1][:2], max(found[-1][2], bar))
        elif pressed:
            found.append((at, speed, bar))
        on = pressed
    return found


def side_by_side(a: list[Brake], b: list[Brake]) -> list[tuple]:
    near = lambda x, others: min(range(len(others)), key=lambda i: (round(abs(others[i][0] - x[0]), 6), i)) if others else None
    to_b, to_a = [near(x, b) for x in a], [near(y, a) for y in b]
    rows = [(x, b[j] if j is not None and to_a[j] == i else None) for i, (x, j) in enumerate(zip(a, to_b))]
    rows += [(None, y) for j, (y, i) in enumerate(zip(b, to_a)) if i is None or to_b[i] != j]
    return sorted(rows, key=lambda r: (r[0] or r[1])[0])


def made_up_lap(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    rest = [(rng.choice([None, 3.0, 5.5, rng.uniform(1, 8)]), rng.choice([None, 0.0, 0.4, 0.9, 1.0, rng.uniform(1, 12)]),
             rng.choice([None, rng.uniform(60, 280)])) for _ in range(n)]
    return [(0.0, 0.0, 100.0), *rest]


def test_brakes_are_matched_with_the_nearest(spark):
    ways = {1: made_up_lap(1, 300), 2: made_up_lap(2, 260), 3: [(0.0, 0.2, 80.0)] + [(4.0, 0.3, 90.0)] * 20,
            4: [(None, 9.0, 100.0)] * 20}
    short = [(0.0, 0.0, 50.0), (5.0, 0.0, 50.0)]
    rows = [r for s, way in ways.items() for lap in (1, 2, 3) for r in ride(s, lap, way if lap == 2 else short)]
    samples = spark.createDataFrame(rows + rows[:200], SCHEMA)
    asked = [(7, 1, 2), (7, 1, 2), (8, 2, 1), (9, 1, 1), (10, 3, 1), (11, 3, 3), (12, 1, 4), (13, 1, 99)]
    requests = spark.createDataFrame(asked, "request_id long, session_a long, session_b long")
    got: dict[int, list] = {}
    for r in sorted(braking.braking_comparison(samples, laps.best_laps_of(samples), requests).collect()):
        got.setdefault(r["request_id"], []).append(r)
    assert got.keys() == {7, 8, 9, 10}
    for request, a, b in {r for r in asked if r[0] in got}:
        want = side_by_side(brakes_of(ways[a]), brakes_of(ways[b]))
        assert [r["brake"] for r in got[request]] == list(range(1, len(want) + 1))
        for r, (x, y) in zip(got[request], want):
            for side, brake in (("a", x), ("b", y)):
                mine = [r[f"{c}_{side}"] for c in ("start", "speed", "peak")]
                assert mine == ([None] * 3 if brake is None else [v if v is None else pytest.approx(v, abs=1e-4) for v in brake])
            assert (r["later_m"] is None) == (x is None or y is None)
    assert {r["later_m"] for r in got[9]} == {0.0}
    assert all(r["start_a"] is None for r in got[10])
