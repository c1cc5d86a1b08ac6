"""Sector times and gaps between laps, against a plain walk along made-up laps on the equator."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pitwall.operators import laps, reports, sectors
from pitwall.operators.scan import Running, ordered_scan

SCHEMA = "session_id long, seq long, Lap int, Time double, Latitude double, Longitude double"
METRES = math.radians(1) * 6378137.0  # of a degree on the equator


def ride(session: int, lap: int | None, moves: list[float], start: float = 5.0) -> list[tuple]:
    """One sample every 100 ms, each ``moves`` metres after the one before; None is a sample without a fix."""
    rows, at = [], 0.0
    for i, move in enumerate(moves):
        at += move or 0.0
        lon = None if move is None else 10 + at / METRES
        rows.append((session, (lap or 0) * 1_000_000_000 + i * 1_000_000, lap, start + i / 10, None if lon is None else 0.0, lon))
    return rows


def reached(moves: list[float], every: float) -> tuple[list[float], float, float]:
    """Seconds from the first fix until each multiple of ``every``, the last distance and the last fix's time."""
    points, at = [], 0.0
    for i, move in enumerate(moves):
        if move is not None:
            at += move
            points.append((i / 10, at))
    t0, d0 = points[0]
    points = [(t - t0, d - d0) for t, d in points]
    times, mark = [], every
    for (t, d), (u, e) in zip(points, points[1:]):
        while e >= mark > d:
            times.append(t + (mark - d) / (e - d) * (u - t))
            mark += every
    return times, points[-1][1], points[-1][0]


def moves(seed: int, n: int) -> list[float]:
    rng = random.Random(seed)
    return [0.0] + [rng.choice([0.0, None, rng.uniform(1, 9), rng.uniform(1, 9), 450.3]) for _ in range(n)] + [3.0]


def test_sector_times_follow_the_lap(spark):
    ways = {(1, 1): moves(1, 400), (1, 2): moves(2, 90), (2, None): [0.0, 0.0, 0.0]}
    rows = [r for (s, lap), way in ways.items() for r in ride(s, lap, way)]
    rows += rows[:50] + ride(3, 1, [None, None])
    got = {}
    for r in sectors.sector_times(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault((r["session_id"], r["Lap"]), {})[r["sector"]] = (r["length_m"], r["sector_time"])
    assert got.keys() == {(1, 1), (1, 2), (2, 0)}
    for (s, lap), way in ways.items():
        times, total, last = reached(way, 200.0)
        want = [b - a for a, b in zip([0.0, *times], [*times, last])]
        mine = got[s, lap or 0]
        assert sorted(mine) == list(range(1, len(want) + 1))
        assert [mine[n][1] for n in sorted(mine)] == pytest.approx(want, abs=1e-5)
        assert sum(x for x, _ in mine.values()) == pytest.approx(total, abs=1e-3)


def test_sector_losses_compare_with_the_best_sectors(spark):
    slow, quick = [0.0] + [5.0] * 100, [0.0] + [8.0] * 30 + [4.0] * 65
    late = [None] + [9.0] * 60  # fastest everywhere, but its sectors begin at an unknown place
    ways = {1: [0.0, 5.0], 2: slow, 3: quick, 4: [*late, *[None] * 60], 5: [0.0, 5.0]}
    rows = [r for lap, way in ways.items() for r in ride(1, lap, way)]
    got = {r["sector"]: r for r in sectors.sector_losses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {(r["best_lap"], r["fastest_lap"]) for r in got.values()} == {(3, 3), (3, 2)}
    assert sorted(got) == [1, 2] and got[1]["loss"] == 0
    mine, theirs = reached(quick, 200.0)[0], reached(slow, 200.0)[0]
    assert got[2]["loss"] == pytest.approx((mine[1] - mine[0]) - (theirs[1] - theirs[0]), abs=1e-5)


def test_tc_hotspots_count_points_and_laps(spark):
    rows = [(*r, 34 if i % 50 == 7 else 81 if i % 50 == 9 else None)
            for lap in (1, 2, 3, 4) for i, r in enumerate(ride(1, lap, [0.0] + [7.0] * 49))]
    samples = spark.createDataFrame(rows + rows[60:70], f"{SCHEMA}, TC_Intervention int")
    current = spark.createDataFrame([(1, 5), (2, 5)], "session_id long, track_id long")
    got = sorted(tuple(r) for r in sectors.tc_hotspots(samples, current).collect())
    assert got == [(5, 1, 2, 58, 2, 2, 2 / 58), (5, 2, 2, 42, 0, 0, 0.0)]


def test_track_records_rank_across_steps(spark):
    rng = random.Random(9)
    times = [(i, 1, rng.choice([61.001, 61.002, 61.5, 70.0, rng.uniform(60, 90)])) for i in range(300)]
    best = spark.createDataFrame(times, "session_id long, best_lap int, lap_time double")
    current = spark.range(300).selectExpr("id AS session_id", "id % 2 AS track_id", "id AS rider_id", "id AS bike_id")
    got = {r["session_id"]: r["rank"] for r in reports.track_lap_records(best, current).collect()}
    for track in (0, 1):
        order = sorted((t, i) for i, _, t in times if i % 2 == track)
        assert [got[i] for _, i in order] == list(range(1, len(order) + 1))


def test_lap_time_delta_compares_at_equal_distance(spark):
    ways = {1: moves(3, 120), 2: moves(4, 150)}
    rows = [r for s, way in ways.items() for lap in (1, 2, 3) for r in ride(s, lap, way if lap == 2 else [0.0, 5.0])]
    samples = spark.createDataFrame(rows, SCHEMA)
    asked = spark.createDataFrame([(7, 1, 2), (7, 1, 2), (8, 2, 1), (9, 1, 1), (10, 1, 99)], "request_id long, session_a long, session_b long")
    found = sectors.lap_time_delta(samples, laps.best_laps_of(samples), asked).collect()
    got = {(r["request_id"], round(r["distance_m"])): r["delta"] for r in found}
    assert len(got) == len(found) and {k for k, _ in got} == {7, 8, 9}
    a, b = ([0.0, *reached(ways[s], 10.0)[0]] for s in (1, 2))
    want = [y - x for x, y in zip(a, b)]
    assert [got[7, 10 * i] for i in range(len(want))] == pytest.approx(want, abs=1e-5)
    assert all(got[8, g] == -d for (k, g), d in got.items() if k == 7)
    assert all(d == 0 for (k, _), d in got.items() if k == 9)


def test_fastest_lap_by_duration_of_a_clock_that_never_restarts(spark):
    times = {1: (0, 90), 2: (90, 185), 3: (185, 275.5), 4: (275.5, 371)}
    rows = [(1, i, lap, float(t), None, None) for i, (lap, t) in enumerate((k, t) for k, v in times.items() for t in v)]
    best = laps.best_laps_by_duration(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in best] == [(1, 3, 90.5, 4)]


def test_running_sums_never_fall_at_block_borders(spark):
    rng = random.Random(5)
    rows = [(1, i, rng.choice([0.0, 0.0, rng.uniform(0, 7)])) for i in range(6000)]
    scanned = ordered_scan(
        spark.createDataFrame(rows, "k int, at long, step double"), ["k"], "at",
        running=[Running("total", "sum", F.col("step"))], block_bits=3)
    totals = [r["total"] for r in scanned.orderBy("at").collect()]
    assert all(a <= b for a, b in zip(totals, totals[1:]))
    assert totals[-1] == pytest.approx(sum(s for *_, s in rows))
