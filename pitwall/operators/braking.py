"""Where two laps brake: each brake of lap A beside the brake of lap B that belongs to it.

A brake is an unbroken run of a lap's points with pressure on the front brake.
Laps are reduced to their brakes before requests join them, so a lap that many
requests name is read once and a request handles a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.compare import distinct_requests, request_sides
from pitwall.operators.scan import Running, ordered_scan
from pitwall.operators.sectors import LAP, lap_points, requested_laps
from pitwall.session import materialize

BRAKING_BAR = 1.0


def brakes(points: DataFrame, pressure: float = BRAKING_BAR) -> DataFrame:
    """Brakes of every lap: session_id, lap_no, n (in order), start (metres), speed (on arrival), peak (bar).

    ``points`` are those of :func:`lap_points` with PBKF and Speed_kmh.  A point
    without a pressure ends a brake.
    """
    pressed = lambda c: F.coalesce(F.col(c) >= pressure, F.lit(False))
    begins = (pressed("PBKF") & ~pressed("prev_PBKF")).cast("long")
    runs = ordered_scan(points, LAP, "bucket", previous=["PBKF"], running=[Running("n", "sum", begins)])
    speed = F.min_by(F.struct("Speed_kmh"), "bucket")["Speed_kmh"]
    return runs.where(pressed("PBKF")).groupBy(*LAP, "n").agg(
        F.min("distance").alias("start"), speed.alias("speed"), F.max("PBKF").alias("peak"))


def _nearest(side: str) -> Column:
    """The number of the brake of ``side`` that starts nearest to the row's, the earlier one of two equally near."""
    request = Window.partitionBy("request_id").orderBy("start")
    # Of brakes that start at one place (a standing bike), only the first can be nearest.
    other = F.when((F.col("side") == side) & F.col("first"), F.struct("start", "n"))
    before = F.max(other).over(request.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(other).over(request.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    later = before.isNull() | (after["start"] - F.col("start") < F.col("start") - before["start"])
    return F.when(after.isNotNull() & later, after["n"]).otherwise(before["n"])


def braking_comparison(
    telemetry: DataFrame, best: DataFrame, requests: DataFrame, pressure: float = BRAKING_BAR
) -> DataFrame:
    """Brakes of both best laps of every request, side by side.

    Returns request_id, brake (from 1 along the lap), start_a, start_b, later_m
    (above 0 where B brakes later), speed_a, speed_b, peak_a and peak_b.  Two
    brakes belong together if each starts nearest to the other; a brake without
    such a partner has a row of its own.  Requests where a session has no best lap,
    or one without a GPS fix, give no rows.
    """
    asked = distinct_requests(requests)
    points = lap_points(requested_laps(telemetry, best, asked), "braking_comparison", means=["PBKF", "Speed_kmh"])
    place = Window.partitionBy(*LAP, "start").orderBy("n")
    found = brakes(points, pressure).withColumn("first", F.row_number().over(place) == 1)
    measured = points.select("session_id").distinct()
    complete = (
        request_sides(asked).join(measured, "session_id").groupBy("request_id").agg(F.count("*").alias("sides")).where("sides = 2")
    )
    rows = request_sides(asked).join(complete, "request_id", "left_semi").join(found, "session_id")
    near = rows.withColumn("near", F.when(F.col("side") == "A", _nearest("B")).otherwise(_nearest("A")))
    near = materialize(near.select("request_id", "side", "n", "near", "start", "speed", "peak"), "braking_comparison/nearest")
    a, b = (near.where(F.col("side") == side).alias(side) for side in "AB")
    each_other = (
        (F.col("A.request_id") == F.col("B.request_id")) & (F.col("A.near") == F.col("B.n")) & (F.col("B.near") == F.col("A.n"))
    )
    along = Window.partitionBy("request_id").orderBy(F.coalesce("start_a", "start_b"), F.col("_a").asc_nulls_last(), "_b")
    return (
        a.join(b, each_other, "full_outer")
        .select(
            F.coalesce("A.request_id", "B.request_id").alias("request_id"), F.col("A.n").alias("_a"), F.col("B.n").alias("_b"),
            *(F.col(f"{side}.{c}").alias(f"{c}_{side.lower()}") for c in ("start", "speed", "peak") for side in "AB"))
        .select(
            "request_id", F.row_number().over(along).alias("brake"), "start_a", "start_b",
            (F.col("start_b") - F.col("start_a")).alias("later_m"), "speed_a", "speed_b", "peak_a", "peak_b")
    )
