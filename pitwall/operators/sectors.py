"""Where along a lap time passes: sector times, and the time gap between two laps.

A lap's samples with a GPS fix are averaged per 100 ms bucket into points.
Distance runs from point to point, so it never falls, and the step that first
reaches a mark (a multiple of some length) is unique.  Each step therefore
gives the marks it passes, and no task needs a whole lap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.channels import ANTI_JERK_CODE, TC_CODE
from pitwall.functions.geo import has_fix
from pitwall.operators.compare import distinct_requests
from pitwall.operators.laps import best_laps_by_duration, lap_extremes, with_interior
from pitwall.operators.scan import ordered_scan
from pitwall.operators.signals import resample_from_starts, segment_steps
from pitwall.session import materialize
from pitwall.sources.tables import nan_as_null, with_lap_key

SECTOR_M = 200.0
GRID_M = 10.0
LAP = ["session_id", "lap_no"]


def lap_points(telemetry: DataFrame, name: str, codes: Sequence[str] = (), means: Sequence[str] = ()) -> DataFrame:
    """Points of every lap, written once: session_id, lap_no, bucket, t (mean Time of its fixes), distance, channels.

    Stored copies of a sample count once.  Buckets start at the lap's least Time,
    with or without a fix.  A column in ``codes`` has the bucket's largest value and
    one in ``means`` its mean, also from samples without a fix.
    """
    channels = [*codes, *means]
    rows = with_lap_key(nan_as_null(
        telemetry.select("session_id", "seq", "Lap", "Time", "Latitude", "Longitude", *channels)))
    starts = materialize(rows.groupBy(*LAP).agg(F.min("Time").alias("_t0")), f"{name}/starts")
    fix = has_fix(F.col("Latitude"), F.col("Longitude"))
    useful = fix
    for channel in channels:
        useful = useful | F.col(channel).isNotNull()
    places = {"t": "Time", "Latitude": "Latitude", "Longitude": "Longitude"}
    fixes = rows.where(useful).withColumns({to: F.when(fix, F.col(c)) for to, c in places.items()}).join(starts, LAP)
    points = resample_from_starts(
        fixes, ["session_id"], "lap_no", "seq", signals=[*places, *channels], dedupe=True, rules=dict.fromkeys(codes, "max"),
        n_rows=telemetry.count())
    points = materialize(points.where("t is not null"), f"{name}/points")
    along = segment_steps(points, LAP, "bucket", running_name="distance")
    return materialize(along.select(*LAP, "bucket", "t", "distance", *channels), f"{name}/distances")


def passed_marks(points: DataFrame, every: float) -> DataFrame:
    """When each lap first reaches every multiple of ``every`` metres: session_id, lap_no, mark (from 1), t."""
    steps = ordered_scan(points, LAP, "bucket", previous=["t", "distance"])
    reached = lambda c: F.floor(F.col(c) / every)
    part = (F.col("mark") * every - F.col("prev_distance")) / (F.col("distance") - F.col("prev_distance"))
    return (
        steps.where(reached("distance") > reached("prev_distance"))
        .withColumn("mark", F.explode(F.sequence(reached("prev_distance") + 1, reached("distance"))))
        .select(*LAP, "mark", (F.col("prev_t") + F.least(part, F.lit(1.0)) * (F.col("t") - F.col("prev_t"))).alias("t"))
    )


def sector_times(telemetry: DataFrame, length: float = SECTOR_M) -> DataFrame:
    """Every lap's time over sectors of ``length`` metres: session_id, Lap, sector, length_m, sector_time.

    The last sector ends at the lap's last point.  A lap that never moves has
    one sector of length 0; a lap without a fix has none.
    """
    points = lap_points(telemetry, "sector_times")
    marks = passed_marks(points, length)
    ends = points.groupBy(*LAP).agg(
        F.min_by("t", "bucket").alias("first"), F.max_by("t", "bucket").alias("last"), F.max("distance").alias("total"))
    sectors = F.greatest(F.ceil(F.col("total") / length), F.lit(1))
    event = lambda sector, start, end, metres: F.struct(
        sector.cast("int").alias("sector"), start.cast("double").alias("start"), end.cast("double").alias("end"),
        metres.cast("double").alias("metres"))
    none = F.lit(None)
    events = marks.select(*LAP, F.explode(F.array(
        event(F.col("mark"), none, F.col("t"), F.lit(length)), event(F.col("mark") + 1, F.col("t"), none, none),
    )).alias("e")).union(ends.select(*LAP, F.explode(F.array(
        event(F.lit(1), F.col("first"), none, none),
        event(sectors, none, F.col("last"), F.col("total") - (sectors - 1) * length),
    )).alias("e")))
    return (
        events.groupBy("session_id", F.col("lap_no").alias("Lap"), "e.sector")
        .agg(F.max("e.metres").alias("length_m"), (F.max("e.end") - F.max("e.start")).alias("sector_time"))
        .where("length_m is not null")
    )


def sector_losses(telemetry: DataFrame, length: float = SECTOR_M) -> DataFrame:
    """Where each session's fastest lap lost time: session_id, sector, best_lap, best_lap_s, fastest_lap, fastest_s, loss.

    Every whole sector of the lap of least duration is set against the session's
    fastest time there.  Only laps between out-lap and in-lap count, and only those
    that begin with a GPS fix, since a late first fix shifts the sectors.
    """
    rows = with_lap_key(nan_as_null(telemetry.select("session_id", "seq", "Lap", "Time", "Latitude", "Longitude")))
    fix = has_fix(F.col("Latitude"), F.col("Longitude"))
    begun = rows.where("Time is not null").groupBy(*LAP).agg(F.min_by(fix, F.struct("Time", "seq")).alias("fix")).where("fix")
    counting = with_interior(lap_extremes(telemetry)).where("interior").join(begun, LAP).select(
        "session_id", F.col("lap_no").alias("Lap"))
    lap = ["session_id", "Lap"]
    whole = sector_times(telemetry, length).withColumn("_last", F.max("sector").over(Window.partitionBy(*lap))).where(
        "sector < _last")
    times = materialize(whole.join(counting, lap).select(*lap, "sector", "sector_time"), "sector_losses/times")
    fastest = times.groupBy("session_id", "sector").agg(F.min(F.struct("sector_time", "Lap")).alias("f"))
    best = best_laps_by_duration(telemetry).select("session_id", F.col("best_lap").alias("Lap"))
    return times.join(best, lap).join(fastest, ["session_id", "sector"]).select(
        "session_id", "sector", F.col("Lap").alias("best_lap"), F.col("sector_time").alias("best_lap_s"),
        F.col("f.Lap").alias("fastest_lap"), F.col("f.sector_time").alias("fastest_s"),
        (F.col("sector_time") - F.col("f.sector_time")).alias("loss"))


def tc_hotspots(telemetry: DataFrame, current: DataFrame, length: float = SECTOR_M) -> DataFrame:
    """How often traction control and anti-jerk control act in each sector of each track.

    One row per track and sector ridden between out-lap and in-lap: n_laps, n_points,
    tc_points, antijerk_points and tc_share.  Points are reduced to one row per lap
    and sector first, so a busy track sends little to its own task.
    """
    points = lap_points(telemetry, "tc_hotspots", ["TC_Intervention"])
    racing = materialize(with_interior(lap_extremes(telemetry)).where("interior").select(*LAP), "tc_hotspots/laps")
    acts = lambda code: F.count(F.when(F.col("TC_Intervention") == code, 1))
    per_lap = points.join(racing, LAP).groupBy(*LAP, (F.floor(F.col("distance") / length) + 1).cast("int").alias("sector")).agg(
        F.count("*").alias("n_points"), acts(TC_CODE).alias("tc_points"), acts(ANTI_JERK_CODE).alias("antijerk_points"))
    sums = [F.sum(c).alias(c) for c in ("n_points", "tc_points", "antijerk_points")]
    return (
        per_lap.join(current.select("session_id", "track_id"), "session_id")
        .groupBy("track_id", "sector").agg(F.count("*").alias("n_laps"), *sums)
        .withColumn("tc_share", F.col("tc_points") / F.col("n_points"))
    )


def requested_laps(telemetry: DataFrame, best: DataFrame, requests: DataFrame) -> DataFrame:
    """The samples of the best laps of all sessions that some request names, each lap once."""
    sessions = requests.select(F.explode(F.array("session_a", "session_b")).alias("session_id")).distinct()
    laps = best.select("session_id", F.col("best_lap").alias("_best")).join(sessions, "session_id", "left_semi")
    return telemetry.join(laps, "session_id").where(F.coalesce("Lap", F.lit(0)) == F.col("_best")).drop("_best")


def lap_time_delta(telemetry: DataFrame, best: DataFrame, requests: DataFrame, every: float = GRID_M) -> DataFrame:
    """Time of B's best lap against A's along the lap: request_id, distance_m, time_a, time_b, delta.

    Marks lie ``every`` metres apart, from 0 to the end of the lap that ends
    first.  Only best laps of requested sessions are measured, each once.
    """
    asked = distinct_requests(requests).select("request_id", "session_a", "session_b")
    points = lap_points(requested_laps(telemetry, best, asked), "lap_time_delta")
    starts = points.groupBy("session_id").agg(F.min_by("t", "bucket").alias("t0"))
    times = materialize(
        passed_marks(points, every).join(starts, "session_id").select("session_id", "mark", (F.col("t") - F.col("t0")).alias("time"))
        .union(starts.select("session_id", F.lit(0).cast("long"), F.lit(0.0))),
        "lap_time_delta/times",
    )
    side = lambda s: times.select(F.col("session_id").alias(f"session_{s}"), "mark", F.col("time").alias(f"time_{s}"))
    return (
        asked.join(side("a"), "session_a").join(side("b"), ["session_b", "mark"])
        .select("request_id", (F.col("mark") * every).alias("distance_m"), "time_a", "time_b",
                (F.col("time_b") - F.col("time_a")).alias("delta"))
    )
