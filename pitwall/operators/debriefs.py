"""Debriefs after a ride: each session's fastest and ideal lap, set against the rider's and the track's bests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.channels import TC_CODE
from pitwall.operators.laps import best_laps_by_duration
from pitwall.operators.scan import Running, ordered_scan
from pitwall.operators.sectors import sector_losses
from pitwall.operators.signals import lap_facts, resample_from_starts, zero_fill
from pitwall.session import materialize
from pitwall.sources.tables import with_lap_key

FIGURES = ["Speed_kmh", "GYXAC", "TC_Intervention"]


def riding_figures(samples: DataFrame, chosen: DataFrame) -> DataFrame:
    """mean_speed, max_decel and tc_count of one lap per session (``chosen``: session_id, best_lap).

    The lap is resampled and filled as processed laps are; no other lap is.
    ``samples`` hold no copies and no NaN.
    """
    rows = with_lap_key(samples)
    lap = ["session_id", "lap_no"]
    facts = lap_facts(rows, ["session_id"], "lap_no", "seq").join(
        chosen.select("session_id", F.col("best_lap").alias("lap_no")), lap)
    rows = rows.select(*lap, "seq", "Time", *FIGURES).join(facts, lap)
    at_10_hz = zero_fill(resample_from_starts(rows.where("gps"), ["session_id"], "lap_no", "seq", signals=FIGURES), FIGURES)
    points = at_10_hz.select("session_id", *FIGURES).union(rows.where("not gps").select("session_id", *FIGURES))
    return points.groupBy("session_id").agg(
        F.avg("Speed_kmh").alias("mean_speed"), (-F.min("GYXAC")).alias("max_decel"),
        F.count(F.when(F.col("TC_Intervention") == TC_CODE, 1)).alias("tc_count"))


def earlier_bests(rides: DataFrame) -> DataFrame:
    """Per rider, track and start: ``rider_best``, the least duration of the rider's sessions there that started before.

    Sessions are followed in order of their start, in blocks, so a rider with
    very many sessions at one track does not fill a task.
    """
    group = ["rider_id", "track_id"]
    starts = rides.where("rider_id is not null").groupBy(*group, "started_at").agg(F.min("duration").alias("least"))
    starts = materialize(starts.withColumn("at", F.unix_micros("started_at")), "session_debriefs/starts")
    before = Running("rider_best", "min", F.col("least"), inclusive=False)
    return ordered_scan(starts, group, "at", running=[before], gaps=True).select(*group, "started_at", "rider_best")


def session_debriefs(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """One debrief per row of ``sessions``, with or without samples.

    ``ideal`` is the fastest lap's duration less what it lost against the
    session's best sectors.  ``rider_best`` comes from the rider's sessions that
    started earlier at the track, ``track_best`` from all sessions there.
    What cannot be told is null.
    """
    best = materialize(best_laps_by_duration(samples).select("session_id", "best_lap", "duration"), "session_debriefs/best")
    lost = sector_losses(samples).groupBy("session_id").agg(F.sum("loss").alias("lost"))
    rides = materialize(
        sessions.select("session_id", "started_at", "track_id", "track_name", "rider_id", "rider_name")
        .join(best, "session_id", "left"), "session_debriefs/rides")
    tracks = rides.groupBy("track_id").agg(F.min("duration").alias("track_best"))
    return (
        rides.join(lost, "session_id", "left")
        .join(riding_figures(samples, best), "session_id", "left")
        .join(earlier_bests(rides), ["rider_id", "track_id", "started_at"], "left")
        .join(tracks, "track_id", "left")
        .select(
            "session_id", "started_at", "track_name", "rider_name", "best_lap", "duration",
            (F.col("duration") - F.col("lost")).alias("ideal"), "rider_best", "track_best",
            "mean_speed", "max_decel", "tc_count")
    )
