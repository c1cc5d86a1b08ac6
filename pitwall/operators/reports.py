"""Archive-wide reports: session metadata, lap records, personal bests, quantiles, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pitwall.functions.geo import valid_latitude
from pitwall.functions.numbers import strip_space
from pitwall.session import materialize

# Allowed rank error of approximate quantiles is 1% of n; this accuracy keeps
# the sketch's error at 1/10000 of n.
QUANTILE_ACCURACY = 10000


def current_sessions(sessions: DataFrame) -> DataFrame:
    """The latest version (by updated_at) of each session, all columns unchanged.

    Versions with equal (session_id, updated_at) are copies, so the choice is
    unique.  The reduction is an aggregate with map-side partial results, so
    a session with many versions never gathers them in one place.
    """
    cols = sessions.columns
    latest = sessions.groupBy("session_id").agg(
        F.max_by(F.struct(*[c for c in cols if c != "session_id"]), "updated_at").alias("v")
    )
    return latest.select("session_id", *[F.col(f"v.{c}").alias(c) for c in cols if c != "session_id"])


def sessions_enriched(current: DataFrame, bikes: DataFrame, riders: DataFrame, tracks: DataFrame) -> DataFrame:
    """Current sessions with bike, rider and track details; missing dimensions give nulls.

    The dimension tables are small and fixed in size; the planner broadcasts
    them after checking their size.
    """
    return (
        current.join(bikes.select("bike_id", "team", "model"), "bike_id", "left")
        .join(riders.select("rider_id", "display_name"), "rider_id", "left")
        .join(tracks.select("track_id", "track_name"), "track_id", "left")
        .select(
            "session_id",
            "started_at",
            F.lower(strip_space("kind")).alias("kind_norm"),
            "track_id",
            "track_name",
            "rider_id",
            strip_space("display_name").alias("rider_name"),
            "bike_id",
            "team",
            "model",
        )
    )


def track_lap_records(best: DataFrame, current: DataFrame) -> DataFrame:
    """Best laps ranked per track by lap time, ties to the lower session_id.

    Laps are ranked within hundredths of a second, then moved up by the number of
    faster laps, so no task sorts a whole track.  The best laps are written first,
    as they are read twice.
    """
    rows = materialize(
        best.join(current.select("session_id", "track_id", "rider_id", "bike_id"), "session_id")
        .withColumn("step", F.floor(F.col("lap_time") * 100)),
        "track_lap_records",
    )
    step = ["track_id", "step"]
    faster = Window.partitionBy("track_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    ahead = rows.groupBy(*step).agg(F.count("*").alias("n")).select(*step, F.coalesce(F.sum("n").over(faster), F.lit(0)).alias("ahead"))
    own = F.row_number().over(Window.partitionBy(*step).orderBy("lap_time", "session_id"))
    return rows.withColumn("own", own).join(ahead, step).select(
        "track_id", "session_id", "rider_id", "bike_id", "best_lap", "lap_time",
        (F.col("own") + F.col("ahead")).cast("int").alias("rank"),
    )


def _best_per(rows: DataFrame, keys) -> DataFrame:
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.min(F.struct("lap_time", "session_id")).alias("b"),
    )
    return agg.select(*keys, "n_sessions", F.col("b.lap_time").alias("best_time"), F.col("b.session_id").alias("best_session"))


def rider_track_bests(best: DataFrame, current: DataFrame) -> DataFrame:
    rows = best.join(current.select("session_id", "rider_id", "track_id"), "session_id").where(
        F.col("rider_id").isNotNull()
    )
    return _best_per(rows, ["rider_id", "track_id"])


def monthly_track_bests(best: DataFrame, current: DataFrame) -> DataFrame:
    # The UTC calendar day from epoch seconds, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("started_at")) / 86400).cast("int"))
    rows = best.join(current.select("session_id", "track_id", "started_at"), "session_id").withColumn(
        "month", F.trunc(utc_day, "month")
    )
    return _best_per(rows, ["track_id", "month"])


def lap_time_quantiles_by_track(interior: DataFrame, current: DataFrame) -> DataFrame:
    """Median and 90th percentile of competitive lap times per track (mergeable sketch)."""
    rows = interior.where(F.col("lap_time").isNotNull()).join(
        current.select("session_id", "track_id"), "session_id"
    )
    q = F.percentile_approx("lap_time", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("track_id").agg(F.count(F.lit(1)).alias("n_laps"), q.alias("q")).select(
        "track_id", "n_laps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def speed_percentiles_by_track(samples: DataFrame, current: DataFrame) -> DataFrame:
    """Speed percentiles over every sample logged at each track (mergeable sketch)."""
    rows = samples.where(F.col("Speed_kmh").isNotNull()).select("session_id", "Speed_kmh").join(
        current.select("session_id", "track_id"), "session_id"
    )
    q = F.percentile_approx("Speed_kmh", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "track_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def telemetry_quality(telemetry: DataFrame) -> DataFrame:
    """Per session: stored rows, distinct samples and the defects of those samples.

    First reduced to one row per sample (copies collapse map-side), then per session.
    """
    doubles = [f.name for f in telemetry.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    lat, lon, t = F.col("Latitude"), F.col("Longitude"), F.col("Time")
    nan_cells = sum((F.isnan(c).cast("int") for c in doubles), F.lit(0))
    per_sample = telemetry.groupBy("session_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max((t.isNull() | F.isnan(t)).cast("int")).alias("null_time"),
        F.max(nan_cells).alias("nan_cells"),
        F.max((lat.isNull() | lon.isNull()).cast("int")).alias("no_coords"),
        F.max(F.coalesce((lat == 0) & (lon == 0), F.lit(False)).cast("int")).alias("zero_coords"),
        F.max(F.coalesce(~valid_latitude(lat) & ~F.isnan(lat), F.lit(False)).cast("int")).alias("bad_latitude"),
        F.max(F.col("Lap").isNull().cast("int")).alias("null_lap"),
    )
    s = per_sample.groupBy("session_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_samples"),
        *[F.sum(c).cast("long").alias(c) for c in ("null_time", "nan_cells", "no_coords", "zero_coords", "bad_latitude", "null_lap")],
    )
    return s.select(
        "session_id", "n_rows", "n_samples", (F.col("n_rows") - F.col("n_samples")).alias("repeated_rows"),
        "null_time", "nan_cells", "no_coords", "zero_coords", "bad_latitude", "null_lap",
    )
