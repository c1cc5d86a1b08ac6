"""Lap times, lap bounds and best laps over the whole sample archive.

A lap is (session_id, lap) where a blank logged lap counts as lap 0.  The
best-lap rules: a lap's time is its largest ``Time`` (the clock at the lap's
end, not a duration) and a lap with any missing time has none; a session
needs three or more distinct laps; its lowest and highest laps (out-lap and
in-lap) never compete; the smallest time wins, ties to the lower lap.

Maximum, minimum and "any missing" are unchanged by repeated copies of a
sample, so best-lap jobs aggregate the raw table directly: each task reduces
its rows to one row per lap before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.numbers import nan_to_null
from pitwall.operators.scan import ordered_scan
from pitwall.sources.tables import clean_samples, with_lap_key

MIN_LAPS = 3


def _time() -> F.Column:
    return nan_to_null(F.col("Time"))


def lap_extremes(telemetry: DataFrame) -> DataFrame:
    """Per lap: ``max_time``, ``min_time`` and ``has_null_time``; copies need no dedupe."""
    t = _time()
    return (
        with_lap_key(telemetry)
        .groupBy("session_id", "lap_no")
        .agg(
            F.max(t).alias("max_time"),
            F.min(t).alias("min_time"),
            F.max(t.isNull()).alias("has_null_time"),
        )
    )


def lap_stats(telemetry: DataFrame) -> DataFrame:
    """Per lap: distinct ``n_samples``, ``max_time``, ``min_time``, ``has_null_time``, ``null_lap``.

    Two-level aggregation: first to one row per sample (which drops copies
    map-side), then to one row per lap.
    """
    t = _time()
    per_sample = (
        with_lap_key(telemetry)
        .groupBy("session_id", "lap_no", "seq")
        .agg(
            F.max(t).alias("t"),
            F.max(t.isNull()).alias("t_null"),
            F.max(F.col("Lap").isNull()).alias("lap_null"),
        )
    )
    return per_sample.groupBy("session_id", "lap_no").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.max("t").alias("max_time"),
        F.min("t").alias("min_time"),
        F.max("t_null").alias("has_null_time"),
        F.sum(F.col("lap_null").cast("long")).alias("null_lap"),
    )


def lap_time() -> F.Column:
    """A lap's time: largest Time, or null if any Time of the lap is missing."""
    return F.when(~F.col("has_null_time"), F.col("max_time"))


def session_bounds(laps: DataFrame) -> DataFrame:
    """Per session: ``first_lap``, ``last_lap``, ``n_laps`` (distinct laps)."""
    return laps.groupBy("session_id").agg(
        F.min("lap_no").alias("first_lap"),
        F.max("lap_no").alias("last_lap"),
        F.count(F.lit(1)).cast("int").alias("n_laps"),
    )


def with_interior(laps: DataFrame, min_laps: int = MIN_LAPS) -> DataFrame:
    """Add session bounds and ``interior``: the lap may compete for best lap.

    The bounds come from a window over the lap table (one row per lap), so the
    samples behind it are read once.
    """
    session = Window.partitionBy("session_id")
    return laps.withColumns({
        "first_lap": F.min("lap_no").over(session),
        "last_lap": F.max("lap_no").over(session),
        "n_laps": F.count(F.lit(1)).over(session).cast("int"),
    }).withColumn(
        "interior",
        (F.col("n_laps") >= min_laps)
        & (F.col("lap_no") > F.col("first_lap"))
        & (F.col("lap_no") < F.col("last_lap")),
    )


def best_laps(laps: DataFrame, min_laps: int = MIN_LAPS) -> DataFrame:
    """One row per session with a best lap: best_lap, lap_time, first_lap, last_lap, n_laps."""
    cand = with_interior(laps, min_laps).withColumn("lap_time", lap_time()).where(
        F.col("interior") & F.col("lap_time").isNotNull()
    )
    best = cand.groupBy("session_id", "first_lap", "last_lap", "n_laps").agg(
        F.min(F.struct("lap_time", "lap_no")).alias("b")
    )
    return best.select(
        "session_id",
        F.col("b.lap_no").alias("best_lap"),
        F.col("b.lap_time").alias("lap_time"),
        "first_lap",
        "last_lap",
        "n_laps",
    )


def best_laps_of(telemetry: DataFrame, min_laps: int = MIN_LAPS) -> DataFrame:
    """Best laps straight from the raw sample table."""
    return best_laps(lap_extremes(telemetry), min_laps)


def best_laps_by_duration(telemetry: DataFrame, min_laps: int = MIN_LAPS) -> DataFrame:
    """Each session's lap with the least duration: best_lap, duration, n_laps.

    A duration is the lap's largest minus its least Time, compared in whole
    milliseconds, so it does not matter whether the clock restarts at each lap.
    """
    ms = F.round(F.col("max_time") * 1000).cast("long") - F.round(F.col("min_time") * 1000).cast("long")
    laps = with_interior(lap_extremes(telemetry), min_laps).where(F.col("interior") & ~F.col("has_null_time"))
    best = laps.groupBy("session_id", "n_laps").agg(F.min(F.struct(ms.alias("ms"), "lap_no")).alias("b"))
    return best.select("session_id", F.col("b.lap_no").alias("best_lap"), (F.col("b.ms") / 1000).alias("duration"), "n_laps")


def lap_times(telemetry: DataFrame) -> DataFrame:
    laps = lap_stats(telemetry)
    return laps.select(
        "session_id", F.col("lap_no").alias("Lap"), "n_samples", lap_time().alias("lap_time")
    )


def lap_durations(telemetry: DataFrame) -> DataFrame:
    laps = lap_stats(telemetry)
    return laps.select(
        "session_id",
        F.col("lap_no").alias("Lap"),
        "n_samples",
        F.when(~F.col("has_null_time"), F.col("max_time") - F.col("min_time")).alias("duration"),
    )


def lap_bounds(telemetry: DataFrame, min_laps: int = MIN_LAPS) -> DataFrame:
    b = session_bounds(lap_extremes(telemetry))
    return b.select("session_id", "first_lap", "last_lap", "n_laps", (F.col("n_laps") >= min_laps).alias("eligible"))


def interior_laps(telemetry: DataFrame, min_laps: int = MIN_LAPS) -> DataFrame:
    laps = lap_extremes(telemetry)
    return (
        with_interior(laps, min_laps)
        .where("interior")
        .select("session_id", F.col("lap_no").alias("Lap"), lap_time().alias("lap_time"))
    )


def session_lap_table(telemetry: DataFrame, min_laps: int = MIN_LAPS) -> DataFrame:
    """Every lap with its time, whether it competes, its rank among competing laps, and is_best.

    The rank window runs over the lap table (one row per lap), never over samples.
    """
    laps = with_interior(lap_stats(telemetry), min_laps).withColumn("lap_time", lap_time())
    ranked = F.col("interior") & F.col("lap_time").isNotNull()
    w = Window.partitionBy("session_id", ranked).orderBy("lap_time", "lap_no")
    rank = F.when(ranked, F.row_number().over(w)).cast("int")
    return laps.select(
        "session_id",
        F.col("lap_no").alias("Lap"),
        "n_samples",
        "lap_time",
        "interior",
        rank.alias("rank"),
    ).withColumn("is_best", F.coalesce(F.col("rank") == 1, F.lit(False)))


def time_falls(samples: DataFrame, keys=("session_id",), order: str = "seq", drop_copies: bool = False) -> DataFrame:
    """Add ``fall``: Time is strictly below the previous row's Time, both present."""
    s = ordered_scan(samples, list(keys), order, previous=["Time"], drop_copies=drop_copies, gaps=True)
    return s.withColumn(
        "fall", F.coalesce(F.col("Time") < F.col("prev_Time"), F.lit(False))
    ).drop("prev_Time")


def session_status(telemetry: DataFrame, min_laps: int = MIN_LAPS) -> DataFrame:
    """Status of every session so one bad session never fails a batch.

    Lap facts come from a two-level aggregate and the first clock reset from
    an ordered scan that drops stored copies inside its own shuffle.
    """
    laps = lap_stats(telemetry)
    bounds = laps.groupBy("session_id").agg(
        F.min("lap_no").alias("first_lap"),
        F.max("lap_no").alias("last_lap"),
        F.count(F.lit(1)).cast("int").alias("n_laps"),
        F.sum("null_lap").alias("null_lap_samples"),
    )
    best = best_laps(laps, min_laps).select("session_id", "best_lap", "lap_time")
    resets = (
        time_falls(telemetry.select("session_id", "seq", nan_to_null(F.col("Time")).alias("Time")), drop_copies=True)
        .where("fall")
        .groupBy("session_id")
        .agg(F.min("seq").alias("reset_seq"))
    )
    status = (
        F.when(F.col("n_laps") < min_laps, "too_few_laps")
        .when(F.col("best_lap").isNull(), "no_valid_lap")
        .otherwise("ok")
    )
    return (
        bounds.join(best, "session_id", "left")
        .join(resets, "session_id", "left")
        .select(
            "session_id",
            "n_laps",
            "first_lap",
            "last_lap",
            F.coalesce("null_lap_samples", F.lit(0)).cast("long").alias("null_lap_samples"),
            status.alias("status"),
            "best_lap",
            "lap_time",
            "reset_seq",
        )
    )


def best_lap_samples(telemetry: DataFrame, best: DataFrame) -> DataFrame:
    """Every sample of each session's best lap, values unchanged (NaN as null).

    Rows are cut to the best laps first, against the small best-lap table,
    and only those are deduplicated, so the shuffle carries one lap per
    session instead of the archive.
    """
    keys = best.select("session_id", F.col("best_lap").alias("lap_no"))
    rows = with_lap_key(telemetry).join(keys, ["session_id", "lap_no"], "left_semi").drop("lap_no")
    return clean_samples(rows, n_rows=telemetry.count())
