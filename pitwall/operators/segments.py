"""Jobs that follow a session in file order: clock resets, lap changes, GPS gaps, arrival order.

All of them run on :func:`pitwall.operators.scan.ordered_scan`, so a session of
any length is processed in blocks and never in a single task.  With
``drop_copies`` they take the raw sample table and drop stored copies inside
the scan's own shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.geo import has_fix
from pitwall.operators.scan import Running, ordered_scan
from pitwall.sources.tables import with_lap_key


def _fall() -> F.Column:
    return F.coalesce(F.col("Time") < F.col("prev_Time"), F.lit(False))


def segments(
    samples: DataFrame,
    keys=("session_id",),
    order: str = "seq",
    max_segments: int | None = None,
    drop_copies: bool = False,
    gaps: bool = True,
) -> DataFrame:
    """Add ``segment``: 1 plus the falls of the Time clock up to and including each row.

    A fall is a row whose Time is strictly below the previous row's, both
    present, so a missing Time hides a fall at its position.  With
    ``max_segments=2`` only the first fall splits, which separates two laps
    combined back to back.
    """
    s = ordered_scan(
        samples,
        list(keys),
        order,
        previous=["Time"],
        running=[Running("_falls", "sum", _fall().cast("long"))],
        drop_copies=drop_copies,
        gaps=gaps,
    ).drop("prev_Time")
    seg = F.lit(1) + F.col("_falls")
    if max_segments is not None:
        seg = F.least(F.lit(max_segments).cast("long"), seg)
    return s.withColumn("segment", seg.cast("int")).drop("_falls")


def split_on_time_reset(samples: DataFrame, drop_copies: bool = False) -> DataFrame:
    return segments(samples.select("session_id", "seq", "Time"), max_segments=2, drop_copies=drop_copies)


def split_on_every_reset(samples: DataFrame, drop_copies: bool = False) -> DataFrame:
    return segments(samples.select("session_id", "seq", "Time"), drop_copies=drop_copies)


def clock_mode(samples: DataFrame, drop_copies: bool = False) -> DataFrame:
    """Per session: lap changes, clock resets at lap changes, and the clock kind.

    ``lap`` when every lap change resets the clock, ``session`` when none does,
    ``none`` without lap changes, otherwise ``mixed``.
    """
    s = ordered_scan(
        with_lap_key(samples.select("session_id", "seq", "Time", "Lap")),
        ["session_id"],
        "seq",
        previous=["Time", "lap_no"],
        drop_copies=drop_copies,
        gaps=True,
    )
    change = F.col("prev_lap_no").isNotNull() & (F.col("lap_no") != F.col("prev_lap_no"))
    reset = change & _fall()
    agg = s.groupBy("session_id").agg(
        F.sum(change.cast("long")).alias("lap_changes"),
        F.sum(reset.cast("long")).alias("resets"),
    )
    clock = (
        F.when(F.col("lap_changes") == 0, "none")
        .when(F.col("resets") == F.col("lap_changes"), "lap")
        .when(F.col("resets") == 0, "session")
        .otherwise("mixed")
    )
    return agg.select("session_id", "lap_changes", "resets", clock.alias("clock"))


def gps_dropout_segments(samples: DataFrame, drop_copies: bool = False) -> DataFrame:
    """Maximal runs of consecutive samples without a usable fix, in sessions that have GPS.

    Each sample without a fix belongs to the run that started after the last
    sample with a fix, so a running maximum of fix positions names the run.
    """
    fix = has_fix(F.col("Latitude"), F.col("Longitude"))
    s = samples.select("session_id", "seq", fix.alias("fix"))
    with_gps = s.where("fix").select("session_id").distinct()
    s = s.join(with_gps, "session_id", "left_semi")
    s = ordered_scan(
        s,
        ["session_id"],
        "seq",
        running=[Running("last_fix", "max", F.when(F.col("fix"), F.col("seq")))],
        drop_copies=drop_copies,
        gaps=True,
    )
    return (
        s.where(~F.col("fix"))
        .groupBy("session_id", "last_fix")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("n_samples"),
        )
        .drop("last_fix")
    )


def arrival_order_report(samples: DataFrame, drop_copies: bool = False) -> DataFrame:
    """Per session: samples that reached the server after a sample logged later.

    A suffix minimum of ``received_at`` (a scan from the session's last sample
    backwards, excluding the sample itself) gives the earliest arrival of any
    later-logged sample.
    """
    s = samples.select(
        "session_id", "seq", F.unix_micros("received_at").alias("rx")
    )
    s = ordered_scan(
        s,
        ["session_id"],
        "seq",
        running=[Running("later_rx", "min", F.col("rx"), inclusive=False)],
        descending=True,
        drop_copies=drop_copies,
        gaps=True,
    )
    delay = F.greatest(F.lit(0.0), (F.col("rx") - F.col("later_rx")) / 1e6)
    return s.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum((F.col("later_rx") < F.col("rx")).cast("long")).alias("out_of_order"),
        F.coalesce(F.max(delay), F.lit(0.0)).alias("max_delay"),
    ).select("session_id", "n_samples", F.coalesce("out_of_order", F.lit(0)).cast("long").alias("out_of_order"), "max_delay")
