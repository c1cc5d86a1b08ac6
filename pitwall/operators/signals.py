"""Resampling, track distance, elapsed time and derived acceleration.

``processed_laps`` is the lap processing chain, run for every lap of the
archive at once.  A lap with GPS is resampled into 100 ms buckets anchored
at the lap's first time, zero-filled, and given a running geodesic distance;
a lap without GPS keeps its samples and uses elapsed seconds as its axis.
The same functions serve comparison requests, whose keys replace the session.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.channels import SIGNALS
from pitwall.functions.geo import geodesic_between, has_fix, valid_latitude
from pitwall.functions.units import kmh_to_ms, ms2_to_g, to_nanos
from pitwall.operators.scan import Running, ordered_scan
from pitwall.session import deal, materialize

BUCKET_NS = 100_000_000  # 100 ms
BLOCK_BITS = 14  # a lap is followed in blocks of 2 ** 14 buckets, 27 minutes

# Resampling rules: named channels take these aggregates, every other signal
# the mean of its non-null values.
DEFAULT_RULES = {"Gear_Position": "last", "TC_Intervention": "max"}


def _ns(c: Column) -> Column:
    return to_nanos(c)


def resample(
    df: DataFrame,
    keys: Sequence[str],
    lap: str = "lap",
    order: str = "seq",
    every_ns: int = BUCKET_NS,
    signals: Sequence[str] = SIGNALS,
    dedupe: bool = False,
    rules: dict[str, str] | None = None,
) -> DataFrame:
    """One row per non-empty bucket of each lap: ``keys``, ``lap``, ``bucket``, ``Time``, signals.

    Buckets are ``[t0 + k*every, t0 + (k+1)*every)`` with ``t0`` the lap's least
    Time, computed in integer nanoseconds.  By default (``rules``)
    ``Gear_Position`` takes the last non-null value by (Time, order),
    ``TC_Intervention`` the largest value and every other signal the mean of
    its non-null values; a rule is one of ``mean``, ``max``, ``min``,
    ``first`` or ``last``.  Rows without a Time are dropped.  With ``dedupe``
    the input may hold identical copies of a row (equal ``keys`` and
    ``order``); they are dropped inside the bucket shuffle.
    """
    group = [*keys, lap]
    # The lap start is an aggregate, reduced map-side.  It is written, so that Spark
    # knows how small it is before it would shuffle the samples for the join back.
    starts = materialize(df.groupBy(*group).agg(F.min("Time").alias("_t0")), "lap_starts")
    n_rows = df.count() if dedupe else None
    return resample_from_starts(df.join(starts, group), keys, lap, order, every_ns, signals, dedupe, rules, n_rows)


def resample_from_starts(
    rows: DataFrame,
    keys: Sequence[str],
    lap: str,
    order: str,
    every_ns: int = BUCKET_NS,
    signals: Sequence[str] = SIGNALS,
    dedupe: bool = False,
    rules: dict[str, str] | None = None,
    n_rows: int | None = None,
    block_bits: int | None = None,
) -> DataFrame:
    """:func:`resample` for rows that already carry their lap's start time ``_t0``.

    With ``block_bits``, the result has a column ``block`` too, numbering stretches of
    ``2 ** block_bits`` buckets, and is dealt out by it: no stretch is in two tasks.
    With ``dedupe`` or ``block_bits``, ``n_rows`` may say how many rows there are at
    most, to save counting them.
    """
    rules = DEFAULT_RULES if rules is None else rules
    group = [*keys, lap]
    rows = (
        rows.where(F.col("Time").isNotNull())
        .withColumn("_ns", _ns(F.col("Time")))
        .withColumn("_ns0", _ns(F.col("_t0")))
        .withColumn("bucket", F.expr(f"(_ns - _ns0) div {every_ns}"))
    )
    bucket = [*group, "bucket"]
    if block_bits is not None:
        rows = rows.withColumn("block", F.shiftright("bucket", block_bits))
        bucket = [*group, "block", "bucket"]
    if dedupe or block_bits is not None:
        n_rows = rows.count() if n_rows is None else n_rows
        rows = deal(rows, *(bucket if block_bits is None else bucket[:-1]), n_rows=n_rows)
    if dedupe:
        rows = rows.dropDuplicates([*bucket, order])
    # "Last" and "first" order rows by (Time, order).  Both go into one decimal
    # (offset of Time within its bucket, then the row position), which holds any
    # position and keeps a hash aggregate; a struct key would force a sort-based one.
    offset = F.col("_ns") - F.col("_ns0") - F.col("bucket") * every_ns
    key = (
        offset.cast("decimal(17,0)") * F.lit(Decimal(1 << 64)).cast("decimal(20,0)") + F.col(order).cast("decimal(20,0)")
    ).cast("decimal(38,0)")
    rows = rows.withColumn("_key", key)
    when_present = {c: F.when(F.col(c).isNotNull(), F.col("_key")) for c in signals}
    make = {
        "mean": lambda c: F.avg(c),
        "max": lambda c: F.max(c),
        "min": lambda c: F.min(c),
        "last": lambda c: F.max_by(c, when_present[c]),
        "first": lambda c: F.min_by(c, when_present[c]),
    }
    aggs = [make[rules.get(c, "mean")](c).alias(c) for c in signals]
    out = rows.groupBy(*bucket).agg(F.first("_ns0").alias("_ns0"), *aggs)
    time = ((F.col("_ns0") + F.col("bucket") * every_ns) / 1e9).alias("Time")
    return out.select(*bucket, time, *signals)


def zero_fill(df: DataFrame, columns: Sequence[str] = SIGNALS) -> DataFrame:
    """Missing values become 0 in every listed column (the rule for GPS laps)."""
    return df.fillna(0, subset=[c for c in columns if c in df.columns])


def with_distance(df: DataFrame, keys: Sequence[str], order: str, blocks: str | None = None) -> DataFrame:
    """Add ``Distance``: running sum of geodesic steps from the previous row, restarting per group.

    A step is 0 for the first row, after a row whose Latitude is 0, and when
    either latitude is beyond +-90.  Any other step, even one into a
    zero-filled 0/0 position, is measured.  ``blocks`` is that of :func:`ordered_scan`.
    """
    plat, lat = F.col("prev_Latitude"), F.col("Latitude")
    step = (
        F.when(plat.isNull() | (plat == 0), F.lit(0.0))
        .when(~valid_latitude(plat) | ~valid_latitude(lat), F.lit(0.0))
        .otherwise(F.coalesce(geodesic_between("prev_Latitude", "prev_Longitude", "Latitude", "Longitude"), F.lit(0.0)))
    )
    s = ordered_scan(
        df, list(keys), order, previous=["Latitude", "Longitude"], running=[Running("Distance", "sum", step)],
        blocks=blocks,
    )
    return s.drop("prev_Latitude", "prev_Longitude")


def step_expr() -> Column:
    """Geodesic metres from the previous row's position; 0 for a group's first row."""
    return F.when(F.col("prev_Latitude").isNull(), F.lit(0.0)).otherwise(
        geodesic_between("prev_Latitude", "prev_Longitude", "Latitude", "Longitude")
    )


def segment_steps(
    df: DataFrame, keys: Sequence[str], order: str, running_name: str | None = None, drop_copies: bool = False
) -> DataFrame:
    """Add ``step``: geodesic metres from the previous row of the group, 0 for the first.

    With ``running_name`` also add the running sum of steps under that name.
    Callers keep only rows with a usable fix, so every step is between fixes.
    """
    running = [Running(running_name, "sum", step_expr())] if running_name else []
    s = ordered_scan(
        df, list(keys), order, previous=["Latitude", "Longitude"], running=running, drop_copies=drop_copies,
        gaps=True,
    )
    return s.withColumn("step", step_expr()).drop("prev_Latitude", "prev_Longitude")


def first_time(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Per group: the Time of its first row by ``order`` (possibly null)."""
    return df.groupBy(*keys).agg(F.min_by("Time", order).alias("_first_time"))


def with_elapsed(df: DataFrame, keys: Sequence[str], order: str, name: str = "Distance") -> DataFrame:
    """Add ``name``: Time minus the group's first Time, in seconds (the axis without GPS)."""
    keys = list(keys)
    return (
        df.join(first_time(df, keys, order), keys)
        .withColumn(name, F.col("Time") - F.col("_first_time"))
        .drop("_first_time")
    )


def with_derived_g(
    df: DataFrame, keys: Sequence[str], order: str, name: str = "derived_g", drop_copies: bool = False
) -> DataFrame:
    """Add longitudinal acceleration in g from speed and time.

    dv = change of Speed_kmh / 3.6 from the previous row (0 at the first row or
    with a missing speed); dt = change of Time (1e-9 at the first row or with a
    missing time); null where dt is 0.
    """
    s = ordered_scan(df, list(keys), order, previous=["Speed_kmh", "Time"], drop_copies=drop_copies, gaps=True)
    dv = F.coalesce(kmh_to_ms(F.col("Speed_kmh") - F.col("prev_Speed_kmh")), F.lit(0.0))
    dt = F.coalesce(F.col("Time") - F.col("prev_Time"), F.lit(1e-9))
    return s.withColumn(name, ms2_to_g(F.try_divide(dv, dt))).drop(
        "prev_Speed_kmh", "prev_Time"
    )


def lap_facts(df: DataFrame, keys: Sequence[str], lap: str, order: str) -> DataFrame:
    """One row per lap: ``_t0`` (least Time), ``_first_time`` (Time of its first row) and ``gps``.

    ``gps`` is true for every lap of a group where some row has both
    coordinates; it is spread over the group's laps by a window over this
    small lap table, never over samples.
    """
    keys = list(keys)
    both = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    per_lap = df.groupBy(*keys, lap).agg(
        F.min("Time").alias("_t0"),
        F.min_by("Time", order).alias("_first_time"),
        F.max(both).alias("_lap_gps"),
    )
    return per_lap.withColumn("gps", F.max("_lap_gps").over(Window.partitionBy(*keys))).drop("_lap_gps")


def _skip_missing_distance(r: DataFrame, keys: list[str], lap: str) -> DataFrame:
    """Distance measured between valid fixes only; rows without a fix keep the last fix's Distance."""
    group = [*keys, lap]
    fix = has_fix(F.col("Latitude"), F.col("Longitude"))
    steps = segment_steps(r.where(fix).select(*group, "pos", "Latitude", "Longitude"), group, "pos", running_name="_d")
    rows = r.join(steps.select(*group, "pos", "_d"), [*group, "pos"], "left")
    rows = ordered_scan(rows, group, "pos", running=[Running("_carried", "max", F.col("_d"))])
    return rows.withColumn("Distance", F.coalesce(F.col("_carried"), F.lit(0.0))).drop("_d", "_carried")


def _zero_filled_distance(r: DataFrame, group: list[str], fill: bool) -> DataFrame:
    """Distance along resampled rows, a missing position counting as 0/0; ``fill`` tells whether signals are zero-filled."""
    position = ["Latitude", "Longitude"]
    missing = {f"_no_{c}": F.col(c).isNull() | F.isnan(c) for c in position}
    a = with_distance(zero_fill(r.withColumns(missing), position), group, "pos", blocks="block")
    if fill:
        return zero_fill(a)
    return a.withColumns({c: F.when(~F.col(f"_no_{c}"), F.col(c)) for c in position})


def processed_laps(
    df: DataFrame,
    keys: Sequence[str] = ("session_id",),
    lap: str = "lap",
    order: str = "seq",
    fill: bool = True,
    dedupe: bool = False,
    missing: str = "zero",
    derive_g: bool = False,
) -> DataFrame:
    """Processing of every lap: ``keys``, ``lap``, ``pos``, Time, Distance, signals, ``gps``.

    Groups with GPS are resampled (``pos`` is the bucket), zero-filled when
    ``fill`` and given geodesic Distance; groups without GPS keep their rows
    (``pos`` is ``order``) and use elapsed seconds as Distance.  With
    ``fill=False`` the GPS rows keep their nulls, which tells which channels
    had values before filling; Distance is the same either way.

    ``missing="skip"`` leaves GPS rows unfilled and measures Distance from the
    last valid fix, instead of zero filling (which sends a
    bucket without a fix to 0/0).  ``derive_g`` replaces GYXAC with the
    acceleration derived from speed and time, for loggers without an
    accelerometer.

    The samples are read once for a small per-lap fact table and once more
    joined to it; the table is written first, so that the samples need no shuffle
    for the join.  Samples with GPS are shuffled once: buckets are dealt out by
    stretches of their lap, in which Distance runs on without another shuffle.  The
    resampled rows are written under the shared folder, since several steps read them.
    """
    keys = list(keys)
    group = [*keys, lap]
    rows = df.join(materialize(lap_facts(df, keys, lap, order), "lap_facts"), group)
    n_rows = df.count()

    r = resample_from_starts(
        rows.where("gps"), keys, lap, order, dedupe=dedupe, n_rows=n_rows, block_bits=BLOCK_BITS
    ).withColumnRenamed("bucket", "pos")
    if missing == "skip":
        a = _skip_missing_distance(materialize(r.drop("block"), "resampled_laps"), keys, lap)
    else:
        a = _zero_filled_distance(r, group, fill)
    if derive_g:
        base = zero_fill(a) if (fill and missing != "skip") else a
        a = with_derived_g(base, group, "pos", name="GYXAC_derived").withColumn("GYXAC", F.col("GYXAC_derived")).drop(
            "GYXAC_derived"
        )
    a = a.withColumn("gps", F.lit(True))

    without = rows.where(~F.col("gps"))
    if dedupe:
        without = deal(without, *keys, order, n_rows=n_rows).dropDuplicates([*keys, order])
    b = without.withColumn("Distance", F.col("Time") - F.col("_first_time")).withColumn(
        "pos", F.col(order)
    ).withColumn("gps", F.lit(False))
    if derive_g:
        b = with_derived_g(b, group, "pos", name="GYXAC_derived").withColumn("GYXAC", F.col("GYXAC_derived")).drop(
            "GYXAC_derived"
        )
    cols = [*keys, lap, "pos", "Time", "Distance", *SIGNALS, "gps"]
    return a.select(*cols).unionByName(b.select(*cols))
