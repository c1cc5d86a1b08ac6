"""Events, markers and per-lap summaries on processed laps.

Input rows are processed laps: group keys, ``lap``, ``pos``, Time, Distance and
the signals.  Everything here aggregates per lap with map-side partial
aggregation, or filters rows; nothing orders a whole lap except the track
line, whose result is that list.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.channels import (
    ANTI_JERK_CODE,
    IDEAL_AFR_HIGH,
    IDEAL_AFR_LOW,
    STOICHIOMETRIC_AFR,
    SUMMARY_CHANNELS,
    TC_CODE,
)
from pitwall.operators.scan import BLOCK_BITS

MARKER_EVERY_M = 200.0
DEEP_LEAN_WITHIN_DEG = 20.0


def lambda_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups whose rows carry a lambda (``LAF1``) value somewhere, tagged ``use_lambda``."""
    return (
        rows.where(F.col("LAF1").isNotNull())
        .select(*keys)
        .distinct()
        .withColumn("use_lambda", F.lit(True))
    )


def with_afr(processed: DataFrame, lambdas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``afr``: LAF1 x 14.7 for groups with a lambda sensor, else AFR; chosen per group."""
    keys = list(keys)
    return (
        processed.join(lambdas, keys, "left")
        .withColumn(
            "afr",
            F.when(F.col("use_lambda"), F.col("LAF1") * STOICHIOMETRIC_AFR).otherwise(F.col("AFR")),
        )
        .drop("use_lambda")
    )


def code_events(processed: DataFrame, code: int) -> DataFrame:
    """Rows whose TC_Intervention equals ``code``; every row is its own event."""
    return processed.where(F.col("TC_Intervention") == code)


def tc_events(processed: DataFrame) -> DataFrame:
    return code_events(processed, TC_CODE)


def anti_jerk_events(processed: DataFrame) -> DataFrame:
    return code_events(processed, ANTI_JERK_CODE)


def ideal_afr(with_afr_rows: DataFrame, lo: float = IDEAL_AFR_LOW, hi: float = IDEAL_AFR_HIGH) -> DataFrame:
    return with_afr_rows.where(F.col("afr").between(lo, hi))


def lean_side_col() -> Column:
    lean = F.col("Lean_Angle")
    return F.when(lean > 0, "right").when(lean < 0, "left")


def lean_side(processed: DataFrame) -> DataFrame:
    return processed.withColumn("side", lean_side_col()).where(F.col("side").isNotNull())


def peak_rows(sided: DataFrame, keys: Sequence[str], extra: Sequence[str], side: str = "side") -> DataFrame:
    """Per lap and lean side (column ``side``), the row with the largest absolute lean, ties to the lowest pos.

    The peak is a hash aggregate over all rows; only rows at their peak take
    part in breaking ties, so the struct-ordered pick runs over a handful.
    """
    group = [*keys, side]
    peaks = sided.groupBy(*group).agg(F.max(F.abs("Lean_Angle")).alias("_peak"))
    at_peak = sided.join(peaks, group).where(F.abs("Lean_Angle") == F.col("_peak"))
    best = at_peak.groupBy(*group).agg(
        F.min_by(F.struct("pos", "Lean_Angle", *extra), F.col("pos")).alias("p")
    )
    return best.select(*group, "p.pos", "p.Lean_Angle", *[f"p.{c}" for c in extra])


def peak_lean(processed: DataFrame, keys: Sequence[str], extra: Sequence[str] = ("Distance", "Latitude", "Longitude")) -> DataFrame:
    """Per lap and side, the row with the largest absolute lean, ties to the lowest pos."""
    return peak_rows(lean_side(processed), keys, extra)


def deep_lean(processed: DataFrame, keys: Sequence[str], within: float = DEEP_LEAN_WITHIN_DEG) -> DataFrame:
    """Rows leaned within ``within`` degrees of their lap and side's deepest lean (inclusive)."""
    keys = list(keys)
    sided = lean_side(processed)
    peaks = sided.groupBy(*keys, "side").agg(F.max(F.abs("Lean_Angle")).alias("_peak"))
    return (
        sided.join(peaks, [*keys, "side"])
        .where(F.abs("Lean_Angle") >= F.col("_peak") - within)
        .drop("_peak")
    )


def _markers_before(rows: DataFrame, keys: list[str], every: float) -> DataFrame:
    """Distance of the last marker before each block of a lap: (keys, ``_block``, ``_before``).

    A marker is followed by the first row ``every`` further on, whatever came
    before it.  So each block can say on its own, for every row that may be its
    first marker, which marker would be its last.  Those rows lie in the block's
    first ``every`` metres, and only they are carried from block to block.
    """

    def follow(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        distance = table["Distance"].to_numpy()
        here = np.arange(len(distance))
        after = np.searchsorted(distance, distance + every)
        last = np.where(after < len(here), after, here)
        while (last[last] != last).any():  # twice as many markers ahead each time
            last = last[last]
        starts = np.unique(distance[: after[0] + 1], return_index=True)[1]
        entries = pa.StructArray.from_arrays(
            [pa.array(distance[starts]), pa.array(distance[last[starts]])], ["at", "last"])
        return table.slice(0, 1).select([*keys, "_block"]).append_column(
            "entries", pa.ListArray.from_arrays(pa.array([0, len(starts)], pa.int32()), entries))

    kinds = dict(rows.dtypes)
    schema = ", ".join(f"`{k}` {kinds[k]}" for k in [*keys, "_block"]) + ", entries array<struct<at:double,last:double>>"
    blocks = rows.select(*keys, "_block", "pos", F.col("Distance").cast("double").alias("Distance")).groupBy(
        *keys, "_block").applyInArrow(follow, schema)

    def carry(acc: Column, block: Column) -> Column:
        reached = F.filter(block["entries"], lambda e: acc["last"].isNull() | (e["at"] >= acc["last"] + every))
        return F.struct(
            F.coalesce(F.get(reached, F.lit(0))["last"], acc["last"]).alias("last"),
            F.array_append(acc["seen"], F.struct(block["_block"].alias("_block"), acc["last"].alias("_before"))).alias("seen"),
        )

    start = F.struct(
        F.lit(None).cast("double").alias("last"),
        F.array().cast(f"array<struct<_block:{kinds['_block']},_before:double>>").alias("seen"))
    in_order = F.array_sort(F.collect_list(F.struct("_block", "entries")))
    return blocks.groupBy(*keys).agg(in_order.alias("_blocks")).select(
        *keys, F.inline(F.aggregate("_blocks", start, carry)["seen"]))


def distance_markers(
    processed: DataFrame,
    keys: Sequence[str],
    every: float = MARKER_EVERY_M,
    carry: Sequence[str] = ("Latitude", "Longitude"),
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Greedy markers: a lap's first row, then each row at least ``every`` past the previous marker.

    Overshoot carries over, so this is not a fixed grid but a fold along the
    lap.  Laps are folded in blocks of ``2 ** block_bits`` positions; where a lap
    has several, each starts from the last marker before it.  Distance must
    not fall along a lap; rows without one are passed over.
    """
    keys = list(keys)
    fields = ["pos", "Distance", *carry]
    rows = processed.where(F.col("Distance").isNotNull()).select(
        *keys, *fields, F.shiftright("pos", block_bits).alias("_block"))
    blocks = rows.groupBy(*keys, "_block").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_rows"))
    if rows.where("_block > 0").isEmpty():
        blocks = blocks.withColumn("_before", F.lit(None).cast("double"))
    else:
        blocks = blocks.join(_markers_before(rows, keys, every), [*keys, "_block"])
    kinds = dict(processed.dtypes)
    marker_type = "struct<" + ",".join(f"{f}:{kinds[f]}" for f in fields) + ">"
    start = F.struct(
        F.col("_before").alias("last"),
        F.array().cast(f"array<{marker_type}>").alias("marks"),
    )

    def step(acc: Column, x: Column) -> Column:
        take = acc["last"].isNull() | (x["Distance"] >= acc["last"] + every)
        return F.when(
            take,
            F.struct(x["Distance"].alias("last"), F.array_append(acc["marks"], x).alias("marks")),
        ).otherwise(acc)

    folded = blocks.select(*keys, F.aggregate("_rows", start, step)["marks"].alias("_marks"))
    return folded.select(*keys, F.explode("_marks").alias("m")).select(*keys, *[f"m.{f}" for f in fields])


def channel_presence_means(unfilled: DataFrame, keys: Sequence[str], channels: Sequence[str] = SUMMARY_CHANNELS) -> DataFrame:
    """Per lap: ``has_<c>`` (a value before filling) and ``mean_<c>`` (mean after filling).

    ``unfilled`` are processed rows before zero filling with their ``gps``
    flag; on GPS laps the filled zeros count in the mean, so it is the sum
    over all rows.
    """
    keys = list(keys)
    aggs = []
    for c in channels:
        aggs.append((F.count(c) > 0).alias(f"has_{c}"))
        aggs.append(
            F.when(F.first("gps"), F.coalesce(F.sum(c), F.lit(0.0)) / F.count(F.lit(1)))
            .otherwise(F.avg(c))
            .alias(f"mean_{c}")
        )
    aggs.append(
        F.when(F.first("gps"), F.min(F.coalesce(F.col("GYXAC"), F.lit(0.0)))).otherwise(F.min("GYXAC")).alias("min_GYXAC")
    )
    return unfilled.groupBy(*keys).agg(*aggs)


def channel_means(unfilled: DataFrame, keys: Sequence[str], channels: Sequence[str] = SUMMARY_CHANNELS) -> DataFrame:
    """One row per lap and channel that had a value: its mean over the processed rows."""
    keys = list(keys)
    stats = channel_presence_means(unfilled, keys, channels)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("channel"), F.col(f"has_{c}").alias("has"), F.col(f"mean_{c}").alias("mean"))
            for c in channels
        ])
    ).alias("c")
    return stats.select(*keys, stacked).where("c.has").select(*keys, "c.channel", "c.mean")


def max_deceleration(processed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per lap with a GYXAC value: minus the least GYXAC (not clamped at zero)."""
    keys = list(keys)
    return (
        processed.groupBy(*keys)
        .agg((-F.min("GYXAC")).alias("max_decel"))
        .where(F.col("max_decel").isNotNull())
    )


def track_center(processed: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    return processed.groupBy(*keys).agg(
        F.avg("Latitude").alias("center_lat"), F.avg("Longitude").alias("center_lon")
    )


def track_lines(processed: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    pts = F.array_sort(F.collect_list(F.struct("pos", "Latitude", "Longitude")))
    return processed.groupBy(*keys).agg(pts.alias("_p")).select(
        *keys,
        F.size("_p").cast("int").alias("n_points"),
        F.transform("_p", lambda x: F.struct(x["Latitude"].alias("Latitude"), x["Longitude"].alias("Longitude"))).alias("points"),
    )


def lap_features(processed_afr: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One feature row per processed lap (rows carry ``afr``)."""
    keys = list(keys)
    lean, afr, tc = F.col("Lean_Angle"), F.col("afr"), F.col("TC_Intervention")
    in_band = afr.between(IDEAL_AFR_LOW, IDEAL_AFR_HIGH)
    return processed_afr.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("Distance").alias("distance"),
        F.avg("Speed_kmh").alias("mean_speed"),
        (-F.min("GYXAC")).alias("max_decel"),
        F.count(F.when(tc == TC_CODE, 1)).alias("tc_count"),
        F.count(F.when(tc == ANTI_JERK_CODE, 1)).alias("antijerk_count"),
        F.try_divide(F.count(F.when(in_band, 1)), F.count(afr)).alias("ideal_afr_share"),
        F.max(F.when(lean > 0, lean)).alias("peak_right"),
        F.min(F.when(lean < 0, lean)).alias("peak_left"),
    )

