"""Channels of raw exports beyond the canonical ones, such as water temperature or battery voltage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.channels import CANONICAL, raw_name
from pitwall.functions.numbers import parse_number, parse_whole
from pitwall.functions.units import to_nanos
from pitwall.operators.signals import BUCKET_NS
from pitwall.sources.logger import HEADER_LINE, headers, split_fields


def _further_names(names: Column) -> Column:
    """Name and field position of each column that is not a canonical channel; of equal names, the first."""
    fields = F.transform(names, lambda name, i: F.struct(name.alias("channel"), i.alias("field")))
    return F.filter(fields, lambda f: (f["channel"] != "") & ~f["channel"].isin([raw_name(c) for c in CANONICAL])
                    & (F.array_position(names, f["channel"]) == f["field"] + 1))


def extra_channels(lines: DataFrame, every_ns: int = BUCKET_NS) -> DataFrame:
    """Every further numeric channel of the exports, resampled lap by lap.

    Returns source_file, Lap, bucket, channel, Time (the bucket's start) and value,
    the mean of the channel's numbers in that bucket.  Buckets start at the lap's
    least Time; a missing lap number counts as lap 0, lines without a Time and
    cells that are no plain number are left out.
    """
    names = F.col("names")
    at = lambda channel: (F.array_position(names, raw_name(channel)) - 1).cast("int")
    bound = headers(lines).select(
        "source_file", _further_names(names).alias("further"), at("Time").alias("time_at"), at("Lap").alias("lap_at"),
    ).where("size(further) > 0 and time_at >= 0")
    cells = lines.where(F.col("line_no") > HEADER_LINE).join(bound, "source_file").withColumn(
        "cells", split_fields(F.col("line")))
    lap = F.when(F.col("lap_at") >= 0, F.get("cells", F.col("lap_at")))
    rows = cells.select(
        "source_file", F.coalesce(parse_whole(lap), F.lit(0)).alias("Lap"),
        to_nanos(parse_number(F.get("cells", F.col("time_at")))).alias("ns"), "cells", "further",
    ).where("ns is not null")
    starts = rows.groupBy("source_file", "Lap").agg(F.min("ns").alias("start"))
    values = F.transform("further", lambda f: F.struct(
        f["channel"].alias("channel"), parse_number(F.get("cells", f["field"])).alias("value")))
    return (
        rows.join(starts, ["source_file", "Lap"])
        .select("source_file", "Lap", "start", F.expr(f"(ns - start) div {every_ns}").alias("bucket"),
                F.explode(F.filter(values, lambda v: v["value"].isNotNull())).alias("v"))
        .groupBy("source_file", "Lap", "bucket", "v.channel")
        .agg(F.first("start").alias("start"), F.avg("v.value").alias("value"))
        .select("source_file", "Lap", "bucket", "channel", ((F.col("start") + F.col("bucket") * every_ns) / 1e9).alias("Time"), "value")
    )
