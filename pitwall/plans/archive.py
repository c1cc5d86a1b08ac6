"""Archive jobs: each takes a SparkSession and the folder of the archive's tables.

The folder holds one Parquet dataset per table (``telemetry``, ``sessions``,
``compare_requests``, ``logger_lines``, ``tracks``, ``bikes``, ``riders``).
Every job reads whole tables and returns a lazy DataFrame; jobs that keep a
table for later jobs write it under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.channels import CANONICAL, SIGNALS, STOICHIOMETRIC_AFR, TC_CODE
from pitwall.functions.geo import has_fix
from pitwall.operators import braking, coaching, compare, events, extras, laps, reports, sectors, segments, signals
from pitwall.plans import lapstore
from pitwall.session import deal, materialize
from pitwall.sources import logger
from pitwall.sources.tables import clean_samples, nan_as_null, read_table, with_lap_key

PROCESSED_COLUMNS = ["session_id", "Lap", "pos", "Time", "Distance", *SIGNALS]


# ---------------------------------------------------------------- inputs


def telemetry(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "telemetry")


def samples(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned sample table: one row per (session_id, seq), NaN as null."""
    return clean_samples(telemetry(spark, tables))


def best(spark: SparkSession, tables: str) -> DataFrame:
    return laps.best_laps_of(telemetry(spark, tables))


def requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "compare_requests")


def current(spark: SparkSession, tables: str) -> DataFrame:
    return reports.current_sessions(read_table(spark, tables, "sessions"))


def lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "logger_lines")


def processed(spark: SparkSession, tables: str, fill: bool = True) -> DataFrame:
    """Processed laps of the archive (``lap_no`` key column, ``pos``, Distance, signals, ``gps``).

    They come from the archive's stored table, which only changed sessions are processed for.
    """
    return lapstore.archive_laps(spark, tables, fill)


def _out(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("lap_no", "Lap")


# ---------------------------------------------------------------- samples and laps


def dedupe_telemetry(spark: SparkSession, tables: str) -> DataFrame:
    """The clean sample table: one row per (session_id, seq), NaN as null, copies dropped."""
    return samples(spark, tables)


def lap_times(spark: SparkSession, tables: str) -> DataFrame:
    """Every lap's sample count and lap time (its largest Time; null if any Time is missing)."""
    return laps.lap_times(telemetry(spark, tables))


def lap_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Every lap's duration, largest minus least Time, for loggers whose clock never resets."""
    return laps.lap_durations(telemetry(spark, tables))


def lap_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Each session's lowest and highest lap, distinct laps, and whether it can have a best lap."""
    return laps.lap_bounds(telemetry(spark, tables))


def interior_laps(spark: SparkSession, tables: str) -> DataFrame:
    """Laps that may compete for best lap: out-lap and in-lap excluded, sessions of 3+ laps."""
    return laps.interior_laps(telemetry(spark, tables))


def best_laps(spark: SparkSession, tables: str) -> DataFrame:
    """Each session's best lap and its time; sessions without one give no row."""
    return best(spark, tables)


def best_laps_by_duration(spark: SparkSession, tables: str) -> DataFrame:
    """Each session's fastest lap by duration, also where the clock never restarts."""
    return laps.best_laps_by_duration(telemetry(spark, tables))


def sector_times(spark: SparkSession, tables: str) -> DataFrame:
    """Every lap's time over each 200 m sector."""
    return sectors.sector_times(telemetry(spark, tables))


def sector_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Where each session's fastest lap lost time against the session's best sectors."""
    return sectors.sector_losses(telemetry(spark, tables))


def tc_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Per track and 200 m sector, how often traction control and anti-jerk control act."""
    return sectors.tc_hotspots(telemetry(spark, tables), current(spark, tables))


def session_status(spark: SparkSession, tables: str) -> DataFrame:
    """Every session's status (too few laps, no valid lap, ok), best lap and first clock reset."""
    return laps.session_status(telemetry(spark, tables))


def session_lap_table(spark: SparkSession, tables: str) -> DataFrame:
    """Every lap with its time, whether it competes, its rank and whether it is the best."""
    return laps.session_lap_table(telemetry(spark, tables))


def best_lap_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Every sample of each session's best lap."""
    return laps.best_lap_samples(telemetry(spark, tables), best(spark, tables)).drop("received_at")


def raw_samples(spark: SparkSession, tables: str) -> DataFrame:
    """The stored sample rows with NaN as null, copies still present (for jobs that drop them in their own shuffle)."""
    return nan_as_null(telemetry(spark, tables))


def split_on_time_reset(spark: SparkSession, tables: str) -> DataFrame:
    """Each sample's part: 1 before the session's first fall of Time, 2 from it on."""
    return segments.split_on_time_reset(raw_samples(spark, tables), drop_copies=True)


def split_on_every_reset(spark: SparkSession, tables: str) -> DataFrame:
    """Each sample's segment number, counting every fall of Time (laps from the clock)."""
    return segments.split_on_every_reset(raw_samples(spark, tables), drop_copies=True)


def session_preview(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` samples of each session after the time-reset split (``Lap`` is the part).

    Spark applies the row limit inside each task before the shuffle, so a long
    session sends only ``n`` rows per task.  The split needs only the rows
    before a sample, so it runs on the kept rows alone.
    """
    s = samples(spark, tables).drop("received_at")
    w = Window.partitionBy("session_id").orderBy("seq")
    top = s.withColumn("row", F.row_number().over(w)).where(F.col("row") <= n)
    split = segments.segments(top.drop("Lap"), max_segments=2)
    return split.select("session_id", "seq", "row", F.col("segment").alias("Lap"), "Time", *SIGNALS)


def clock_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each session's Time restarts per lap, keeps counting, mixes or never changes lap."""
    return segments.clock_mode(raw_samples(spark, tables), drop_copies=True)


def gps_dropout_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of consecutive samples without a usable GPS fix, in sessions with GPS."""
    return segments.gps_dropout_segments(raw_samples(spark, tables), drop_copies=True)


def arrival_order_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per session, samples that reached the server after later-logged ones, and the worst delay."""
    return segments.arrival_order_report(raw_samples(spark, tables), drop_copies=True)


def telemetry_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per session, stored rows, repeated rows and the defects of the distinct samples."""
    return reports.telemetry_quality(telemetry(spark, tables))


def tc_events_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Samples with traction-control code 34.

    Copies of a sample are identical, so the code filter runs before the
    dedupe and reaches the Parquet scan.
    """
    t = telemetry(spark, tables).where(F.col("TC_Intervention") == TC_CODE)
    return clean_samples(t).select("session_id", "seq", "Lap", "Time", "Latitude", "Longitude", "TRQPCTRD", "SLIP")


# ---------------------------------------------------------------- raw-sample signals


def _fixes(spark: SparkSession, tables: str) -> DataFrame:
    """Stored samples with a usable GPS fix, copies still present."""
    s = with_lap_key(raw_samples(spark, tables).select("session_id", "seq", "Lap", "Latitude", "Longitude"))
    return s.where(has_fix(F.col("Latitude"), F.col("Longitude")))


def raw_segment_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Geodesic metres each raw sample with a fix moved since the lap's previous fix."""
    s = signals.segment_steps(_fixes(spark, tables), ["session_id", "lap_no"], "seq", drop_copies=True)
    return s.select("session_id", "seq", F.col("lap_no").alias("Lap"), "step")


def raw_lap_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Running GPS distance along each lap over raw samples with a fix."""
    s = signals.segment_steps(
        _fixes(spark, tables), ["session_id", "lap_no"], "seq", running_name="distance", drop_copies=True
    )
    return s.select("session_id", "seq", F.col("lap_no").alias("Lap"), "distance")


def elapsed_axis(spark: SparkSession, tables: str) -> DataFrame:
    """Each sample's seconds since its lap's first sample, the axis for laps without GPS."""
    s = with_lap_key(samples(spark, tables).select("session_id", "seq", "Lap", "Time"))
    s = signals.with_elapsed(s, ["session_id", "lap_no"], "seq", name="elapsed")
    return s.select("session_id", "seq", F.col("lap_no").alias("Lap"), "elapsed")


def longitudinal_g(spark: SparkSession, tables: str) -> DataFrame:
    """Longitudinal acceleration in g derived from speed and time, per lap."""
    s = with_lap_key(raw_samples(spark, tables).select("session_id", "seq", "Lap", "Time", "Speed_kmh"))
    s = signals.with_derived_g(s, ["session_id", "lap_no"], "seq", drop_copies=True)
    return s.select("session_id", "seq", F.col("lap_no").alias("Lap"), "derived_g")


def resample_laps(spark: SparkSession, tables: str) -> DataFrame:
    """Every lap in 100 ms buckets anchored at its first time, before filling or distance."""
    raw = with_lap_key(nan_as_null(telemetry(spark, tables)))
    r = signals.resample(raw, ["session_id"], "lap_no", "seq", dedupe=True)
    return _out(r).select("session_id", "Lap", "bucket", "Time", *SIGNALS)


# ---------------------------------------------------------------- processed laps


def process_laps(spark: SparkSession, tables: str) -> DataFrame:
    """Every lap at 10 Hz with its track distance, from the stored table that event, marker and lap jobs read."""
    return _out(processed(spark, tables)).select(*PROCESSED_COLUMNS)


def _afr_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Processed rows with ``afr``, from the lambda sensor in sessions that have one."""
    lambda_afr = F.col("LAF1") * STOICHIOMETRIC_AFR
    return processed(spark, tables).withColumn("afr", F.when(F.col("has_lambda"), lambda_afr).otherwise(F.col("AFR")))


def tc_events(spark: SparkSession, tables: str) -> DataFrame:
    """Processed lap points where traction control intervened (code 34)."""
    return _out(events.tc_events(processed(spark, tables))).select(
        "session_id", "Lap", "pos", "Time", "Distance", "Latitude", "Longitude"
    )


def anti_jerk_events(spark: SparkSession, tables: str) -> DataFrame:
    """Processed lap points where anti-jerk control acted (code 81)."""
    return _out(events.anti_jerk_events(processed(spark, tables))).select(
        "session_id", "Lap", "pos", "Time", "Distance", "Latitude", "Longitude"
    )


def effective_afr(spark: SparkSession, tables: str) -> DataFrame:
    """Every processed row's air/fuel ratio, from the lambda sensor when the session has one."""
    return _out(_afr_rows(spark, tables)).select("session_id", "Lap", "pos", "afr")


def ideal_afr_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Processed lap points whose air/fuel ratio is within 13.0 to 13.9."""
    return _out(events.ideal_afr(_afr_rows(spark, tables))).select(
        "session_id", "Lap", "pos", "afr", "Distance", "Latitude", "Longitude"
    )


def lean_side(spark: SparkSession, tables: str) -> DataFrame:
    """Every processed row leaned right or left, with its side."""
    return _out(events.lean_side(processed(spark, tables))).select("session_id", "Lap", "pos", "side", "Lean_Angle")


def peak_lean(spark: SparkSession, tables: str) -> DataFrame:
    """The deepest right and left lean of every processed lap."""
    p = events.peak_lean(processed(spark, tables), ["session_id", "lap_no"])
    return _out(p).select("session_id", "Lap", "side", "pos", "Lean_Angle", "Distance", "Latitude", "Longitude")


def deep_lean(spark: SparkSession, tables: str) -> DataFrame:
    """Processed lap points within 20 degrees of their lap and side's deepest lean."""
    d = events.deep_lean(processed(spark, tables), ["session_id", "lap_no"])
    return _out(d).select("session_id", "Lap", "pos", "side", "Lean_Angle", "Latitude", "Longitude")


def distance_markers(spark: SparkSession, tables: str) -> DataFrame:
    """Markers about every 200 m along each processed GPS lap, each from the previous marker."""
    p = processed(spark, tables).where("gps")
    m = events.distance_markers(p, ["session_id", "lap_no"])
    return _out(m).select(
        "session_id", "Lap", "pos", "Distance", F.col("Distance").cast("long").alias("label"), "Latitude", "Longitude"
    )


def channel_means(spark: SparkSession, tables: str) -> DataFrame:
    """Per processed lap, the mean of each summary channel that had values."""
    return _out(events.channel_means(processed(spark, tables, fill=False), ["session_id", "lap_no"]))


def max_deceleration(spark: SparkSession, tables: str) -> DataFrame:
    """Per processed lap, minus its least longitudinal G."""
    return _out(events.max_deceleration(processed(spark, tables), ["session_id", "lap_no"]))


def track_center(spark: SparkSession, tables: str) -> DataFrame:
    """The mean position of each GPS session's processed track, for centring its map."""
    p = processed(spark, tables).where("gps")
    return events.track_center(p, ["session_id"])


def track_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each processed GPS lap's ordered positions, for drawing its line."""
    p = processed(spark, tables).where("gps")
    return _out(events.track_lines(p, ["session_id", "lap_no"]))


def lap_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """One feature row per processed lap: distance, speed, braking, events, air/fuel, lean peaks."""
    return _out(events.lap_features(_afr_rows(spark, tables), ["session_id", "lap_no"]))


# ---------------------------------------------------------------- comparisons


def best_lap_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """For every comparison request, A's best-lap samples then B's, relabelled and numbered."""
    return compare.best_lap_pairs(
        raw_samples(spark, tables), best(spark, tables), requests(spark, tables), drop_copies=True
    )


def labelled_best_laps(spark: SparkSession, tables: str) -> DataFrame:
    """Each request side's best-lap samples with their side-and-lap label."""
    return compare.labelled_best_laps(raw_samples(spark, tables), best(spark, tables), requests(spark, tables))


def pair_best_lap_delta(spark: SparkSession, tables: str) -> DataFrame:
    """The best lap times of both sessions of every request and their difference."""
    return compare.pair_best_lap_delta(best(spark, tables), requests(spark, tables))


def lap_time_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Per request: the time lap B has lost against lap A, every 10 m along the lap."""
    return sectors.lap_time_delta(telemetry(spark, tables), best(spark, tables), requests(spark, tables))


def braking_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Per request, brake by brake: where lap B brakes later than lap A, how fast it arrives and how hard it brakes."""
    return braking.braking_comparison(telemetry(spark, tables), best(spark, tables), requests(spark, tables))


def _split(spark: SparkSession, tables: str) -> DataFrame:
    """Combined best laps split into lap 1 and 2, written once for the comparison jobs."""
    rows = compare.combined_laps(raw_samples(spark, tables), best(spark, tables), requests(spark, tables), drop_copies=True)
    return materialize(rows, "comparison_rows")


def comparison_laps(spark: SparkSession, tables: str) -> DataFrame:
    """The two laps of each comparison after the time-reset split, with display labels."""
    return compare.comparison_laps(_split(spark, tables), requests(spark, tables))


def available_panels(spark: SparkSession, tables: str) -> DataFrame:
    """The chart panels each comparison can draw from the channels its laps carry."""
    return compare.available_panels(_split(spark, tables))


def processed_comparisons(spark: SparkSession, tables: str) -> DataFrame:
    """Both processed laps of every request, before filling, written for charts, maps and summaries."""
    return materialize(compare.process_comparisons(_split(spark, tables)), "processed_comparisons")


def compare_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Per request, both laps' channel means and maximum deceleration, side by side."""
    return compare.compare_pairs(processed_comparisons(spark, tables))


def comparison_summary_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each comparison as a short plain-text summary."""
    return compare.summary_text(compare_pairs(spark, tables), requests(spark, tables))


def coaching_prompts(spark: SparkSession, tables: str) -> DataFrame:
    """Each comparison summary wrapped in a request for rider, setup and team feedback."""
    return compare.coaching_prompts(comparison_summary_text(spark, tables))


def coaching_reports(spark: SparkSession, tables: str, client: str | None = None) -> DataFrame:
    """Written feedback per comparison: from the model ``client`` (``module:function``) if given, else by fixed rules."""
    if client:
        return coaching.model_reports(coaching_prompts(spark, tables), client)
    return coaching.offline_reports(compare_pairs(spark, tables), requests(spark, tables))


def comparison_traces(spark: SparkSession, tables: str) -> DataFrame:
    """Chart series of both laps of every comparison against lap distance."""
    return compare.comparison_traces(processed_comparisons(spark, tables))


def comparison_map_layers(spark: SparkSession, tables: str) -> DataFrame:
    """Map markers of both laps of every GPS comparison: distance, events, lean."""
    return compare.map_layers(processed_comparisons(spark, tables))


def comparison_maps(spark: SparkSession, tables: str) -> DataFrame:
    """The map of each GPS comparison: centre, both driven lines, distance and lean markers."""
    return compare.comparison_maps(processed_comparisons(spark, tables))


def align_pairs_by_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Both laps of each GPS comparison on a shared 10 m grid, with B minus A."""
    return compare.align_by_distance(processed_comparisons(spark, tables))


def top_speed_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Per comparison, the ten grid points where lap B loses most speed to lap A."""
    return compare.top_speed_losses(processed_comparisons(spark, tables))


# ---------------------------------------------------------------- sessions and reports


def current_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """The latest version of each session's metadata."""
    return current(spark, tables)


def sessions_enriched(spark: SparkSession, tables: str) -> DataFrame:
    """Current sessions with bike, rider and track details for reporting."""
    return reports.sessions_enriched(
        current(spark, tables),
        read_table(spark, tables, "bikes"),
        read_table(spark, tables, "riders"),
        read_table(spark, tables, "tracks"),
    )


def track_lap_records(spark: SparkSession, tables: str) -> DataFrame:
    """Best laps ranked per track, fastest first, with rider and bike."""
    return reports.track_lap_records(best(spark, tables), current(spark, tables))


def rider_track_bests(spark: SparkSession, tables: str) -> DataFrame:
    """Each rider's personal best per track and how many sessions it came from."""
    return reports.rider_track_bests(best(spark, tables), current(spark, tables))


def monthly_track_bests(spark: SparkSession, tables: str) -> DataFrame:
    """The fastest best lap per track and calendar month."""
    return reports.monthly_track_bests(best(spark, tables), current(spark, tables))


def approx_lap_time_quantiles_by_track(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 90th percentile of competitive lap times per track (sketch)."""
    return reports.lap_time_quantiles_by_track(
        laps.interior_laps(telemetry(spark, tables)), current(spark, tables)
    )


def approx_speed_percentiles_by_track(spark: SparkSession, tables: str) -> DataFrame:
    """Speed percentiles over all samples at each track (sketch)."""
    return reports.speed_percentiles_by_track(samples(spark, tables), current(spark, tables))


# ---------------------------------------------------------------- raw logger exports


def convert_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw export's data lines bound to the 19 canonical channels, as text."""
    return logger.convert(lines(spark, tables))


def load_raw_telemetry(spark: SparkSession, tables: str) -> DataFrame:
    """Converted export text parsed into typed channels."""
    return logger.parse_channels(logger.convert(lines(spark, tables)))


def unified_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Clean samples of all sessions: logged ones, and the raw export of each current session that has none.

    Export rows take their line number as ``seq``; lines without any value are no samples.
    Both kinds are dealt out by ranges of (session_id, seq), ready to be stored sorted.
    """
    logged = clean_samples(telemetry(spark, tables), ranges=True).drop("received_at")
    without = current(spark, tables).join(telemetry(spark, tables).select("session_id").distinct(), "session_id", "left_anti")
    # Written before the filter: it reads every value, and would otherwise parse every field again.
    typed = materialize(logger.parse_channels(logger.convert(lines(spark, tables))), "typed_exports")
    some_value = F.coalesce(*(F.col(c).cast("double") for c in CANONICAL)).isNotNull()
    exported = typed.where(some_value).join(without.select("session_id", "source_file"), "source_file").select(
        "session_id", F.col("line_no").alias("seq"), *CANONICAL, F.lit(None).cast("double").alias("LAF1"))
    exported = deal(exported, "session_id", "seq", n_rows=exported.count(), ranges=True)
    columns = ["session_id", "seq", "origin", *CANONICAL, "LAF1"]
    return logged.withColumn("origin", F.lit("telemetry")).select(*columns).unionByName(
        exported.withColumn("origin", F.lit("export")).select(*columns))


def extra_channels(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric channels of the raw exports beyond the canonical 19, in 100 ms buckets per lap."""
    return extras.extra_channels(lines(spark, tables))


def raw_file_status(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw export, whether it can be converted and compared, and what it lacks."""
    return logger.file_status(lines(spark, tables))


def header_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Raw exports grouped by exact header line, with the channels each header lacks."""
    return logger.header_variants(lines(spark, tables))


def converted_file_names(spark: SparkSession, tables: str) -> DataFrame:
    """The converted file name of every raw export."""
    return logger.converted_file_names(lines(spark, tables))
