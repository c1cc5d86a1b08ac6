"""Structured Streaming jobs: conversion, ingest, best laps, TC events and summaries as data arrives.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch as a run of a :mod:`pitwall.sources.store` store, keyed by the
batch id.  A batch that is replayed after a failure overwrites its own run,
so a stop and restart neither loses nor repeats rows; readers take logged
runs only.  No job drops late data: there is no watermark, and state that
must outlive a batch is either a small streaming aggregate (one row per lap
or per request) or a store the next batch reads back.

``start_*`` functions start a query on a streaming DataFrame; ``*_table``
functions read a job's current result.  The ``run_*`` functions take the
archive folder, process everything that is there (``availableNow``) and
return the result, so the streaming and the batch jobs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.channels import TC_CODE
from pitwall.functions.numbers import nan_to_null
from pitwall.operators import compare, laps
from pitwall.session import materialize, scratch_path
from pitwall.sources import logger, store
from pitwall.sources.tables import clean_samples, nan_as_null, read_table, with_lap_key

TC_COLUMNS = ["session_id", "seq", "Lap", "Time", "Latitude", "Longitude", "TRQPCTRD", "SLIP"]


def _run(batch_id: int) -> str:
    return f"batch-{batch_id:020d}"


def table_stream(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of archive table ``name`` (a Parquet file or a folder of them)."""
    path = f"{tables.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    is_dir = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables)


def _start(df: DataFrame, root: str, handler, trigger: dict | None, name: str, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", f"{root}/checkpoint").queryName(
        name
    ).foreachBatch(handler)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


# ---------------------------------------------------------------- telemetry ingest


def start_ingest(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each batch of telemetry, copies within it dropped and NaN as null."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append_run(clean_samples(batch), f"{root}/samples", _run(batch_id))

    return _start(stream, root, handle, trigger, f"ingest_{abs(hash(root))}")


def ingested_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean sample table: one row per (session_id, seq) over every logged batch.

    Chunks re-sent in a later batch are collapsed here, on read.
    """
    return clean_samples(store.committed_rows(spark, f"{root}/samples").drop("run"))


# ---------------------------------------------------------------- TC events


def start_tc_events(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append traction-control samples (code 34) of each batch."""
    events = stream.where(F.col("TC_Intervention") == TC_CODE).select(*TC_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append_run(nan_as_null(batch.dropDuplicates(["session_id", "seq"])), f"{root}/events", _run(batch_id))

    return _start(events, root, handle, trigger, f"tc_{abs(hash(root))}")


def compact_ingest(spark: SparkSession, root: str) -> str:
    """Rewrite the ingested samples as one base run, so reads skip the per-batch runs before it."""
    return store.compact(spark, f"{root}/samples", ingested_table(spark, root))


def tc_events_table(spark: SparkSession, root: str) -> DataFrame:
    rows = store.committed_rows(spark, f"{root}/events").drop("run")
    return rows.dropDuplicates(["session_id", "seq"]).select(*TC_COLUMNS)


# ---------------------------------------------------------------- best laps


def start_best_laps(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-lap largest time and missing-time flag as streaming state; update best laps.

    The lap aggregate is the only state (one row per lap, in the checkpoint);
    copies and late chunks only raise a lap's maximum or set its flag, which
    is why repeated chunks need no dedupe.  Each batch's changed laps are
    merged into a lap store, and the best laps of the sessions they touch are
    recomputed; a session that no longer has a best lap gets an empty row.
    """
    t = nan_to_null(F.col("Time"))
    lap_state = (
        with_lap_key(stream)
        .groupBy("session_id", "lap_no")
        .agg(F.max(t).alias("max_time"), F.min(t).alias("min_time"), F.max(t.isNull()).alias("has_null_time"))
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        run = _run(batch_id)
        spark = changed.sparkSession
        store.append_run(changed, f"{root}/laps", run)
        # Read the written run back rather than computing the stateful batch twice.
        touched = store.read_run(spark, f"{root}/laps", run).select("session_id").distinct()
        lap_rows = store.latest_per_key(spark, f"{root}/laps", ["session_id", "lap_no"]).join(
            touched, "session_id", "left_semi"
        )
        best = laps.best_laps(lap_rows)
        rows = touched.join(best, "session_id", "left")
        store.append_run(rows, f"{root}/best", run)

    return _start(lap_state, root, handle, trigger, f"best_{abs(hash(root))}", mode="update")


def best_laps_table(spark: SparkSession, root: str) -> DataFrame:
    rows = store.latest_per_key(spark, f"{root}/best", ["session_id"])
    return rows.where(F.col("best_lap").isNotNull()).select(
        "session_id", "best_lap", "lap_time", "first_lap", "last_lap", "n_laps"
    )


# ---------------------------------------------------------------- conversion


def start_convert(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Convert logger lines as they arrive; lines seen before their file's header wait for it.

    Headers are kept in a store.  Each batch converts its data lines and the
    lines still waiting whose header is now known; the rest wait in a
    pending snapshot written for the next batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = _run(batch_id)
        store.append_run(batch.where(F.col("line_no") == logger.HEADER_LINE), f"{root}/headers", run)
        known = store.runs_up_to(spark, f"{root}/headers", run)
        waiting = store.snapshot_before(spark, f"{root}/pending", run)
        data = batch.where(F.col("line_no") > logger.HEADER_LINE)
        if waiting is not None:
            data = data.unionByName(waiting)
        with_header = data.join(known.select("source_file").distinct(), "source_file", "left_semi")
        still_waiting = data.join(known.select("source_file").distinct(), "source_file", "left_anti")
        converted = logger.convert(with_header.unionByName(known))
        store.append_run(converted, f"{root}/converted", run)
        store.append_run(still_waiting, f"{root}/pending", run)

    return _start(stream, root, handle, trigger, f"convert_{abs(hash(root))}")


def converted_table(spark: SparkSession, root: str) -> DataFrame:
    rows = store.committed_rows(spark, f"{root}/converted").drop("run")
    return rows.dropDuplicates(["source_file", "line_no"])


# ---------------------------------------------------------------- comparison summaries


def start_summaries(stream: DataFrame, telemetry: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Summarise each new comparison request against the sample archive.

    Requests seen before are dropped by a streaming dedupe on request_id (its
    state is one key per request).  The archive's clean samples and best
    laps are written once under ``root`` and joined to every batch.
    """
    samples = materialize(clean_samples(telemetry), "summary_samples")
    best = materialize(laps.best_laps_of(telemetry), "summary_best_laps")
    new = stream.dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = materialize(compare.best_lap_pairs(samples, best, batch), "summary_pairs")
        split = materialize(compare.split_pairs(pairs), "summary_rows")
        processed = materialize(compare.process_comparisons(split), "summary_processed")
        text = compare.summary_text(compare.compare_pairs(processed), batch)
        store.append_run(text, f"{root}/summaries", _run(batch_id))

    return _start(new, root, handle, trigger, f"summaries_{abs(hash(root))}")


def summaries_table(spark: SparkSession, root: str) -> DataFrame:
    rows = store.committed_rows(spark, f"{root}/summaries").drop("run")
    return rows.dropDuplicates(["request_id"]).select("request_id", "summary")


# ---------------------------------------------------------------- whole-archive runs


def _until_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the archive's telemetry as a stream to completion; the clean sample table."""
    root = scratch_path(spark, "ingest_telemetry_stream")
    _until_done(start_ingest(table_stream(spark, tables, "telemetry"), root, {"availableNow": True}))
    return ingested_table(spark, root)


def run_tc_events(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the archive's telemetry for traction-control events; one row per distinct event sample."""
    root = scratch_path(spark, "tc_events_stream")
    _until_done(start_tc_events(table_stream(spark, tables, "telemetry"), root, {"availableNow": True}))
    return tc_events_table(spark, root)


def run_best_laps(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain best laps over the archive's telemetry as a stream; the final best-lap table."""
    root = scratch_path(spark, "best_laps_stream")
    _until_done(start_best_laps(table_stream(spark, tables, "telemetry"), root, {"availableNow": True}))
    return best_laps_table(spark, root)


def run_convert(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the archive's logger lines as a stream; the converted rows once all lines arrived."""
    root = scratch_path(spark, "convert_logs_stream")
    _until_done(start_convert(table_stream(spark, tables, "logger_lines"), root, {"availableNow": True}))
    return converted_table(spark, root)


def run_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the archive's comparison requests as a stream against its telemetry."""
    root = scratch_path(spark, "comparison_summaries_stream")
    telemetry = read_table(spark, tables, "telemetry")
    _until_done(start_summaries(table_stream(spark, tables, "compare_requests"), telemetry, root, {"availableNow": True}))
    return summaries_table(spark, root)
