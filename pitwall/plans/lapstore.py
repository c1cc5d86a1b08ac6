"""A stored table of processed laps that every lap job reads and that only changed sessions are added to.

Processing an archive (resampling, distance) costs far more than any job on
its result, so the result is kept.  ``<root>/laps`` holds processed rows and
``<root>/sessions`` one row per session and refresh: what its samples were, and
which run holds its current rows.  A refresh is complete once its session rows
are logged, so readers see a session wholly as it was or wholly as it is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.channels import SIGNALS
from pitwall.operators.compare import filled
from pitwall.operators.signals import processed_laps
from pitwall.session import materialize, run_id, shared_dir
from pitwall.sources import store
from pitwall.sources.tables import nan_as_null, read_table, with_lap_key


#: Raise this when laps are processed by other rules, so that archives get a new table.
RULES = 1


def session_contents(telemetry: DataFrame) -> DataFrame:
    """Per session: ``n_samples``, ``content`` (a checksum of its samples) and whether it has a lambda sensor.

    Copies of a sample count once, and neither order nor arrival matters, so
    chunks that are sent again leave a session's row as it is.
    """
    values = [c for c in telemetry.columns if c != "received_at"]
    sample = nan_as_null(telemetry).groupBy("session_id", "seq").agg(
        F.max(F.xxhash64(*values)).alias("value"), F.max(F.col("LAF1").isNotNull()).alias("has_lambda"))
    return sample.groupBy("session_id").agg(
        F.count("*").alias("n_samples"), F.bit_xor("value").alias("content"), F.max("has_lambda").alias("has_lambda"))


def refreshes(spark: SparkSession, root: str) -> tuple[int, str]:
    """How many refreshes the store has seen, and the run id of the last one (empty if none)."""
    if not store.has_log(spark, f"{root}/sessions"):
        return 0, ""
    log = spark.read.schema(store.LOG_SCHEMA).parquet(f"{root}/sessions/log")
    return tuple(log.agg(F.count("*"), F.max("run")).first())


def refresh(telemetry: DataFrame, root: str, version: str = "") -> int:
    """Bring the store at ``root`` up to date with ``telemetry``; returns how many sessions changed.

    Sessions whose samples differ from those processed last are processed anew
    as a whole and replace their old rows; sessions that are gone lose theirs.
    ``version`` names the state of the input and ends the run's id, so the
    newest id tells whether the input changed since.
    """
    spark = telemetry.sparkSession
    seen, _ = refreshes(spark, root)
    run = f"{run_id()}-{version}"
    now = session_contents(telemetry)
    if seen:
        known = store.latest_per_key(spark, f"{root}/sessions", ["session_id"])
        same = F.col("new.n_samples").eqNullSafe(F.col("old.n_samples")) & F.col("new.content").eqNullSafe(F.col("old.content"))
        now = now.alias("new").join(known.alias("old"), "session_id", "full_outer").where(~same).select(
            "session_id", "new.n_samples", "new.content", "new.has_lambda")
    changed = materialize(now, "processed_laps_changes")
    n_changed = changed.count()
    if n_changed or not seen:
        rows = telemetry.join(changed.select("session_id"), "session_id", "left_semi") if seen else telemetry
        laps = processed_laps(with_lap_key(nan_as_null(rows)), lap="lap_no", fill=False, dedupe=True)
        laps.write.mode("errorifexists").parquet(f"{root}/laps/laps_run={run}")
    store.append_run(changed.withColumns({"refresh": F.lit(seen + 1), "laps_run": F.lit(run)}), f"{root}/sessions", run)
    return n_changed


def read(spark: SparkSession, root: str, fill: bool = True) -> DataFrame:
    """The current processed rows: ``session_id``, ``lap_no``, ``pos``, Time, Distance, signals, ``gps``,
    ``has_lambda`` and ``refresh`` (the number of the refresh that processed the session).

    ``fill=False`` keeps the gaps of GPS laps, which show what channels had values.
    """
    current = materialize(store.latest_per_key(spark, f"{root}/sessions", ["session_id"]).select(
        "session_id", "laps_run", "has_lambda", "refresh"), "processed_laps_sessions")
    rows = spark.read.parquet(f"{root}/laps").join(current, ["session_id", "laps_run"]).select(
        "session_id", "lap_no", "pos", "Time", "Distance", *SIGNALS, "gps", "has_lambda", "refresh")
    return filled(rows) if fill else rows


def file_version(spark: SparkSession, path: str) -> str:
    """A checksum of the names, sizes and times of a table's files; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    n, size, mark = files.agg(
        F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return f"{n}-{size}-{mark}"


def archive_laps(spark: SparkSession, tables: str, fill: bool = True) -> DataFrame:
    """The processed laps of an archive, from its store under the shared folder.

    The store is refreshed first if the archive's telemetry files changed since
    its last use; otherwise no sample is read.
    """
    name = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16]
    root = f"{shared_dir(spark)}/pitwall/processed_laps/{name}-{RULES}"
    version = file_version(spark, f"{tables.rstrip('/')}/telemetry.parquet")
    if not refreshes(spark, root)[1].endswith(f"-{version}"):
        refresh(read_table(spark, tables, "telemetry"), root, version)
    return read(spark, root, fill)
