"""An append-only table of runs with a commit log, for upserts without a table format.

Each run writes its rows to ``<root>/data/run=<id>/`` and, only after that
write has committed, appends one row to ``<root>/log``.  Readers take data
from logged runs only, so a run interrupted half-way is invisible and every
key is served either wholly from its old run or wholly from its new one.
A run that is logged already is left as it is, so a replayed batch neither
doubles rows nor hides them from readers while it runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import run_id

LOG_SCHEMA = "run string, committed_at timestamp, base boolean"


def append_run(df: DataFrame, root: str, run: str | None = None, base: bool = False) -> str:
    """Write ``df`` as a new run and log it; returns the run id.

    Run ids are text that sorts in run order and is never all digits (a
    folder name of digits would be read back as a number).  A ``base`` run
    holds the whole current view; readers ignore every run before it.
    """
    run = run or run_id()
    root = root.rstrip("/")
    if is_logged(df.sparkSession, root, run):
        return run
    df.write.mode("overwrite").parquet(f"{root}/data/run={run}")
    spark = df.sparkSession
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame([(run, now, base)], LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{root}/log")
    return run


def read_run(spark: SparkSession, root: str, run: str) -> DataFrame:
    """The rows of one run."""
    return spark.read.parquet(f"{root.rstrip('/')}/data/run={run}")


def committed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every logged run, with their ``run`` id."""
    root = root.rstrip("/")
    data = spark.read.option("basePath", f"{root}/data").parquet(f"{root}/data/run=*").withColumn(
        "run", F.col("run").cast("string")
    )
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")
    # The newest base run id is one value of the small commit log.
    since = log.where(F.col("base")).agg(F.max("run")).first()[0]
    runs = log if since is None else log.where(F.col("run") >= since)
    return data.join(runs.select("run"), "run", "left_semi")


def latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """For each key, the rows of the most recent logged run that holds it."""
    rows = committed_rows(spark, root)
    newest = rows.groupBy(*keys).agg(F.max("run").alias("run"))
    return rows.join(newest, [*keys, "run"], "left_semi").drop("run")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the most recent logged run (for stores that write whole snapshots).

    The newest run id comes from the small log; the semi-join on the ``run``
    partition column lets the scan prune every older run's files.
    """
    root = root.rstrip("/")
    newest = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").agg(F.max("run").alias("run"))
    return committed_rows(spark, root).join(newest, "run", "left_semi").drop("run")


def has_log(spark: SparkSession, root: str) -> bool:
    """Whether any run was ever committed to the store."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/log")
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def is_logged(spark: SparkSession, root: str, run: str) -> bool:
    """Whether the run was written and committed before."""
    return has_log(spark, root) and not spark.read.schema(LOG_SCHEMA).parquet(
        f"{root.rstrip('/')}/log").where(F.col("run") == run).isEmpty()


def runs_up_to(spark: SparkSession, root: str, run: str) -> DataFrame:
    """Rows of every logged run whose id is at most ``run`` (batch ids order as text)."""
    return committed_rows(spark, root).where(F.col("run") <= run).drop("run")


def snapshot_before(spark: SparkSession, root: str, run: str) -> DataFrame | None:
    """Rows of the newest logged run before ``run``, or None if there is none.

    A replayed batch reads the same snapshot as its first attempt, because
    its own run is never before itself.
    """
    if not has_log(spark, root):
        return None
    root = root.rstrip("/")
    prior = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").where(F.col("run") < run)
    newest = prior.agg(F.max("run").alias("run"))
    return committed_rows(spark, root).join(newest, "run", "left_semi").drop("run")


def compact(spark: SparkSession, root: str, view: DataFrame) -> str:
    """Write ``view`` (the store's current content) as a base run; later reads skip older runs.

    The base run's id sorts just after the newest logged run, so runs logged
    later still apply on top of it.  Older runs stay on disk untouched.
    """
    root = root.rstrip("/")
    newest = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").agg(F.max("run")).first()[0]
    return append_run(view, root, run=f"{newest}-base", base=True)
