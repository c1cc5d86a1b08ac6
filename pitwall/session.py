"""Where jobs keep intermediate tables, stream checkpoints and stores.

Everything a job writes for its own later use goes under the shared folder the
cluster names in ``spark.checkpoint.dir``; executors can be lost at any time,
so lineage is cut by writing a table there rather than by caching on a worker.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1 << 18


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, without a trailing slash."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, NFS) "
            "that every executor can reach"
        )
    return path.rstrip("/")


def run_id() -> str:
    """A sortable identifier for one run of a job."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/pitwall/{job}/{run_id()}"


def deal(df: DataFrame, *keys: str, n_rows: int, ranges: bool = False) -> DataFrame:
    """Partition ``df`` by ``keys`` into tasks of about ``ROWS_PER_TASK`` rows, given its ``n_rows`` rows.

    Samples take many times more memory than their compressed shuffle files, by
    whose size Spark would merge partitions.  A task's memory therefore follows
    a number of rows here, however large the archive.  With ``ranges`` each task gets
    a range of the keys' order, for tables that are stored sorted.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
    return df.repartitionByRange(tasks, *keys) if ranges else df.repartition(tasks, *keys)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later jobs that reuse the table start from the written files, so a lost
    executor costs one re-read instead of recomputing the whole lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
