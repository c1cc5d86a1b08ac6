"""Reading the archive's Parquet tables and cleaning the sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pitwall.functions.numbers import nan_to_null
from pitwall.session import deal


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` of the archive folder ``tables`` (one Parquet dataset per table)."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN in any floating-point column becomes null; other columns are unchanged."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def clean_samples(telemetry: DataFrame, n_rows: int | None = None, ranges: bool = False) -> DataFrame:
    """One row per logged sample: copies with equal (session_id, seq) count once, NaN is null.

    Stored copies of a sample are identical, so any one of them is kept.  The
    rows are dealt out by the sample key itself, so a long session is spread over
    many tasks, and before copies are dropped, since few samples have any and a
    task would have to hold all it read.  ``n_rows`` may say how many rows there
    are at most, to save counting them.  With ``ranges`` each task gets a range of
    the key's order, so that a sorted table can be written without another shuffle.
    """
    key = ["session_id", "seq"]
    n_rows = telemetry.count() if n_rows is None else n_rows
    return nan_as_null(deal(telemetry, *key, n_rows=n_rows, ranges=ranges).dropDuplicates(key))


def with_lap_key(df: DataFrame, lap: str = "Lap", name: str = "lap_no") -> DataFrame:
    """Add the lap key: the logged lap number, with a blank lap counted as lap 0."""
    return df.withColumn(name, F.coalesce(F.col(lap), F.lit(0)).cast("int"))


def missing_columns(df: DataFrame, names: list[str]) -> list[str]:
    """The listed columns that ``df`` lacks, in the listed order (names match exactly)."""
    have = set(df.columns)
    return [n for n in names if n not in have]


def require_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` unchanged, or ValueError naming the required columns it lacks."""
    lacking = missing_columns(df, names)
    if lacking:
        raise ValueError(f"missing required columns: {', '.join(lacking)}")
    return df
