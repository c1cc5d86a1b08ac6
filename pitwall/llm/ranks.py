"""Numbering rows and values, however many there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import materialize

ROWS = 10_000


def numbered(rows: DataFrame, groups: list[str], order: str, name: str, count: int) -> DataFrame:
    """Add ``name``: each row's number within its group by ``order``, from 0 without gaps.

    ``order`` is a column of 64-bit hashes.  Groups are cut into ranges of it,
    about ``ROWS`` rows each when a group holds all ``count`` rows; ranges are
    numbered on their own and start after the rows of the ranges before them.
    So no task sorts a whole group.  Rows of equal hashes are numbered in any
    order.  Null is a group like any other.
    """
    buckets = max(1, -(-count // ROWS))
    part = F.least(((F.col(order) / 2.0**64 + 0.5) * buckets).cast("long"), F.lit(buckets - 1))
    rows = rows.withColumn("_bucket", part)
    keys = [*groups, "_bucket"]
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        *(F.col(k).alias(f"_of_{k}") for k in keys), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    same: Column = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1
    return rows.withColumn("_own", own).join(offsets, same).withColumn(name, F.col("_own") + F.col("_offset")).select(
        *(c for c in rows.columns if c != "_bucket"), name)


def repeats(rows: DataFrame, column: str) -> bool:
    """Whether two rows share a value of ``column``, null included."""
    return not rows.groupBy(column).agg(F.count("*").alias("n")).where("n > 1").isEmpty()


def copies_numbered(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2... among the rows that share a value of ``column``, null included.

    Where nothing repeats, all are 0.  Otherwise the rows are written first,
    so that the numbers stay the same however often they are read.
    """
    if not repeats(rows, column):
        return rows.withColumn(name, F.lit(0).cast("long"))
    fixed = materialize(rows.withColumn("_spread", F.xxhash64(F.monotonically_increasing_id())), "ranks/copies")
    return numbered(fixed, [column], "_spread", name, fixed.count()).drop("_spread")


def value_ranks(rows: DataFrame, column: str) -> DataFrame:
    """The distinct values of a text column (``value``) with their place in its order (``rank``, from 0); null is first.

    Spark sorts them over many tasks; only the number of values per task is summed up in one.
    """
    ordered = materialize(
        rows.select(F.col(column).cast("string").alias("value")).distinct().orderBy(F.asc_nulls_first("value"))
        .withColumn("at", F.monotonically_increasing_id()),
        "ranks/values",
    ).withColumns({"part": F.shiftright("at", 33), "own": F.col("at").bitwiseAND(F.lit(2**33 - 1))})
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("part").agg(F.count("*").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return ordered.join(sizes, "part").select("value", (F.col("own") + F.col("offset")).alias("rank"))
