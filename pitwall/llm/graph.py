"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize


def components(edges: DataFrame, job: str) -> DataFrame:
    """Component of every node that has an edge: (id, component), the least id reachable.

    ``edges`` has columns ``one`` and ``other``; loops and repeated edges are
    allowed.  Each round first links every node's larger neighbours to its
    least neighbour, then its smaller ones (large-star and small-star), which
    shortens paths to a star in a number of rounds that grows with the
    logarithm of the graph's size.  Only edges are stored, each round's as a
    table in the shared folder, so a lost executor costs a re-read.
    """
    both = lambda e: e.select("one", "other").union(e.select(F.col("other").alias("one"), F.col("one").alias("other")))
    edges = materialize(edges.where("one != other").distinct(), f"{job}/edges")
    before = None
    while True:
        near = both(edges)
        least = near.groupBy("one").agg(F.min("other").alias("least"))
        large = (
            near.join(least, "one").where("other > one")
            .select(F.col("other").alias("one"), F.least("one", "least").alias("other"))
        ).distinct()
        down = large.select(F.greatest("one", "other").alias("one"), F.least("one", "other").alias("other"))
        root = down.groupBy("one").agg(F.min("other").alias("least"))
        small = down.join(root, "one").select(
            F.explode(F.array(F.struct("one", F.col("least").alias("other")),
                              F.struct(F.col("other").alias("one"), F.col("least").alias("other")))).alias("e")
        ).select("e.*").where("one != other").distinct()
        edges = materialize(small, f"{job}/edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("one", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("one").alias("id"), F.col("other").alias("component"))
        before = state
