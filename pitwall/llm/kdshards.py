"""Cut a corpus into shards of near-equal bytes with a k-d tree over its metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.ranks import value_ranks

BINS = 4096
#: A coordinate is 24 bits of the value, 20 of the text's checksum and 18 of a row hash.
VALUE, TEXT, ROW = 24, 20, 18


def with_order(docs: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the place of a text column's value among its distinct values; null is first."""
    ranks = value_ranks(docs, column).withColumnsRenamed({"value": "_value", "rank": name})
    return docs.join(ranks, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")


@dataclass
class Node:
    leaves: int
    first: int
    split: tuple[int, int] | None = None
    sides: tuple[Node, Node] | None = None

    def sql(self, leaf: str = "first") -> str:
        if self.sides is None:
            return str(getattr(self, leaf))
        dimension, bound = self.split
        low, high = self.sides
        return f"CASE WHEN x[{dimension}] < {bound}L THEN {low.sql()} ELSE {high.sql()} END"


def plan_shards(rows: DataFrame, dimensions: int, shards: int, tolerance: float = 0.0005) -> Node:
    """Grow the tree over rows (x array<long>, size).

    All open nodes of a depth are split together.  A node is cut on the
    dimension in which it is widest, at the weighted quantile that gives each
    side its share of shards (the median for even counts).  The quantile is
    found by histograms of ``BINS`` bins, each pass zooming into the bin that
    holds it, until that bin weighs next to nothing.  Only bin totals reach
    the driver, at most ``BINS`` per shard.
    """
    root = Node(shards, 0)
    open_nodes = [root] if shards > 1 else []
    while open_nodes:
        at = {node.first: node for node in open_nodes}
        placed = rows.withColumn("node", F.expr(root.sql())).where(F.col("node").isin(list(at)))
        ends = [f(F.expr(f"x[{d}]")).alias(f"{n}{d}") for d in range(dimensions) for n, f in (("lo", F.min), ("hi", F.max))]
        search = {}
        for r in placed.groupBy("node").agg(F.sum("size").alias("size"), *ends).collect():
            wide = [(r[f"hi{d}"] >> TEXT + ROW) - (r[f"lo{d}"] >> TEXT + ROW) for d in range(dimensions)]
            d = wide.index(max(wide))
            node = at[r["node"]]
            search[r["node"]] = {
                "d": d, "lo": r[f"lo{d}"], "hi": r[f"hi{d}"] + 1, "before": 0,
                "want": r["size"] * (node.leaves // 2) / node.leaves, "enough": tolerance * r["size"] / node.leaves,
            }
        for node in open_nodes:  # nodes without rows keep all shards on one side
            node.split = (0, 0)
        todo = dict(search)
        while todo:
            step = {k: max(1, -(-(s["hi"] - s["lo"]) // BINS)) for k, s in todo.items()}
            case = " ".join(
                f"WHEN node = {k} AND x[{s['d']}] >= {s['lo']}L AND x[{s['d']}] < {s['hi']}L "
                f"THEN (x[{s['d']}] - {s['lo']}L) div {step[k]}L" for k, s in todo.items())
            bins = (
                placed.withColumn("bin", F.expr(f"CASE {case} END")).where("bin is not null")
                .groupBy("node", "bin").agg(F.sum("size").alias("size")).collect()
            )
            for k, s in list(todo.items()):
                low, width = s["lo"], step[k]
                for b, size in sorted((r["bin"], r["size"]) for r in bins if r["node"] == k):
                    s["lo"], s["hi"] = low + b * width, min(low + (b + 1) * width, s["hi"] if width == 1 else 2**63 - 1)
                    if s["before"] + size >= s["want"]:
                        break
                    s["before"] += size
                if width == 1 or size <= s["enough"]:
                    nearer = s["before"] + size - s["want"] < s["want"] - s["before"]
                    at[k].split = (s["d"], s["hi"] if nearer else s["lo"])
                    del todo[k]
        for node in open_nodes:
            half = node.leaves // 2
            node.sides = Node(half, node.first), Node(node.leaves - half, node.first + half)
        open_nodes = [side for node in open_nodes for side in node.sides if side.leaves > 1]
    return root


def coordinates(docs: DataFrame, dimensions: list[Column], id_col: str, text_col: str) -> Column:
    """Each dimension scaled to whole numbers, with ties split by text and then by row,
    so that equal texts stay together unless a cut must fall among them."""
    named = [F.coalesce(d.cast("double"), F.lit(0.0)) for d in dimensions]
    ends = docs.agg(*(f(d) for d in named for f in (F.min, F.max))).first()
    tie = (
        F.shiftleft(F.shiftright(F.coalesce(F.crc32(F.col(text_col).cast("binary")), F.lit(0)), 32 - TEXT), ROW)
        + F.pmod(F.xxhash64(id_col), F.lit(1 << ROW))
    )
    scaled = []
    for i, d in enumerate(named):
        low, high = ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0
        value = ((d - low) / ((high - low) or 1.0) * (2**VALUE - 1)).cast("long")
        scaled.append(F.shiftleft(value, TEXT + ROW) + tie)
    return F.array(*scaled)


def shard_expression(root: Node) -> Column:
    """The shard of a row with coordinates ``x``, as one nested conditional."""
    return F.expr(root.sql()).cast("int")
