"""Mix sources to target weights by choosing whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.ranks import copies_numbered, numbered
from pitwall.llm.words import small_batches, words_of
from pitwall.session import materialize

#: Words of a source's budget that are left to exact subset sums.
EXACT = 4096


def with_size(docs: DataFrame, text_col: str = "text", column: str = "size") -> DataFrame:
    """Add the number of words of each whole text; null has none.  A column of that name is replaced."""
    docs = docs.drop(column)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            n = np.diff(words_of(batch[text_col]).first)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())], [*batch.schema.names, column])

    return docs.mapInArrow(count, T.StructType([*docs.schema.fields, T.StructField(column, T.LongType())]))


def targets(sizes: dict[str | None, int], weights: list[int], share: float, most: float) -> dict[str | None, float]:
    """Share out ``share`` of all sizes by weight; a source stops at ``most`` times its size and
    what it leaves is shared again.  Sources in code point order, null last, take the weights in turn."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    given: dict[str | None, float] = {}
    budget = share * sum(sizes.values())
    while len(given) < len(order):
        free = [s for s in order if s not in given]
        unit = max(0.0, budget - sum(given.values())) / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most * sizes[s]]
        given |= {s: most * sizes[s] for s in full} if full else {s: unit * weight[s] for s in free}
    return given


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``, or just below.

    An even share of every length comes first, then long documents while they
    fit.  The last ``EXACT`` words or so are a bounded knapsack: dynamic
    programming over reachable sums, kept as the bits of one integer.
    """
    take = (counts * (budget / max(1, int((lengths * counts).sum())))).astype(np.int64)
    take = np.minimum(take, counts)
    left = budget - int((take * lengths).sum())
    for i in np.argsort(-lengths):
        if lengths[i] > 0 and left > EXACT:
            more = min(int(counts[i] - take[i]), (left - EXACT) // int(lengths[i]))
            take[i] += more
            left -= more * int(lengths[i])
    within = (1 << left + 1) - 1
    reached, steps = 1, []
    for i in np.argsort(lengths):
        room = min(int(counts[i] - take[i]), left // max(1, int(lengths[i]))) if lengths[i] else 0
        part = 1
        while room > 0 and not reached >> left & 1:
            part = min(part, room)
            steps.append((i, part, reached))
            reached |= reached << part * int(lengths[i]) & within
            room, part = room - part, part * 2
    at = reached.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= part * int(lengths[i])
    return take


def plan_mix(
    sized: DataFrame,
    weights: list[int],
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
    copy_col: str = "copy",
) -> DataFrame:
    """Per source and document length: how often documents are taken.

    ``sized`` has the id, its number among rows of that id, the source and ``size``.  A source whose target is q times
    its size and more takes every document q times.  What remains is fitted by
    length counts (``fit_budget``), and that many documents of each length are
    taken once more: those with the least seeded hashes, up to ``cut``.
    Returns ``source_key``, ``length``, ``source_size``, ``target``, ``every`` and ``cut``.
    Per source only its lengths and their counts meet in one task; one row per
    source reaches the driver.
    """
    rows = materialize(
        sized.select(F.col(source_col).alias("source_key"), F.col("size").alias("length"),
                     F.xxhash64(F.lit(seed), id_col, copy_col).alias("order")), "mixture/sizes")
    totals = {r[0]: r[1] for r in rows.groupBy("source_key").agg(F.sum("length")).collect()}
    goal = targets(totals, weights, share, most)
    kind = rows.schema["source_key"].dataType
    known = sized.sparkSession.createDataFrame(
        [(s, totals[s], float(goal[s])) for s in totals],
        T.StructType([T.StructField("source_key", kind), T.StructField("source_size", T.LongType()),
                      T.StructField("target", T.DoubleType())]))
    goals = {s: (totals[s], goal[s]) for s in totals}

    def fit(table: pa.Table) -> pa.Table:
        size, target = goals[table["source_key"][0].as_py()]
        every = int(target // size) if size else 0
        lengths, counts = table["length"].to_numpy(), table["texts"].to_numpy()
        extra = fit_budget(lengths, counts, round(target - every * size)) if size else np.zeros(len(lengths), np.int64)
        return table.select(["source_key", "length"]).append_column(
            "every", pa.array(np.full(len(lengths), every), pa.int64())).append_column("extra", pa.array(extra, pa.int64()))

    lengths = rows.groupBy("source_key", "length").agg(F.count("*").alias("texts"))
    fitted = materialize(
        lengths.groupBy("source_key").applyInArrow(
            fit, f"source_key {kind.simpleString()}, length long, every long, extra long"), "mixture/plan")
    ranked = numbered(rows, ["source_key", "length"], "order", "number", rows.count())
    same = lambda a, b: a["source_key"].eqNullSafe(b["source_key"])
    some = fitted.where("extra > 0")
    cuts = (
        ranked.join(some, same(ranked, some) & (ranked["length"] == some["length"]) & (F.col("number") < F.col("extra")))
        .groupBy(ranked["source_key"], ranked["length"]).agg(F.max("order").alias("cut"))
        .select(F.col("source_key").alias("cut_source"), F.col("length").alias("cut_length"), "cut")
    )
    return (
        fitted.join(known, same(fitted, known)).drop(known["source_key"])
        .join(cuts, F.col("source_key").eqNullSafe(F.col("cut_source")) & (F.col("length") == F.col("cut_length")), "left")
        .select("source_key", "length", "source_size", "target", "every", "cut")
    )


def mix(
    sized: DataFrame,
    weights: list[int],
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add to documents with ``size`` how often the mix takes each (``times``), with ``source_size`` and ``target``.

    Each source's taken words come within a few words of its target, and no
    document is taken more than ``most`` times, a whole number.  The choice depends only on ids, sizes, sources and
    ``seed``, so reruns agree.  Null sources are one source.  Rows that share an id are chosen one by one,
    and so are rows without any.  Documents without words cost nothing and follow their source's whole
    repeats.  Columns named like the added ones are replaced.
    """
    kept = sized.drop("times", "source_size", "target").columns
    sized = copies_numbered(sized.select(kept), id_col, "_copy")
    plan = plan_mix(sized, weights, share, most, id_col, source_col, seed, "_copy")
    order = F.xxhash64(F.lit(seed), sized[id_col], sized["_copy"])
    on = sized[source_col].eqNullSafe(plan["source_key"]) & (sized["size"] == plan["length"])
    return sized.join(plan, on).select(
        *(sized[c] for c in kept), "source_size", "target",
        (F.col("every") + F.coalesce((order <= F.col("cut")).cast("long"), F.lit(0))).alias("times"))
