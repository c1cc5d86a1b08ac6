"""Join texts whose sets of word shingles are similar, exactly, with signature trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import tally
from pitwall.llm.graph import components
from pitwall.llm.neardup import shingles
from pitwall.llm.signatures import links_between
from pitwall.llm.words import mix
from pitwall.session import materialize

#: Shingles on either side of a block of comparisons.
BLOCK = 1 << 20

#: Counts only order shingles from the rarest on.  Above this they count as equally
#: common, and all texts then order them by their hashes alike.
COMMON = 2**32 - 1

FOUND = "id {id}, n long, a long, b long, shingles array<long>, rare array<long>"


def _sets(texts: pa.ChunkedArray, size: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Every text's sorted distinct shingles, and over all of them: distinct hashes, each one's place, and counts."""
    hashes, first = shingles(texts, size)
    sets = [np.unique(hashes[s:e]) for s, e in zip(first[:-1], first[1:], strict=True)]
    return sets, *np.unique(np.concatenate([*sets, hashes[:0]]), return_inverse=True, return_counts=True)


def sets_that_may_link(
    docs: DataFrame, shingle_words: int, percent: int, chunk_bytes: int = tally.CHUNK_BYTES
) -> DataFrame:
    """Per text (id, text): its number of shingles ``n``, a 128-bit key of its set (``a``, ``b``), and for sets
    that may have a partner the whole set and its ``rare`` shingles.

    Shingles are counted over all texts.  A partner shares at least ``percent``
    of a set, so a set with more shingles of its own than the rest allows has
    none.  Ordered from the rarest shingle on, partners also share one of the
    first ``n - percent * n + 1``: those of them that occur elsewhere are ``rare``.
    """
    chunks = tally.chunk_count(docs, "text", chunk_bytes)
    texts = docs.withColumn("chunk", tally.chunk_of(chunks, "id", "text")).repartition("chunk")

    def list_shingles(key: tuple, table: pa.Table) -> pa.Table:
        _, distinct, _, counts = _sets(table["text"], shingle_words)
        return tally.ask(key[0].as_py(), chunks, {0: (distinct, counts)})

    def select(table: pa.Table, answered: pa.Table) -> pa.Table:
        sets, _, place, _ = _sets(table["text"], shingle_words)
        counts = tally.counts_for(answered, 0, most=COMMON)[0][place]
        n = np.array([len(s) for s in sets], np.int64)
        a, b = np.zeros((2, len(sets)), np.uint64)
        whole, rare = [None] * len(sets), [None] * len(sets)
        end = np.cumsum(n)
        for d in np.flatnonzero(n):
            own, often = sets[d], counts[end[d] - n[d] : end[d]]
            a[d], b[d] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
            spare = n[d] - -(-n[d] * percent // 100)
            if (often == 1).sum() <= spare:
                first = np.lexsort((own, often))[: spare + 1]
                whole[d] = own.view(np.int64)
                rare[d] = own[first[often[first] > 1]].view(np.int64)
        lists = pa.list_(pa.int64())
        return pa.table({
            "id": table["id"], "n": pa.array(n), "a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64)),
            "shingles": pa.array(whole, lists), "rare": pa.array(rare, lists)})

    answered = tally.answers(texts.groupBy("chunk").applyInArrow(list_shingles, tally.ASKED), most=COMMON)
    schema = FOUND.format(id=docs.schema["id"].dataType.simpleString())
    return texts.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(select, schema)


def _links_to_centres(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (one, other) of sets to the centre that they share most rare shingles with.

    Every shingle's centre is the one of its sets with the least hash, so the
    sets of a large group mostly meet at a few centres.
    """
    centres = members.groupBy("shingle").agg(F.min_by("set", F.xxhash64("set")).alias("centre"))
    best = (
        members.join(centres, "shingle").where("set != centre").groupBy("set", "centre").agg(F.count("*").alias("n"))
        .groupBy("set").agg(F.max_by("centre", F.struct("n", "centre")).alias("centre"))
    )
    common = F.size(F.array_intersect("s.shingles", "c.shingles"))
    n, m = F.size("s.shingles"), F.size("c.shingles")
    return (
        best.join(sets.alias("s"), F.col("s.set") == best["set"]).join(sets.alias("c"), F.col("c.set") == best["centre"])
        .where(F.least(n, m) * 100 >= F.greatest(n, m) * percent)
        .where(common * 100 >= (n + m - common) * percent)
        .select(best["set"].alias("one"), best["centre"].alias("other"))
    )


def _links_across(members: DataFrame, linked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (one, other) between components that share a rare shingle.

    Of a shingle's sets, those outside its largest component are compared with
    all.  Shingles with the same largest component form one family, so a set
    is sent once per family.  A family is cut into blocks of at most ``BLOCK``
    shingles on either side; each block builds two signature trees, walks down
    both and returns links between components, not pairs of sets.
    """
    placed = members.join(linked, F.col("set") == F.col("id"), "left").select(
        "shingle", "set", F.coalesce("component", "set").alias("component"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("size"))
    mixed = placed.select("shingle", "component").distinct().join(sizes, "component").groupBy("shingle").agg(
        F.count("*").alias("components"), F.max_by("component", F.struct("size", "component")).alias("family"))
    rows = materialize(
        placed.join(mixed.where("components > 1"), "shingle").select("family", "set", "component").distinct()
        .join(sets.select("set", F.size("shingles").alias("n")), "set"),
        "shingle-join/families",
    )
    asks = F.col("component") != F.col("family")
    cut = lambda n: F.greatest(F.lit(1), F.ceil(F.sum(n) / BLOCK)).cast("int")
    blocks = rows.groupBy("family").agg(cut(F.col("n")).alias("there"), cut(F.when(asks, F.col("n"))).alias("asking"))
    rows = rows.join(blocks, "family")
    own = lambda count: F.pmod(F.xxhash64("set"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    there = rows.select(
        "family", "set", "component", own("there").alias("x"), every("asking").alias("y"), F.lit(False).alias("asks"))
    asking = rows.where(asks).select(
        "family", "set", "component", every("there").alias("x"), own("asking").alias("y"), F.lit(True).alias("asks"))

    def compare(table: pa.Table) -> pa.Table:
        names, group = np.unique(table["component"].to_numpy(), return_inverse=True)
        asks = table["asks"].to_numpy()
        values = [np.asarray(x.values).view(np.uint64) for x in table["shingles"]]
        sides = [([values[i] for i in np.flatnonzero(side)], group[side]) for side in (asks, ~asks)]
        links = names[np.array(links_between(*sides[0], *sides[1], percent), np.int64).reshape(-1, 2)]
        return pa.table({"one": pa.array(links[:, 0]), "other": pa.array(links[:, 1])})

    return (
        there.union(asking).join(sets, "set").select("family", "x", "y", "asks", "component", "shingles")
        .groupBy("family", "x", "y").applyInArrow(compare, "one long, other long")
    )


def join_similar(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    chunk_bytes: int = tally.CHUNK_BYTES,
) -> DataFrame:
    """Link texts whose sets of word shingles have a Jaccard similarity of ``percent`` or more; none is missed.

    Only sets that share a rare shingle can be that similar.  Equal sets
    become one first.  Each set is then compared with the centre of its
    likeliest group, which joins most copies, and what still lies in different
    components is compared by signature trees.  So a group of copies costs about
    its own size in comparisons, not its square.

    Returns one row per input row: ``id_col``, ``n_shingles`` and
    ``component_id`` (least id reachable over links).  A text with fewer words
    than a shingle has one, its whole word sequence.  Null and empty texts have
    no shingles and link with nothing.  Rows that repeat an id are compared
    each by its own text.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = materialize(sets_that_may_link(texts, shingle_words, percent, chunk_bytes), "shingle-join/texts")
    sets = materialize(
        found.where("shingles is not null").select("a", "b", "shingles", "rare").dropDuplicates(["a", "b"])
        .withColumn("set", F.monotonically_increasing_id()),
        "shingle-join/sets",
    )
    whole = sets.select("set", "shingles")
    members = sets.select("set", F.explode("rare").alias("shingle"))
    several = members.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    members = materialize(members.join(several, "shingle"), "shingle-join/members")
    linked = components(_links_to_centres(members, whole, percent), "shingle-join")
    merged = components(_links_across(members, linked, whole, percent), "shingle-join")
    roots = (
        sets.select("a", "b", "set").join(linked.withColumnsRenamed({"id": "set", "component": "near"}), "set", "left")
        .withColumn("near", F.coalesce("near", "set"))
        .join(merged.withColumnsRenamed({"id": "near", "component": "far"}), "near", "left")
        .select("a", "b", F.coalesce("far", "near").alias("root"))
    )
    rows = found.select("id", "n", "a", "b").join(roots, ["a", "b"], "left")
    least = rows.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return rows.join(least, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
