"""Group near-duplicate texts with HyperMinHash sketches, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.graph import components
from pitwall.llm.ranks import repeats
from pitwall.llm.words import STEP, mix, runs, small_batches, words_of
from pitwall.session import materialize

#: 30 bands of 5 buckets miss a pair of Jaccard similarity 0.8 once in 150,000.
BANDS, ROWS = 30, 5
#: Mantissa bits a bucket keeps beside the count of leading zeros.
MANTISSA = 10
#: Estimates this far below the threshold (six standard deviations) need no confirmation.
MARGIN = 0.2
#: Band partners that each text is first confirmed against, the likeliest first.
PARTNERS = 3
#: Shingles on either side of a block of comparisons.
BLOCK = 1 << 20


def shingles(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's runs of ``size`` words, and where each text's begin.

    A text with fewer words has one shingle, its whole word sequence.
    """
    words = words_of(texts, lower=True)
    hashes, first = words.hashes(), words.first
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(offsets[-1], dtype=np.uint64)
    found, start = runs(hashes, first, size)
    doc = np.searchsorted(first, start, side="right") - 1
    out[offsets[doc] + start - first[doc]] = found
    for few in range(1, size):
        short = np.flatnonzero(n == few)
        h = np.full(len(short), few, dtype=np.uint64)
        for j in range(few):
            h = mix(h * STEP + hashes[first[short] + j])
        out[offsets[short]] = h
    return out, offsets


def registers(hashes: np.ndarray, starts: np.ndarray, buckets: int) -> np.ndarray:
    """HyperMinHash buckets: the least value under each bucket's permutation, kept as
    its count of leading zeros and the ``MANTISSA`` bits that follow them."""
    out = np.empty((len(starts), buckets), dtype=np.int16)
    for b in range(buckets):
        turn = np.uint64((2 * b + 1) * 0xD1342543DE82EF95 % 2**64)
        least = np.minimum.reduceat((hashes ^ turn) * (turn | np.uint64(1)), starts)
        fraction, exponent = np.frexp(least.astype(np.float64))
        mantissa = ((fraction - 0.5) * 2 ** (MANTISSA + 1)).astype(np.int64)
        out[:, b] = ((64 - exponent.astype(np.int64)) % 32 << MANTISSA | np.maximum(mantissa, 0)).astype(np.int16)
    return out


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """One row per text: id, ``n`` distinct shingles, a 128-bit key of the set (a, b), and its buckets."""
    buckets = BANDS * ROWS

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, first = shingles(batch["text"], size)
            docs_with = np.flatnonzero(np.diff(first))
            n = np.zeros(batch.num_rows, dtype=np.int64)
            a, b = np.zeros((2, batch.num_rows), dtype=np.uint64)
            for d in docs_with:
                own = np.unique(hashes[first[d] : first[d + 1]])
                n[d], a[d], b[d] = len(own), own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
            kept = registers(hashes, first[docs_with], buckets) if len(docs_with) else np.zeros((0, buckets), np.int16)
            offsets = np.concatenate([[0], np.cumsum((n > 0) * buckets)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(n),
                    pa.array(a.view(np.int64)),
                    pa.array(b.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(kept.ravel())),
                ],
                ["id", "n", "a", "b", "registers"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(sketch, f"id {kind}, n long, a long, b long, registers array<short>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """One row per text: id and its distinct shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, first = shingles(batch["text"], size)
            sets = [np.unique(hashes[s:e]).view(np.int64) for s, e in zip(first[:-1], first[1:], strict=True)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
            values = np.concatenate([*sets, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))],
                ["id", "shingles"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(collect, f"id {kind}, shingles array<long>")


def estimate(a: str, b: str) -> Column:
    """Jaccard similarity of two sketches, less the share of buckets that agree by chance.

    Least values of different shingles fall into one compressed bucket value
    with probability 0.72 * 2**-MANTISSA * n * m / (n + m)**2 for sets of n and m.
    """
    same = F.aggregate(
        F.zip_with(f"{a}.registers", f"{b}.registers", lambda x, y: (x == y).cast("int")),
        F.lit(0), lambda total, x: total + x,
    ) / F.lit(BANDS * ROWS)
    n, m = F.col(f"{a}.n").cast("double"), F.col(f"{b}.n").cast("double")
    chance = F.lit(0.72 / 2**MANTISSA) * n * m / (n + m) / (n + m)
    return (same - chance) / (1 - chance)


def _links_across(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (one, other) between components that meet in a band: every such pair of texts is compared.

    A band's texts outside its largest component are looked up among all texts
    of the band.  Bands with the same largest component share one family, so
    a text is sent once per family, not once per band.  Families are compared
    in blocks of bounded size, and a block returns links between components,
    not pairs of texts.
    """
    sizes = placed.select("id", "component").distinct().groupBy("component").agg(F.count("*").alias("size"))
    bands = placed.select("band", "component").distinct().join(sizes, "component").groupBy("band").agg(
        F.count("*").alias("components"), F.max_by("component", "size").alias("family"))
    family = materialize(
        placed.join(bands.where("components > 1"), "band")
        .select("family", "id", "component").distinct()
        .join(sets.select("id", F.size("shingles").alias("n")), "id"),
        "near-duplicates/families",
    )
    asks = F.col("component") != F.col("family")
    blocks = family.groupBy("family").agg(
        F.ceil(F.sum("n") / BLOCK).cast("int").alias("there"),
        F.ceil(F.sum(F.when(asks, F.col("n")).otherwise(0)) / BLOCK).cast("int").alias("asking"),
    ).where("asking > 0")
    rows = family.join(blocks, "family")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    there = rows.select("family", "id", "component", own("there").alias("x"), every("asking").alias("y"),
                        F.lit(False).alias("asks"))
    asking = rows.where(asks).select("family", "id", "component", every("there").alias("x"),
                                     own("asking").alias("y"), F.lit(True).alias("asks"))

    def compare(table: pa.Table) -> pa.Table:
        role = table["asks"].to_numpy()
        sides = []
        for side in (table.filter(pa.array(~role)), table.filter(pa.array(role))):
            values = [np.asarray(x.values) for x in side["shingles"]]
            sides.append((values, np.array([len(x) for x in values], dtype=np.int64), side["component"].to_pylist()))
        (others, m, other_parts), (texts, _, parts) = sides
        links = set()
        if others and texts:
            known, code = np.unique(np.concatenate(others), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(m)[:-1]])
            for text, part in zip(texts, parts, strict=True):
                has = np.zeros(len(known), dtype=np.int32)
                at = np.minimum(np.searchsorted(known, text), len(known) - 1)
                has[at[known[at] == text]] = 1
                common = np.add.reduceat(has[code], starts)
                for i in np.flatnonzero(common * 100 >= (len(text) + m - common) * percent):
                    if other_parts[i] != part:
                        links.add((part, other_parts[i]))
        kind = table.schema.field("component").type
        return pa.table({name: pa.array([link[i] for link in links], kind) for i, name in enumerate(("one", "other"))})

    kind = placed.schema["id"].dataType.simpleString()
    return (
        there.union(asking).join(sets, "id")
        .select("family", "x", "y", "asks", "component", "shingles")
        .groupBy("family", "x", "y").applyInArrow(compare, f"one {kind}, other {kind}")
    )


def link_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Link texts whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Texts with equal sets collapse into one representative.  Representatives
    that agree in a whole band of sketch buckets are candidates.  Each is first
    confirmed against its likeliest band partners, and linked texts form
    components; then every candidate pair that still lies in two components is
    confirmed too.  So no candidate link is lost, while a group of copies costs
    about its own size in comparisons, not its square.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (least id reachable over links) and ``kept`` (whether the row carries that
    id).  A text without words has no shingles and links with nothing.  Rows
    that share an id are linked each by its own text.  A row without an id is
    kept only if no row with an id is in its component.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if repeats(texts, "id"):
        rows = materialize(texts.withColumn("row", F.monotonically_increasing_id()), "near-duplicates/rows")
        linked = materialize(
            link_near_duplicates(rows.select("row", "text"), "row", "text", shingle_words, percent)
            .select("row", "n_shingles", F.col("component_id").alias("component")).join(rows.select("row", "id"), "row"),
            "near-duplicates/linked",
        )
        least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
        return linked.join(least, "component").select(
            F.col("id").alias(id_col), "n_shingles", "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    sketched = materialize(sketches(texts, shingle_words), "near-duplicates/sketches")
    classes = sketched.where("n > 0").groupBy("a", "b").agg(F.min("id").alias("rep"))
    reps = materialize(
        sketched.join(classes.where("rep is not null").withColumnRenamed("rep", "id"), ["id", "a", "b"], "left_semi")
        .select("id", "n", "registers").dropDuplicates(["id"]),
        "near-duplicates/representatives",
    )
    band = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.slice("registers", i * ROWS + 1, ROWS)),
    ))
    bands = reps.select("id", band.alias("band"))
    shared = bands.groupBy("band").agg(
        F.count("*").alias("members"), F.min_by("id", F.xxhash64("id", "band")).alias("centre")
    ).where("members > 1")
    members = materialize(bands.join(shared.drop("members"), "band"), "near-duplicates/bands")

    sets = materialize(
        shingle_sets(texts.join(members.select("id").distinct(), "id", "left_semi"), shingle_words)
        .dropDuplicates(["id"]),
        "near-duplicates/sets",
    )

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs (id, other) whose sketches allow the similarity, with the estimate."""
        least = percent / 100
        return (
            pairs.join(reps.alias("x"), F.col("x.id") == pairs["one"])
            .join(reps.alias("y"), F.col("y.id") == pairs["other"])
            .where(F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent)
            .select("one", "other", estimate("x", "y").alias("estimate"))
            .where(F.col("estimate") >= least - MARGIN)
        )

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = (
            pairs.join(sets.select(F.col("id").alias("one"), F.col("shingles").alias("s")), "one")
            .join(sets.select(F.col("id").alias("other"), F.col("shingles").alias("t")), "other")
            .select("one", "other", F.size("s").alias("n"), F.size("t").alias("m"),
                    F.size(F.array_intersect("s", "t")).alias("common"))
        )
        return both.where(F.col("common") * 100 >= (F.col("n") + F.col("m") - F.col("common")) * percent).select(
            "one", "other")

    stars = members.where("id != centre").select(F.col("id").alias("one"), F.col("centre").alias("other")).distinct()
    best = F.slice(F.sort_array(F.collect_list(F.struct("estimate", "other")), asc=False), 1, PARTNERS)
    first = (
        likely(stars).groupBy("one").agg(best.alias("p")).select("one", F.explode("p").alias("p"))
        .select("one", "p.other")
    )
    linked = components(confirmed(first), "near-duplicates")

    placed = members.join(linked, "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    late = _links_across(placed, sets, percent)
    merged = components(late, "near-duplicates")
    final = (
        reps.select("id").join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("root"))
        .join(merged.select(F.col("id").alias("root"), F.col("component").alias("to")), "root", "left")
        .select(F.col("id").alias("rep"), F.coalesce("to", "root").alias("component_id"))
    )
    component = F.coalesce("component_id", "id")
    return (
        sketched.select("id", "n", "a", "b")
        .join(classes, ["a", "b"], "left").join(final, "rep", "left")
        .select(
            F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
            F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
        )
    )
