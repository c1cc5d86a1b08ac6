"""Compress vectors to one byte per part with codebooks that are fitted in whole numbers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize

#: Codebook entries to which every part's distance is measured once.
PIVOTS = 8
#: Entries compared at a time, the likeliest first.
STEP = 16
#: Vectors compared at a time.
ROWS = 2048
#: Scaled components lie between minus this and this, so squared distances fit 64 bits.
LARGEST = 1 << 25


def integer_vectors(vectors: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    """Replace ``vector`` by ``x``: floor(scale * component), padded with zeros to a multiple of ``parts``.

    Rows whose vector is null or holds a null, NaN or infinite component are dropped.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.greatest(
        F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    rows = vectors.where(F.col(vector).isNotNull() & finite).withColumn("x", whole).drop(vector)
    longest = rows.agg(F.max(F.size("x"))).first()[0] or 1
    width = -(-max(longest, 1) // parts) * parts
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0), F.lit(width) - F.size("x"))))


def far_apart(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the entries, each as far as possible from those taken before."""
    taken = [0]
    least = ((entries - entries[0]) ** 2).sum(1)
    while len(taken) < min(count, len(entries)):
        taken.append(int(least.argmax()))
        least = np.minimum(least, ((entries - entries[taken[-1]]) ** 2).sum(1))
    return entries[taken]


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((x - p) ** 2).sum(1) for p in pivots], 1).astype(np.float64))


def nearest(x: np.ndarray, near: np.ndarray, book: np.ndarray, away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest codebook entry (the lower index on ties) and its squared distance.

    ``near`` and ``away`` are the distances of parts and entries to the pivots.
    By the triangle inequality their difference is a lower bound of a part's
    distance to an entry, so entries are tried by rising bound until the bound
    exceeds the least distance found.
    """
    bound = np.zeros((len(x), len(book)))
    for p in range(near.shape[1]):
        np.maximum(bound, np.abs(near[:, p, None] - away[None, :, p]), out=bound)
    bound = bound * (1 - 1e-9) - 1e-3  # more than rounding can add
    order = np.argsort(bound, axis=1)
    bound = np.take_along_axis(bound, order, 1)
    best = np.full(len(x), np.iinfo(np.int64).max)
    entry = np.full(len(x), len(book))
    left = np.arange(len(x))
    for at in range(0, len(book), STEP):
        left = left[bound[left, at] <= np.sqrt(best[left])]
        if not len(left):
            break
        tried = order[left, at : at + STEP]
        gaps = book[tried] - x[left, None]
        found = np.einsum("nkd,nkd->nk", gaps, gaps)
        least = found.min(1)
        index = np.where(found == least[:, None], tried, len(book)).min(1)
        better = (least < best[left]) | ((least == best[left]) & (index < entry[left]))
        best[left[better]], entry[left[better]] = least[better], index[better]
    return entry, best


def encode_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Fit a codebook per part of the vectors and encode every vector with them.

    Components are counted in whole steps of ``1 / scale``.  The codebooks start
    as the parts of the ``entries`` (at most 256) rows with the least ids.  Each round
    assigns every part to its nearest entry and moves each entry to the rounded-down
    mean of its parts.  All vectors take part in every round; a task returns
    one sum per entry, so only codebooks reach the driver.

    Returns the encoded rows (``id_col``, ``label_col``, ``code``: two hex digits
    per part, ``error``: squared distance in steps) and the codebooks.  Vectors
    that are null or hold null, NaN or infinite components are left out.
    Shorter vectors count as padded with zeros, components beyond
    ``LARGEST / scale`` as that limit.  Rows that repeat an id or a vector count
    each; a null id sorts last.  Without any vector there are no codebooks.
    """
    given = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    rows = materialize(integer_vectors(given, "v", parts, scale), "vector-codes/integers")
    start = np.array([r.x for r in rows.orderBy(F.col("id").asc_nulls_last(), "x").select("x").limit(entries).collect()])
    if not len(start):
        return rows.select(F.col("id").alias(id_col), F.col("label").alias(label_col), F.lit("").alias("code"),
                           F.lit(0).cast("long").alias("error")), []
    books = np.split(start.astype(np.int64), parts, axis=1)
    width, size = start.shape[1], start.shape[1] // parts
    pivots = [far_apart(book, PIVOTS) for book in books]
    n_pivots = len(pivots[0])
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}

    def flat(column: pa.Array, columns: int) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, columns)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = flat(batch["x"], width).astype(np.int64)
            near = np.concatenate([distances(part, p) for part, p in zip(np.split(x, parts, 1), pivots, strict=True)], 1)
            at = pa.array(np.arange(len(x) + 1) * near.shape[1], pa.int32())
            yield batch.append_column("near", pa.ListArray.from_arrays(at, pa.array(near.ravel())))

    measured = materialize(
        rows.select("id", "label", "x").mapInArrow(
            measure, f"id {kinds['id']}, label {kinds['label']}, x array<int>, near array<double>"),
        "vector-codes/distances",
    )

    def assigned(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]):
        """Slices of the batches with their vectors, nearest entries and squared distances per part."""
        away = [distances(book, p) for book, p in zip(books, pivots, strict=True)]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                own = batch.slice(at, ROWS)
                x, near = flat(own["x"], width).astype(np.int64), flat(own["near"], parts * n_pivots)
                found = [
                    nearest(x[:, i * size : (i + 1) * size], near[:, i * n_pivots : (i + 1) * n_pivots], books[i], away[i])
                    for i in range(parts)
                ]
                yield own, x, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def sums_with(books: list[np.ndarray]):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count = np.zeros((parts, entries), np.int64)
            total = np.zeros((parts, entries, size), np.int64)
            for _, x, entry, _ in assigned(batches, books):
                for i in range(parts):
                    np.add.at(count[i], entry[:, i], 1)
                    np.add.at(total[i], entry[:, i], x[:, i * size : (i + 1) * size])
            part, entry = np.nonzero(count)
            at = pa.array(np.arange(len(part) + 1) * size, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]),
                 pa.ListArray.from_arrays(at, pa.array(total[part, entry].ravel()))],
                ["part", "entry", "n", "total"])

        return sums

    for _ in range(rounds):
        summed = measured.select("x", "near").mapInArrow(
            sums_with(books), "part int, entry int, n long, total array<long>").groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(size))).alias("total"))
        books = [book.copy() for book in books]
        for r in summed.collect():
            books[r.part][r.entry] = np.array(r.total) // r.n

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, _, entry, error in assigned(batches, books):
            digits = entry.astype(np.uint8).tobytes().hex()
            codes = [digits[at : at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays(
                [own["id"], own["label"], pa.array(codes, pa.string()), pa.array(error.sum(1))],
                ["id", "label", "code", "error"])

    coded = measured.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long")
    return coded.withColumnsRenamed({"id": id_col, "label": label_col}), books


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, as decimal text joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``: the error summed over all rows of the same label, null being a label too."""
    coded = materialize(coded, "vector-codes/codes")
    sums = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col(label).eqNullSafe(F.col("_label"))).drop("_label")
