"""Corpus-wide counts of hashed items, without a row per item.

Texts are dealt into chunks of a few megabytes.  Each chunk lists its distinct
64-bit keys once, sorted and cut into key ranges (buckets); one task per
bucket adds up the counts of all chunks and answers each chunk in the order in
which it asked.  A chunk that builds the same keys again can therefore line
the answers up with them, so keys travel one way only, and a key that occurs
in a third of all texts costs one entry per chunk.

There are as many buckets as chunks, so lists get shorter as a corpus grows.
Chunks therefore grow with the square root of the corpus, which keeps a list's
share of text at ``LIST_BYTES``, until a chunk holds ``MOST_BYTES``: a task then
needs a few gigabytes, from some 30 TB of text on.  Lists without keys are not
sent, so there are never more lists than keys.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
MOST_BYTES = 256 << 20
LIST_BYTES = 2 << 10

#: No cap: corpus counts are exact.
EXACT = 2**63 - 1

ASKED = "bucket int, chunk int, kind int, keys binary, counts binary"
ANSWERED = "chunk int, bucket int, kind int, counts binary, shared binary, total long, distinct long"


def chunk_count(texts: DataFrame, text: str, chunk_bytes: int) -> int:
    """How many chunks of ``chunk_bytes`` the texts fill, or of more where there are very many texts."""
    total = texts.agg(F.sum(F.octet_length(text).cast("long") + 64)).first()[0] or 0
    return max(1, math.ceil(total / max(chunk_bytes, min(MOST_BYTES, math.isqrt(total * LIST_BYTES)))))


def chunk_of(chunks: int, *columns: Column) -> Column:
    """The chunk of a row, by a hash of its columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(chunks)).cast("int")


def width(most: int) -> type:
    """The narrowest type that holds counts up to ``most``."""
    return np.uint8 if most < 2**8 else np.uint32 if most < 2**32 else np.int64


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed planes of equal-weight bytes; high planes are mostly zeros."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def ask(chunk: int, buckets: int, kinds: dict[int, tuple[np.ndarray, np.ndarray]], totals: int | None = None) -> pa.Table:
    """Cut each kind's sorted distinct keys, with their counts in this chunk, into one list per bucket.

    Lists without keys are left out, but for the kind ``totals``, whose figures
    for the whole corpus the chunk wants to hear from every bucket.
    """
    rows: dict[str, list] = {name: [] for name in ("bucket", "chunk", "kind", "keys", "counts")}
    for kind, (keys, counts) in kinds.items():
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        for b in range(buckets):
            own = keys[cuts[b] : cuts[b + 1]]
            if not len(own) and kind != totals:
                continue
            rows["bucket"].append(b)
            rows["chunk"].append(chunk)
            rows["kind"].append(kind)
            rows["keys"].append(pack(np.diff(own, prepend=np.uint64(0))))
            rows["counts"].append(pack(counts[cuts[b] : cuts[b + 1]].astype(np.uint32)))
    types = {"bucket": pa.int32(), "chunk": pa.int32(), "kind": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
    return pa.table({name: pa.array(values, types[name]) for name, values in rows.items()})


def answer(asked: pa.Table, most: int, shared: bool = False) -> pa.Table:
    """Answer every list of one bucket, in the order of its keys."""
    said_to = []
    for kind in sorted(set(asked["kind"].to_pylist())):
        own = asked.filter(pa.compute.equal(asked["kind"], kind))
        lists = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in own["keys"].to_pylist()]
        counts = np.concatenate([unpack(c, np.uint32) for c in own["counts"].to_pylist()])
        distinct, place = np.unique(np.concatenate(lists), return_inverse=True)
        sums = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
        said = np.minimum(sums, most).astype(width(most))[place]
        cuts = np.cumsum([len(x) for x in lists])[:-1]
        n = len(lists)
        others = np.split((np.bincount(place, minlength=len(distinct)) > 1)[place], cuts) if shared else [None] * n
        said_to.append(pa.table({
            "chunk": own["chunk"].cast(pa.int32()),
            "bucket": own["bucket"].cast(pa.int32()),
            "kind": own["kind"].cast(pa.int32()),
            "counts": pa.array([pack(x) for x in np.split(said, cuts)], pa.binary()),
            "shared": pa.array([x if x is None else np.packbits(x).tobytes() for x in others], pa.binary()),
            "total": pa.array(np.full(n, sums.sum()), pa.int64()),
            "distinct": pa.array(np.full(n, (sums > 0).sum()), pa.int64()),
        }))
    return pa.concat_tables(said_to)


def answers(asked: DataFrame, most: int = EXACT, shared: bool = False) -> DataFrame:
    """Per chunk, kind and bucket: the corpus count of each key asked for, at most ``most``.

    ``total`` and ``distinct`` are the bucket's sum of counts and its number of
    keys that were counted at all; a chunk that hears from every bucket can add
    them up to the figures of the corpus.  With ``shared``, each key also has a
    bit that says whether another chunk asked for it.
    """
    said = asked.groupBy("bucket").applyInArrow(lambda table: answer(table, most, shared), ANSWERED)
    return said.repartition("chunk")


def counts_for(answered: pa.Table, kind: int, most: int = EXACT) -> tuple[np.ndarray, int, int]:
    """The counts of a chunk's sorted distinct keys of one kind, and the corpus's total and distinct figures."""
    own = answered.filter(pa.compute.equal(answered["kind"], kind)).sort_by("bucket")
    counts = [unpack(x, width(most)) for x in own["counts"].to_pylist()]
    joined = np.concatenate(counts) if counts else np.zeros(0, width(most))
    return joined, sum(own["total"].to_pylist()), sum(own["distinct"].to_pylist())


def shared_for(answered: pa.Table, kind: int) -> np.ndarray:
    """Whether another chunk asked for each of a chunk's sorted distinct keys of one kind, in the order of :func:`counts_for`."""
    own = answered.filter(pa.compute.equal(answered["kind"], kind)).sort_by("bucket")
    flags = [
        np.unpackbits(np.frombuffer(bits, np.uint8), count=len(unpack(counts, width(EXACT)))).astype(bool)
        for bits, counts in zip(own["shared"].to_pylist(), own["counts"].to_pylist())
    ]
    return np.concatenate(flags) if flags else np.zeros(0, bool)
