"""Words of a whole Arrow text column as flat NumPy arrays.

A word is a maximal run of bytes other than space and the control characters
9 to 13.  Working on the column's byte buffer instead of one string at a time
keeps the Python side of a task at a few nanoseconds per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Odd multipliers for hashing modulo 2**64.
STEP = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)
INVERSE = np.uint64(pow(int(STEP), -1, 2**64))  # of STEP

#: Words longer than this are hashed one by one.
LONG_WORD = 512

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection of 64-bit values)."""
    h = (h ^ (h >> np.uint64(32))) * SPREAD
    h = (h ^ (h >> np.uint64(29))) * STEP
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words ``first[d]`` to ``first[d + 1]`` belong to text ``d``, whose bytes are ``at[d]`` to ``at[d + 1]`` of
    ``data``; ``start`` and ``end`` are each word's byte positions."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    at: np.ndarray

    def bytes_marked(self, marked: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are marked."""
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[self.at[1:]] - total[self.at[:-1]]

    def words_marked(self, marked: np.ndarray) -> np.ndarray:
        """How many of each text's words are marked."""
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[self.first[1:]] - total[self.first[:-1]]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        padded = self.data.tobytes() + bytes(8)
        eight = np.ndarray((len(self.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
        size = self.end - self.start
        h = mix(size.astype(np.uint64) + np.uint64(1))
        todo, at = np.arange(len(size)), 0
        while len(todo):
            part = eight[self.start[todo] + at] & _LOW_BYTES[np.minimum(size[todo] - at, 8)]
            h[todo] = mix(h[todo] ^ part)
            at += 8
            todo = todo[(size[todo] > at) & (size[todo] <= LONG_WORD)]
        for i in np.flatnonzero(size > LONG_WORD):
            word = padded[self.start[i] : self.end[i]]
            h[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return h


def words_of(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find the words of every text; null counts as empty.  ``lower`` folds the letters A to Z."""
    texts = texts.cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        none = np.zeros(0, dtype=np.int64)
        zeros = np.zeros(len(texts) + 1, dtype=np.int64)
        return Words(none.astype(np.uint8), none, none, zeros, zeros)
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    if lower:
        data = np.frombuffer(data.tobytes().lower(), dtype=np.uint8)
    n = len(data)
    space = SPACE[data]
    opens, closes = np.ones(n, dtype=bool), np.ones(n, dtype=bool)
    opens[1:], closes[:-1] = space[:-1], space[1:]
    opens[at[at < n]] = True
    closes[at[at > 0] - 1] = True
    start = np.flatnonzero(~space & opens)
    end = np.flatnonzero(~space & closes) + 1
    return Words(data, start, end, np.searchsorted(start, at), at)


def runs(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every run of ``size`` words inside one text, and the word each starts at.

    Prefix sums of ``hash * STEP**i`` give any run's polynomial by one
    subtraction; multiplying by the inverse power makes equal runs equal
    wherever they stand.
    """
    n = len(hashes)
    if n < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    inside = np.zeros(n + 1, dtype=np.int64)  # marks starts with a whole run before their text ends
    long = np.flatnonzero(np.diff(first) >= size)
    np.add.at(inside, first[long], 1)
    np.add.at(inside, first[long + 1] - size + 1, -1)
    start = np.flatnonzero(np.cumsum(inside[:n]))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, STEP)]), dtype=np.uint64)
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, INVERSE)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers, dtype=np.uint64)])
    return mix((sums[start + size] - sums[start]) * back[start]), start


def small_batches(batches: Iterator[pa.RecordBatch], text: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(size) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                yield batch.slice(start, end - start)
