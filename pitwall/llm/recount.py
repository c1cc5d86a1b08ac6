"""Keep token counts right while texts are edited, without encoding them again."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import small_batches

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A single space between other characters always starts a pre-token, whatever stands farther off.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Least characters in a leaf.
LEAF = 400

EDITS = "array<struct<start:int,removed:int,inserted:string>>"


@lru_cache(maxsize=2)
def encoder(ranks: bytes):
    """The tokenizer of a rank file (a base64 token and its rank per line)."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines() if ranks else [])}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


class CountTree:
    """A text as leaves of whole pre-tokens, under a segment tree of characters and tokens.

    Node ``i`` has the sums of nodes ``2 * i`` and ``2 * i + 1``; the root is node 1.
    An edit encodes only the leaves it touches, and a neighbour where it comes
    so near a leaf's edge that the cut there may no longer split pre-tokens.
    """

    def __init__(self, text: str, count) -> None:
        self.count, self.encoded = count, len(text)
        cuts, at = [0], 0
        while found := CUT.search(text, at + LEAF):
            at = found.start()
            cuts.append(at)
        self.leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        self.base = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.base), [0] * (2 * self.base)
        for i, leaf in enumerate(self.leaves, self.base):
            self.chars[i], self.tokens[i] = len(leaf), count(leaf)
        for i in range(self.base - 1, 0, -1):
            self._sum(i)

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where in it."""
        i = 1
        while i < self.base:
            i *= 2
            if at >= self.chars[i] and self.chars[i + 1]:
                at -= self.chars[i]
                i += 1
        return i - self.base, at

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        i = leaf + self.base
        self.leaves[leaf], self.chars[i], self.tokens[i] = text, len(text), tokens
        while i > 1:
            i //= 2
            self._sum(i)

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on, both cut to the text, by ``inserted``."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(removed, 0), self.chars[1])
        first, _ = self._find(max(start - 2, 0))
        last, _ = self._find(min(end + 2, max(self.chars[1] - 1, 0)))
        before = start - self._start(first)
        old = "".join(self.leaves[first : last + 1])
        new = old[:before] + inserted + old[before + end - start :]
        self.encoded += len(new)
        self._set(first, new, self.count(new))
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "", 0)

    def _start(self, leaf: int) -> int:
        i, at = leaf + self.base, 0
        while i > 1:
            at += self.chars[i - 1] if i % 2 else 0
            i //= 2
        return at

    def text(self) -> str:
        return "".join(self.leaves)


def count_edited(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    edits_col: str = "edits",
    vocabulary: str | None = None,
) -> DataFrame:
    """Token counts of texts before and after their edits.

    ``edits_col`` lists (start, removed, inserted) in the order made, with
    positions in code points of the text as it then stands.  ``vocabulary`` is a
    rank file, by default ``byte_bpe_50k.tiktoken`` in the folder that
    ``TOKENIZER_DIR`` names; the driver reads it and sends it along.

    Returns one row per input row: ``id_col``, ``n_tokens``, ``n_tokens_edited``,
    ``n_chars_edited`` and ``n_chars_encoded``, the characters encoded again for
    the edits.  Null counts as an empty text, and null edits or parts of an edit
    as none.  Other columns are not read.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode_ordinary
        count = lambda text: len(encode(text)) if text else 0
        for batch in small_batches(batches, "text"):
            rows = []
            for text, edits in zip(batch["text"].to_pylist(), batch["edits"].to_pylist(), strict=True):
                tree = CountTree(text or "", count)
                before, tree.encoded = tree.tokens[1], 0
                for e in edits or []:
                    if e:
                        tree.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                rows.append((before, tree.tokens[1], tree.chars[1], tree.encoded))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, pa.int64()) for c in columns)],
                ["id", "n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(edits_col).cast(EDITS).alias("edits")
    ).mapInArrow(
        run, f"id {kind}, n_tokens long, n_tokens_edited long, n_chars_edited long, n_chars_encoded long"
    ).withColumnRenamed("id", id_col)
