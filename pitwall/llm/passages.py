"""Remove passages that repeat anywhere in the corpus."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import tally
from pitwall.llm.words import runs, words_of

WINDOW = 35

RESULT = "id {id}, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string"


def _windows(texts: pa.ChunkedArray, window: int):
    words = words_of(texts)
    keys, start = runs(words.hashes(), words.first, window)
    distinct, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return words, start, distinct, place, counts


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    chunk_bytes: int = tally.CHUNK_BYTES,
) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words occurring twice or more.

    Every window of every whole text gets a Rabin-Karp hash; windows are counted
    over the corpus, and repeated ones merge into the longest intervals.
    Windows are judged on the input, so all copies of a passage go.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_removed``,
    ``removed`` (word intervals, end exclusive) and ``kept_text`` (kept words
    joined by one space).  Null and empty texts have no words and an empty
    ``kept_text``; texts shorter than a window stay whole; null and repeated
    ids are ordinary rows.  Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chunks = tally.chunk_count(texts, "text", chunk_bytes)
    texts = texts.withColumn("chunk", tally.chunk_of(chunks, "id", "text")).repartition("chunk")

    def list_windows(key: tuple, table: pa.Table) -> pa.Table:
        _, _, distinct, _, counts = _windows(table["text"], window)
        return tally.ask(key[0].as_py(), chunks, {0: (distinct, counts)})

    def cut(table: pa.Table, answered: pa.Table) -> pa.Table:
        words, start, _, place, _ = _windows(table["text"], window)
        counts, _, _ = tally.counts_for(answered, 0, most=2)
        repeated = start[counts[place] > 1]
        cover = np.zeros(len(words.start) + 1, dtype=np.int32)
        cover[repeated] += 1
        cover[repeated + window] -= 1
        gone = np.cumsum(cover[:-1]) > 0
        return _result(table, words.first, gone)

    asked = texts.groupBy("chunk").applyInArrow(list_windows, tally.ASKED)
    answered = tally.answers(asked, most=2)
    schema = RESULT.format(id=id_type.simpleString())
    return (
        texts.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(cut, schema)
        .withColumnRenamed("id", id_col)
    )


def _result(table: pa.Table, first: np.ndarray, gone: np.ndarray) -> pa.Table:
    """Turn the removed words of a chunk into intervals and kept texts."""
    edge = np.zeros(len(gone) + 1, dtype=bool)
    edge[first] = True
    before = np.concatenate([[False], gone[:-1]]) & ~edge[:-1]
    after = np.concatenate([gone[1:], [False]]) & ~edge[1:]
    opens = np.flatnonzero(gone & ~before)
    closes = np.flatnonzero(gone & ~after) + 1
    doc = np.searchsorted(first, opens, side="right") - 1
    offsets = np.searchsorted(opens, first)
    spans = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.StructArray.from_arrays(
            [pa.array(opens - first[doc], pa.int32()), pa.array(closes - first[doc], pa.int32())],
            ["start", "end"],
        ),
    )
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = total[first[1:]] - total[first[:-1]]
    kept = []
    texts = (x for part in table["text"].chunks for x in part.cast(pa.binary()))
    for d, text in enumerate(texts):
        split = (text.as_py() or b"").split()
        if removed[d]:
            split = compress(split, ~gone[first[d] : first[d + 1]])
        kept.append(b" ".join(split))
    return pa.table({
        "id": table["id"],
        "n_words": pa.array(np.diff(first), pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "removed": spans,
        "kept_text": pc.cast(pa.array(kept, pa.binary()), pa.string()),
    })
