"""Rank texts for queries by the words they share, with sketches that bound each text's score."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.words import Words, small_batches, words_of
from pitwall.session import materialize

#: Coordinates of a text's sketch, and texts sketched at a time.
WIDTH, TEXTS = 1 << 16, 512
#: A block of queries that is ranked in one pass: its number of queries and its bytes of text.
QUERIES, QUERY_BYTES = 512, 1 << 22

#: Letters and digits of ASCII and every byte of a longer character belong to terms; A to Z become a to z.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(texts: pa.Array | pa.ChunkedArray) -> Words:
    """The terms of every text: runs of ASCII letters, digits and non-ASCII characters, A to Z in lower case."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts) or texts.buffers()[2] is None:
        return words_of(texts)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    own = data.to_pybytes()[at[0] : at[-1]].translate(_TERMS)
    return words_of(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at - at[0]), pa.py_buffer(own)))


class TermIndex:
    """The terms of a batch of texts: text by text, each distinct term's hash and how often it occurs."""

    def __init__(self, texts: pa.Array):
        words = terms_of(texts)
        self.n_terms = np.diff(words.first)
        hashes, text = words.hashes(), np.repeat(np.arange(len(self.n_terms)), self.n_terms)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        start = np.flatnonzero(new)
        self.hashes, self.text = hashes[start], text[start]
        self.often = np.diff(np.append(start, len(hashes)))
        self.first = np.searchsorted(self.text, np.arange(len(self.n_terms) + 1))


def corpus_figures(texts: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Texts with a term, all their terms, and in how many texts each term of the (sorted) vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for part in small_batches([batch], "text"):
                index = TermIndex(part["text"])
                place = np.minimum(np.searchsorted(vocabulary, index.hashes), len(vocabulary) - 1)
                total[:-2] += np.bincount(place[vocabulary[place] == index.hashes], minlength=len(vocabulary))
                total[-2:] += [(index.n_terms > 0).sum(), index.n_terms.sum()]
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int32()), pa.array(total[term])], ["term", "n"])

    counted = texts.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    figures = np.zeros(len(vocabulary) + 2, np.int64)
    for term, n in counted.collect():
        figures[term] = n
    return int(figures[-2]), int(figures[-1]), figures[:-2]


class Ranking:
    """The best texts of one query among those seen so far."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, top: int):
        self.hashes, self.weights, self.top = hashes, weights, top
        self.best: list[tuple] = []

    def least(self) -> int:
        """The score that a text must reach to enter."""
        return -self.best[-1][0] if len(self.best) == self.top else 1

    def look(self, bounds: np.ndarray, index: TermIndex, impacts: np.ndarray, ids: pa.Array) -> None:
        """Score texts exactly by falling bound, until no bound reaches the texts already found."""
        may = np.flatnonzero(bounds >= self.least())
        for text in may[np.argsort(-bounds[may], kind="stable")]:
            if bounds[text] < self.least():
                break
            own = slice(index.first[text], index.first[text + 1])
            place = np.minimum(np.searchsorted(index.hashes[own], self.hashes), own.stop - own.start - 1)
            hit = index.hashes[own][place] == self.hashes
            score = int((self.weights[hit] * impacts[own][place[hit]]).sum())
            if score >= self.least():
                known = ids[int(text)].as_py()
                self.best = sorted([*self.best, (-score, known is None, known)], key=_place)[: self.top]


def _place(entry: tuple) -> tuple:
    score, without_id, known = entry
    return (score, without_id) if without_id else (score, without_id, known)


def _search_block(texts: DataFrame, queries: list[tuple], top: int) -> DataFrame:
    """The ``top`` texts of each query (number, text) that every task finds: (query, id, score)."""
    found = terms_of(pa.array([text for _, text in queries], pa.large_string()))
    hashes, numbers = found.hashes(), [number for number, _ in queries]
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return texts.where("false").select(F.lit(0).cast("long").alias("query"), "id", F.lit(0).cast("long").alias("score"))
    n_texts, all_terms, within = corpus_figures(texts, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in within.tolist()], np.int64)
    weight[within == 0] = 0  # no text has these terms, so they must not loosen bounds
    place = np.searchsorted(vocabulary, hashes)
    wanted = [Counter(place[a:b].tolist()) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    # Only coordinates that some query looks up are kept, each as one column.
    used, column = np.unique(vocabulary % np.uint64(WIDTH), return_inverse=True)
    column_of = np.full(WIDTH, -1)
    column_of[used] = np.arange(len(used))
    lookup = np.zeros((len(used), len(queries)))
    for query, terms in enumerate(wanted):
        for term, often in terms.items():
            lookup[column[term], query] += often * weight[term]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = []
        for terms in wanted:
            own = np.array(sorted(terms), np.int64)
            often = np.array([terms[t] for t in own.tolist()], np.int64)
            rankings.append(Ranking(vocabulary[own], weight[own] * often, top))
        kind = None
        for batch in small_batches(batches, "text"):
            kind = batch["id"].type
            for at in range(0, batch.num_rows, TEXTS):
                own = batch.slice(at, TEXTS)
                index = TermIndex(own["text"])
                length = 25 + (75 * index.n_terms * n_texts) // max(all_terms, 1)
                impacts = (1_000_000_000 * index.often) // (1000 * index.often + 8 * length[index.text])
                sketch = np.zeros((own.num_rows, len(used)))
                at_column = column_of[index.hashes % np.uint64(WIDTH)]
                kept = at_column >= 0
                np.maximum.at(sketch, (index.text[kept], at_column[kept]), impacts[kept])
                bounds = sketch @ lookup
                least = np.array([r.least() for r in rankings])
                for query in np.flatnonzero((bounds >= least).any(0)):
                    rankings[query].look(bounds[:, query], index, impacts, own["id"])
        rows = [(numbers[q], known, -score) for q, r in enumerate(rankings) for score, _, known in r.best]
        if rows:
            query, ids, score = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int64()), pa.array(ids, kind), pa.array(score, pa.int64())], ["query", "id", "score"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(search, f"query long, id {kind}, score long")


def query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Queries (number, text) in blocks of at most ``QUERIES`` queries and ``QUERY_BYTES`` bytes, or one longer query."""
    block, size = [], 0
    for number, text in queries.select("number", "text").toLocalIterator():
        n = len((text or "").encode())
        if block and (len(block) == QUERIES or size + n > QUERY_BYTES):
            yield block
            block, size = [], 0
        block.append((number, text))
        size += n
    if block:
        yield block


def rank_texts(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    top: int = 10,
) -> DataFrame:
    """The ``top`` texts for every query: ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``.

    A text scores the sum, over the query's terms with repeats, of the term's
    weight (rarer terms weigh more) times its impact in the text (more
    occurrences, up to a limit, and shorter texts weigh more).  A text's
    impacts fold into a sketch of ``WIDTH`` coordinates, by the terms' hashes,
    that keeps the largest impact of each.  One matrix product of a batch's
    sketches with the queries' weights bounds every score from above; texts are
    then scored exactly by falling bound until the bound drops below the
    query's ranking so far.  So every text is ranked, though few are scored.

    Queries are handled in blocks of bounded size, each in two passes over the
    texts: one counts terms over all of them, one ranks.  A task returns at
    most ``top`` texts per query.

    Scores above 0 only; equal scores rank by rising id, null last.  Null texts
    have no terms, as have null queries, which give no rows.  Rows that repeat
    an id rank each.  Queries that repeat both id and text count once.  Other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_id).alias("item"), F.col(query_text).cast("string").alias("text")).distinct()
    asked = materialize(asked.withColumn("number", F.monotonically_increasing_id()), "lexical/queries")
    blocks = [_search_block(texts, block, top) for block in query_blocks(asked)]
    if not blocks:
        blocks = [_search_block(texts, [], top)]
    found = reduce(DataFrame.union, blocks).withColumn("part", F.spark_partition_id() % 64)
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    for keys in (["query", "part"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("rank") <= top)
    return found.join(asked.select(F.col("number").alias("query"), "item"), "query").select(
        F.col("item").alias(query_id), "rank", F.col("id").alias(id_col), "score")
