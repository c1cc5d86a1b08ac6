"""Score texts with a smoothed n-gram model read as a backoff automaton."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import tally
from pitwall.llm.words import STEP, mix, words_of

#: Stand for a text's end, which is scored as a token, and for what precedes a text.
END, BEFORE = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

RESULT = "id {id}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _grams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """First token of each text, and the hash of the 1- to ``order``-gram that ends at each token."""
    words = words_of(texts, lower=True)
    tokens = np.insert(words.hashes(), words.first[1:], END)
    first = words.first + np.arange(len(words.first))
    grams, before = [tokens], tokens
    for n in range(2, order + 1):
        before = np.concatenate([[BEFORE], before[:-1]])
        before[first[:-1]] = BEFORE
        grams.append(mix(before * STEP + tokens + np.uint64(n)))
        before = grams[-1]
    return first, grams


def _distinct(keys: np.ndarray, learn: np.ndarray, first: np.ndarray, shared: np.ndarray | None):
    """Distinct n-grams of a chunk: keys, each token's place among them, learned counts, and which other chunks may hold.

    ``shared`` tells for the next shorter gram that ends at each token whether another
    chunk holds it.  A longer gram can only stand elsewhere if both shorter grams in it do.
    """
    distinct, place = np.unique(keys, return_inverse=True)
    counts = np.bincount(place, weights=learn, minlength=len(distinct)).astype(np.int64)
    if shared is None:
        return distinct, place, counts, np.ones(len(distinct), dtype=bool)
    before = np.concatenate([[True], shared[:-1]])
    before[first[:-1]] = True
    elsewhere = np.zeros(len(distinct), dtype=bool)
    elsewhere[place[shared & before]] = True
    return distinct, place, counts, elsewhere


def _corpus_counts(grams: list[np.ndarray], learn: np.ndarray, first: np.ndarray, answered: pa.Table):
    """For each length of gram: its distinct keys, each token's place among them, their corpus counts, and ``shared``."""
    shared = None
    for n, keys in enumerate(grams, 1):
        distinct, place, counts, elsewhere = _distinct(keys, learn, first, shared)
        counts[elsewhere] = tally.counts_for(answered, n)[0]
        if n > 1:
            elsewhere[elsewhere] = tally.shared_for(answered, n)
            shared = elsewhere[place]
        yield distinct, place, counts, shared


def score_texts(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 2,
    prior: float = 500.0,
    chunk_bytes: int = tally.CHUNK_BYTES,
) -> DataFrame:
    """Learn an n-gram model from the rows not ``held_out`` and score every whole text.

    Tokens are words with A to Z in lower case, then one end token per text.
    The model is an automaton.  Its states are the contexts seen in training.
    A state ``u`` has an arc per token ``v`` that followed it, of weight
    ``log10((c(uv) + prior * p(v)) / (c(u) + prior))``, and a failure arc of weight
    ``log10(prior / (c(u) + prior))`` to the state with the context's first
    token dropped.  The empty context gives ``p(v) = (c(v) + 0.5) / (N + 0.5 * (V + 1))``.
    A text is read once from left to right; its score is the sum of the weights
    passed.  The state before a token follows from the tokens before it, so a
    chunk of texts is read in one vectorised sweep, with only those states and
    arcs of the corpus-wide model that the chunk can reach.

    Words and word pairs are counted over the corpus first.  Then, length by
    length, so are longer n-grams, without those that hold a shorter one found in
    no other chunk: all their occurrences are at hand.

    Returns one row per input row: ``id_col``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (N), ``base_score``
    (empty context only) and ``score``.  Null and empty texts score their end
    token; with nothing to learn from, every token has probability 1.
    """
    id_type = docs.schema[id_col].dataType
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    chunks = tally.chunk_count(texts, "text", chunk_bytes)
    texts = texts.withColumn("chunk", tally.chunk_of(chunks, "id", "text")).repartition("chunk")

    def learned(table: pa.Table, first: np.ndarray) -> np.ndarray:
        return np.repeat(~table["held_out"].to_numpy(), np.diff(first))

    def list_short(key: tuple, table: pa.Table) -> pa.Table:
        first, grams = _grams(table["text"], min(order, 2))
        found = [_distinct(keys, learned(table, first), first, None) for keys in grams]
        return tally.ask(key[0].as_py(), chunks, {n: (keys, counts) for n, (keys, _, counts, _) in enumerate(found, 1)}, totals=1)

    def list_longer(n: int):
        def list_grams(key: tuple, table: pa.Table, answered: pa.Table) -> pa.Table:
            first, grams = _grams(table["text"], n)
            learn = learned(table, first)
            *_, (*_, shared) = _corpus_counts(grams[:-1], learn, first, answered)
            keys, _, counts, elsewhere = _distinct(grams[-1], learn, first, shared)
            return tally.ask(key[0].as_py(), chunks, {n: (keys[elsewhere], counts[elsewhere])})

        return list_grams

    def read(table: pa.Table, answered: pa.Table) -> pa.Table:
        first, grams = _grams(table["text"], order)
        starts, size = first[:-1], np.diff(first)
        _, train_tokens, known_tokens = tally.counts_for(answered, 1)
        seen = np.zeros(0)
        for n, (keys, place, counts, _) in enumerate(_corpus_counts(grams, learned(table, first), first, answered), 1):
            here = counts[place].astype(float)
            if n == 1:
                known = here > 0
                p = (here + 0.5) / (train_tokens + 0.5 * (known_tokens + 1))
                base = np.log10(p)
                texts_seen = counts[np.searchsorted(keys, END)]
            else:
                state = np.concatenate([[0.0], seen[:-1]])
                state[starts] = texts_seen
                p = (here + prior * p) / (state + prior)
            seen = here
        add = lambda x: np.add.reduceat(x, starts) if len(starts) else np.zeros(0)
        return pa.table({
            "id": table["id"],
            "held_out": table["held_out"],
            "n_tokens": pa.array(size, pa.int64()),
            "n_known": pa.array(add(known.astype(np.int64)), pa.int64()),
            "train_tokens": pa.array(np.full(len(size), train_tokens), pa.int64()),
            "base_score": pa.array(add(base), pa.float64()),
            "score": pa.array(add(np.log10(p)), pa.float64()),
        })

    answered = tally.answers(texts.groupBy("chunk").applyInArrow(list_short, tally.ASKED), shared=True)
    for n in range(3, order + 1):
        asked = texts.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(list_longer(n), tally.ASKED)
        answered = answered.union(tally.answers(asked, shared=True))
    schema = RESULT.format(id=id_type.simpleString())
    return (
        texts.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(read, schema)
        .withColumnRenamed("id", id_col)
    )
