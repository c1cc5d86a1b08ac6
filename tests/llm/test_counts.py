"""Operators that compare or count words over the corpus, against plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pitwall.llm import backoff, neardup, passages, rules, tally


def split(text):
    return (text or "").split()


def windows(words, size):
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def test_repeated_passages(docs, texts):
    count = Counter(w for _, text, *_ in texts for w in windows(split(text), 35))
    got = {r.doc_id: r for r in passages.without_repeats(docs, chunk_bytes=2000).collect()}
    assert len(got) == len(texts)
    for i, text, *_ in texts:
        words = split(text)
        gone = {j for at, w in enumerate(windows(words, 35)) if count[w] > 1 for j in range(at, at + 35)}
        assert got[i].kept_text == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert got[i].n_removed == len(gone) == sum(s.end - s.start for s in got[i].removed)


def test_near_duplicates(docs, texts):
    def shingles(text):
        words = split((text or "").lower())
        return set(windows(words, 4)) or ({tuple(words)} if words else set())

    sets = {i: shingles(text) for i, text, *_ in texts}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r for r in neardup.link_near_duplicates(docs, shingle_words=4).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_link_each_row_by_its_own_text(spark):
    one, other, third = (" ".join(f"{word}{i}" for i in range(60)) for word in "abc")
    rows = [(5, one), (5, other), (9, one + " end"), (8, other + " end"), (None, third), (None, third), (3, "alone here")]
    got = neardup.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, ((r.doc_id, r.component_id, r.kept) for r in got))) == sorted(map(repr, [
        (5, 5, True), (5, 5, True), (9, 5, False), (8, 5, False), (None, None, True), (None, None, True), (3, 3, True)]))


def test_scores_are_a_distribution_and_base_is_exact(docs, texts):
    got = {r.doc_id: r for r in backoff.score_texts(docs, F.col("doc_id") % 4 == 1, chunk_bytes=2000).collect()}
    tokens = {i: [*split((text or "").lower()), "\n"] for i, text, *_ in texts}
    count = Counter(t for i, own in tokens.items() if i % 4 != 1 for t in own)
    whole = math.log10(sum(count.values()) + 0.5 * (len(count) + 1))
    for i, own in tokens.items():
        assert math.isclose(got[i].base_score, sum(math.log10(count[t] + 0.5) - whole for t in own))
        assert got[i].n_known == sum(count[t] > 0 for t in own)
    for order in (1, 2, 3, 4):
        scored = backoff.score_texts(docs, F.col("doc_id") % 4 == 1, order=order, prior=5.0, chunk_bytes=2000).collect()
        expected = automaton_scores(tokens, {i for i in tokens if i % 4 != 1}, order, 5.0)
        assert all(math.isclose(r.score, expected[r.doc_id]) for r in scored)


def automaton_scores(tokens, learned, order, prior):
    """Walk from state to state, a token at a time; a state is the tokens before, None before a text."""
    seen, followed = Counter(), Counter()
    for i in learned:
        padded = [None] * (order - 1) + tokens[i]
        for at in range(order - 1, len(padded)):
            for n in range(order):
                seen[(*padded[at - n : at], padded[at])] += 1
                followed[tuple(padded[at - n : at])] += 1
    distinct = len({t for i in learned for t in tokens[i]})

    def p(state, token):
        if not state:
            return (seen[(token,)] + 0.5) / (followed[()] + 0.5 * (distinct + 1))
        return (seen[(*state, token)] + prior * p(state[1:], token)) / (followed[state] + prior)

    scores = {}
    for i, own in tokens.items():
        padded = [None] * (order - 1) + own
        scores[i] = sum(math.log10(p(tuple(padded[at - order + 1 : at]), padded[at])) for at in range(order - 1, len(padded)))
    return scores


def test_corpus_counts_go_beyond_32_bits():
    keys, most = np.array([5, 2**63], np.uint64), 2**32 - 1
    asked = pa.concat_tables([tally.ask(chunk, 1, {1: (keys, np.array([most, 1]))}) for chunk in range(3)])
    counts, total, distinct = tally.counts_for(tally.answer(asked, tally.EXACT).slice(0, 1), 1)
    assert (counts.tolist(), total, distinct) == ([3 * most, 3], 3 * most + 3, 2)
    assert tally.counts_for(tally.answer(asked, 2).slice(0, 1), 1, most=2)[0].tolist() == [2, 2]


def test_lists_keep_their_length_as_texts_grow(spark):
    texts = spark.createDataFrame([("x" * (2**20 - 64),)] * 8, "text string")
    assert tally.chunk_count(texts, "text", 2**20) == 8
    assert tally.chunk_count(texts, "text", 1) == 64  # chunks of 128 KB, so 2 KB of text a list
    assert tally.chunk_count(texts.limit(0), "text", 1) == 1


def test_statistics_and_learned_rules(spark, docs, texts):
    got = {r.doc_id: r.statistics for r in rules.with_statistics(docs).collect()}
    for i, text, *_ in texts:
        words = split(text)
        count = Counter(windows(words, 3))
        again = {j for at, w in enumerate(windows(words, 3)) if count[w] > 1 for j in range(at, at + 3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(again))
        assert (got[i].word_chars, got[i].n_distinct) == (sum(map(len, words)), len(set(words)))
    rows = spark.range(3000).selectExpr(
        "id % 100 + 1 AS n_words", "5 * (id % 100 + 1) AS word_chars", "0 AS n_symbols", "0 AS n_dup_lines",
        "0 AS n_repeat_words", "id % 100 + 1 AS n_distinct", "id % 100 < 20 AS bad")
    kept = rules.verdict(rules.learn(rows, F.col("bad")))
    assert rows.where(kept == F.col("bad")).count() < 60
    assert rules.learn(rows.where("false"), F.col("bad")) == []


def test_rules_are_fitted_to_a_bounded_share_of_copies(spark, monkeypatch):
    rows = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 7, id) AS n_words", "40 AS word_chars", "0 AS n_symbols", "0 AS n_dup_lines",
        "0 AS n_repeat_words", "5 AS n_distinct", "id % 3 = 0 AS bad")
    seen = []
    monkeypatch.setattr(rules, "learn_rules", lambda features, bad: seen.append(bad) or [])
    rules.learn(rows, F.col("bad"), sample=600)
    assert 450 < len(seen[0]) < 750 and 120 < seen[0].sum() < 280


def test_empty_table(docs):
    none = docs.where("false")
    assert passages.without_repeats(none).count() == 0
    assert neardup.link_near_duplicates(none).count() == 0
    assert backoff.score_texts(none, F.lit(False)).count() == 0
