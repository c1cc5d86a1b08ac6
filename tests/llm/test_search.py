"""Ranking, vector codes and the exact similarity join, against plain Python.  All texts and vectors are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import lexical, shinglejoin, signatures, vectorcodes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def ranked(texts, queries, top):
    """(item, rank, id, score) by scoring every text for every query."""
    counted = [(i, Counter(terms(text))) for i, text in texts]
    n_texts = sum(bool(own) for _, own in counted)
    all_terms = sum(sum(own.values()) for _, own in counted)
    within = Counter(t for _, own in counted for t in own)
    for item, query in queries:
        found = []
        for i, own in counted:
            length = 25 + 75 * sum(own.values()) * n_texts // max(all_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_texts + 2) / (2 * within[t] + 1)))
                * (10**9 * own[t] // (1000 * own[t] + 8 * length)) for t in terms(query) if t in own)
            if score:
                found.append((-score, i is None, i or 0))
        yield from ((item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(found)[:top], 1))


def test_ranking_equals_scoring_every_text(spark, texts, monkeypatch):
    rows = [(i, text) for i, text, *_ in texts] + [(None, "w1 w2"), (50, "É-w1_W2é w3"), (51, "w3 w3"), (51, "w3 w3")]
    queries = [(1, "W1 w2, w2 w399 unknown"), (2, "w3"), (2, "w3"), (3, None), (4, "!?"), (None, "É w7"), (5, "É w7 " * 40)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int")
    want = Counter(ranked(rows, dict.fromkeys(queries), 4))
    assert Counter(map(tuple, lexical.rank_texts(docs, asked, top=4).collect())) == want
    monkeypatch.setattr(lexical, "QUERIES", 2)
    monkeypatch.setattr(lexical, "TEXTS", 3)
    assert Counter(map(tuple, lexical.rank_texts(docs, asked, top=4).collect())) == want
    assert lexical.rank_texts(docs.where("false"), asked).count() == lexical.rank_texts(docs, asked.where("false")).count() == 0


def coded(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    x = np.array([[math.floor(1024 * c) for c in v] for _, v in rows])
    pieces = np.split(x, parts, axis=1)
    books = [piece[:entries].copy() for piece in pieces]

    def assign():
        gaps = [((piece[:, None] - book) ** 2).sum(-1) for piece, book in zip(pieces, books, strict=True)]
        return [g.argmin(1) for g in gaps], sum(g.min(1) for g in gaps)

    for _ in range(rounds):
        for piece, book, own in zip(pieces, books, assign()[0], strict=True):
            for k in set(own.tolist()):
                book[k] = piece[own == k].sum(0) // (own == k).sum()
    codes, error = assign()
    return {r[0]: ("".join(f"{c[i]:02x}" for c in codes), error[i]) for i, r in enumerate(rows)}, books


@pytest.mark.parametrize("entries", [9, 256])
def test_vector_codes_equal_full_comparison(spark, entries):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(None, rows[3][1])]
    odd = [(400, None), (401, [1.0] * 7 + [None]), (402, [math.nan] * 8), (403, [math.inf] + [0.0] * 7)]
    table = spark.createDataFrame(
        [(i, v, None if i and i % 3 else 1, 0) for i, v in rows + odd],
        "vec_id long, embedding array<double>, label int, error int").repartition(4)
    encoded, books = vectorcodes.encode_vectors(table, entries=entries)
    want, want_books = coded(rows, 4, entries, 4)
    got = vectorcodes.with_label_error(encoded).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(rows)
    assert all((a == b).all() for a, b in zip(books, want_books, strict=True))
    assert {r.label: r.label_error for r in got} == {
        label: sum(r.error for r in got if r.label == label) for label in (None, 1)}


def test_vectors_of_any_length_or_none(spark):
    table = spark.createDataFrame([(1, [0.5], 1), (2, [0.5, 1.0, 1e30, 0.0, 2.0], 1), (3, [], 2)],
                                  "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.code, r.error) for r in vectorcodes.encode_vectors(table)[0].collect()}
    assert len(got) == 3 and {error for _, error in got.values()} == {0}
    none, books = vectorcodes.encode_vectors(table.where("false"))
    assert vectorcodes.with_label_error(none).count() == 0 and books == []


def shingle_set(text, size=5):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(A_TO_Z)) if w]
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def groups_of(sets):
    root = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def near_copies(rng, count):
    """A long chain of made-up copies, each a few words further from the first."""
    words, out = [f"c{i}" for i in range(200)], []
    for i in range(count):
        words[rng.randrange(200)] = f"new{i}"
        out.append(" ".join(words))
    return out


def test_similarity_join_misses_no_link(spark, texts, monkeypatch):
    monkeypatch.setattr(shinglejoin, "BLOCK", 2000)
    rng = random.Random(2)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [text for _, text, *_ in texts] + near_copies(rng, 60) + ["a b", "A  b", "a b c"]
    rows += [f"{passage} {' '.join(rng.choices('xyz', k=rng.randint(0, 25)))}" for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, n int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shinglejoin.join_similar(docs, chunk_bytes=5000).collect()}
    sets = [shingle_set(t) for t in rows]
    assert got == {i: (len(sets[i]), root) for i, root in enumerate(groups_of(sets))}
    assert shinglejoin.join_similar(docs.where("false")).count() == 0


def test_repeated_ids_are_compared_each_by_its_own_text(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    docs = spark.createDataFrame([(7, one), (7, other), (3, other), (9, one), (None, one), (None, "x")], "doc_id long, text string")
    got = sorted((r.n_shingles, r.component_id or -1, r.doc_id or -1) for r in shinglejoin.join_similar(docs).collect())
    assert got == [(1, -1, -1), (26, 3, 3), (26, 3, 7), (26, 7, -1), (26, 7, 7), (26, 7, 9)]


def test_signature_trees_find_what_all_pairs_find():
    rng = np.random.default_rng(1)
    base = [np.unique(rng.integers(0, 2**64, n, np.uint64)) for n in (1, 5, 40, 40, 400)]
    sets = [np.unique(np.where(rng.random(len(b)) < 0.08, rng.integers(0, 2**64, len(b), np.uint64), b))
            for b in base for _ in range(60)]
    groups = np.arange(len(sets))
    links = signatures.links_between(sets, groups, sets, groups, 80)
    root = groups.copy()
    for a, b in links:
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
        root[root == max(root[a], root[b])] = min(root[a], root[b])
    assert root.tolist() == groups_of([set(s.tolist()) for s in sets])
