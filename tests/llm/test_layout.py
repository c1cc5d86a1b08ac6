"""Mixing and sharding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import kdshards, mixture


def test_budgets_are_met_exactly_where_lengths_allow():
    lengths, counts = np.array([3, 7, 50, 900]), np.array([400, 90, 60, 8])
    for budget in (0, 1, 10, 4321, int((lengths * counts).sum())):
        take = mixture.fit_budget(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert (take * lengths).sum() == (0 if budget == 1 else budget)


def test_targets_stop_at_twice_a_source():
    got = mixture.targets({"a": 10, "b": 1000, None: 500}, [5, 2, 1], 1.5, 2)
    assert got["a"] == 20 and got[None] < got["b"] and abs(sum(got.values()) - 2265) < 1e-6


def test_mix_comes_near_its_targets(docs):
    sized = mixture.with_size(docs.withColumn("source_size", F.lit("clash")))
    rows = mixture.mix(sized, [5, 2, 1]).collect()
    assert len(rows) == docs.count() and max(r.times for r in rows) <= 2
    assert rows and sorted(map(repr, rows)) == sorted(map(repr, mixture.mix(sized, [5, 2, 1]).collect()))


def test_mix_meets_targets_where_ids_are_missing_or_repeat(spark):
    rows = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN id WHEN id % 3 = 1 THEN 7 END AS doc_id", "IF(id < 900, 'a', 'b') AS source",
        "IF(id % 2 = 0, 100L, 3L) AS size")
    got = mixture.mix(rows, [5, 2], 0.7).groupBy("source", "target").agg(F.sum(F.expr("times * size")).alias("taken"))
    found = got.collect()
    assert len(found) == 2 and all(abs(r.taken - r.target) <= 3 for r in found)


def test_sources_keep_their_whole_order(spark):
    values = ["https://b", "https://a", None, "", "https://ab", "é", "z"]
    rows = spark.createDataFrame([(v,) for v in values * 3], "source string").repartition(4)
    got = {r.source: r.place for r in kdshards.with_order(rows, "source", "place").collect()}
    assert [v for v, _ in sorted(got.items(), key=lambda pair: pair[1])] == [
        None, "", "https://a", "https://ab", "https://b", "z", "é"] and sorted(got.values()) == list(range(7))


def test_shards_are_near_equal_even_for_copies(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'copy', repeat('x', int(id % 50))) AS text")
    rows = rows.withColumn("size", F.length("text") + 8)
    rows = rows.withColumn("x", kdshards.coordinates(rows, [F.col("size")], "doc_id", "text"))
    tree = kdshards.plan_shards(rows, 1, 7)
    sizes = [r[1] for r in rows.groupBy(kdshards.shard_expression(tree)).agg(F.sum("size")).collect()]
    assert len(sizes) == 7 and max(sizes) < 1.01 * min(sizes)
    assert kdshards.plan_shards(rows.where("false"), 1, 7).leaves == 7


def test_one_row_of_each_group_of_copies_stays(spark, odd):
    copied, other, third = (" ".join(f"{word}{i}" for i in range(60)) for word in "abc")
    rows = [(5, copied), (5, copied), (2, copied), (None, copied), (5, other), (None, third), (None, third), (7, "")]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.near_duplicates(spark, given, odd).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(2, copied), (5, other), (None, third), (7, "")]))


def test_every_stage_takes_odd_documents(spark, docs, odd):
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.where("false")):
            got = stage(spark, given, odd)
            assert got.columns[: len(docs.columns)] == docs.columns, name
            assert len(got.collect()) <= 2 * given.count(), name
