"""Prepare a corpus for training: clean, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables folder) and
returns the documents it keeps, with their columns unchanged; the last adds the
shard.  ``run`` applies them to the ``documents`` table and writes each result
under ``spark.checkpoint.dir``, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import kdshards, mixture, neardup, rules, templates
from pitwall.llm.queries import SHARDS, SHARE, WEIGHTS, documents, with_coordinates
from pitwall.session import materialize


def _apart(docs: DataFrame) -> DataFrame:
    """The columns under names that no operator adds."""
    return docs.toDF(*(f"in_{c}" for c in docs.columns))


def _columns(docs: DataFrame) -> list:
    return [F.col(f"in_{c}").alias(c) for c in docs.columns]


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents with too little or repetitive text, and those the rules learned from ``labels`` reject."""
    measured = rules.with_statistics(_apart(docs), "in_text").select("*", "statistics.*")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select(F.col("doc_id").alias("in_doc_id"), "quality")
    known = materialize(measured.select("in_doc_id", *rules.COUNTS), "pipeline/statistics")
    learned = rules.learn(known.join(labels, "in_doc_id"), F.col("quality") == 0)
    return measured.where(~rules.too_little_text() & rules.verdict(learned)).select(*_columns(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the least id, or any if none has an id."""
    rows = materialize(_apart(docs).withColumn("row", F.monotonically_increasing_id()), "pipeline/rows")
    linked = neardup.link_near_duplicates(rows, "row", "in_text").select("row", "component_id")
    groups = materialize(linked.join(rows.select("row", "in_doc_id"), "row"), "pipeline/groups")
    first = F.min(F.struct(F.col("in_doc_id").isNull().alias("last"), "in_doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    gone = materialize(groups.select("row").join(kept, "row", "left_anti"), "pipeline/copies")
    return rows.join(gone, "row", "left_anti").select(*_columns(docs))


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``, also with other numbers or names."""
    found = templates.find_leaks(_apart(docs), spark.read.parquet(f"{tables}/benchmark.parquet"), text_col="in_text")
    return found.where(F.size("leaks") == 0).select(*_columns(docs))


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring sources to their target weights: a document appears as often as the mix takes it, or not at all."""
    sized = mixture.with_size(_apart(docs), "in_text")
    mixed = mixture.mix(sized, WEIGHTS, SHARE, id_col="in_doc_id", source_col="in_source")
    return mixed.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(
        *_columns(docs))


def shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the shard of each document; shards are near equal in bytes."""
    placed = with_coordinates(docs.select("doc_id", "text", "source", "lang"))
    tree = kdshards.plan_shards(materialize(placed.select("x", "size"), "pipeline/metadata"), 3, SHARDS)
    others = [c for c in docs.columns if c != "shard"]
    row = docs.select(F.struct(*others).alias("row"), "doc_id", "text", "source", "lang")
    return with_coordinates(row).select("row.*", kdshards.shard_expression(tree).alias("shard"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"pipeline/{name.replace(' ', '-')}")
    return docs
