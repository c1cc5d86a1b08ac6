"""Corpus jobs of (spark, tables folder), with production parameters over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    backoff,
    credentials,
    disclosure,
    kdshards,
    lexical,
    mixture,
    neardup,
    passages,
    rules,
    shinglejoin,
    templates,
    vectorcodes,
)
from pitwall.llm.ranks import numbered
from pitwall.session import materialize


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the ids, by checksum: rows that models do not learn from."""
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 5 == 1


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words removed as repeats of 35-word windows, and the hash of the kept text."""
    cut = passages.without_repeats(documents(spark, tables))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: log10 probability under a trigram model, beside that under word counts alone."""
    return backoff.score_texts(documents(spark, tables), held_out(), order=3)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its group of near-duplicates at 0.8 similarity of 4-word shingles."""
    return neardup.link_near_duplicates(documents(spark, tables), shingle_words=4)


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its statistics, whether it fails the fixed base rules, and the learned verdict."""
    measured = materialize(
        rules.with_statistics(documents(spark, tables).select("doc_id", "text")).select("doc_id", "statistics.*"),
        "quality/statistics",
    )
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    learned = rules.learn(measured.join(labels, "doc_id"), F.col("quality") == 0)
    failed = rules.too_little_text()
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.verdict(learned)).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the benchmark items it contains, with their word positions."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = templates.find_leaks(documents(spark, tables).select("doc_id", "text"), benchmark)
    return found.select("doc_id", (F.size("leaks") > 0).alias("leaked"), "leaks")


#: Weights that sources take in turn, and the share of all words that the mix holds.
WEIGHTS, SHARE = [5, 2, 1], 1.5
SHARDS = 24


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its source's size and target in words, and the words that the mix takes of it."""
    sized = materialize(
        mixture.with_size(documents(spark, tables).select("doc_id", "source", "text")).select("doc_id", "source", "size"),
        "mixture/documents",
    )
    mixed = mixture.mix(sized, WEIGHTS, SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def with_coordinates(docs: DataFrame) -> DataFrame:
    """Documents with ``x``, their place by source, language and length, and ``size``, their bytes with 8 for the id."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    placed = kdshards.with_order(kdshards.with_order(docs, "source", "_source"), "lang", "_lang")
    place = [F.col("_source"), F.col("_lang"), F.log2(size)]
    return placed.withColumns({"x": kdshards.coordinates(placed, place, "doc_id", "text"), "size": size}).drop(
        "_source", "_lang")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its shard of 24 with near-equal bytes, and its place in the shard."""
    rows = materialize(
        with_coordinates(documents(spark, tables)).select(
            "doc_id", "size", F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"), "x"),
        "shards/metadata",
    )
    tree = kdshards.plan_shards(rows, 3, SHARDS)
    placed = rows.withColumns({"shard": kdshards.shard_expression(tree), "order": F.xxhash64("doc_id", "text_crc32")})
    return numbered(placed.drop("x"), ["shard"], "order", "slot", rows.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: emails, addresses, cards and phone numbers, and the terms that give them away."""
    return disclosure.find_personal_data(documents(spark, tables)).drop("found")


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: assigned secrets, access ids and hex keys, and weak credentials confirmed by their other parts."""
    return credentials.find_secrets(documents(spark, tables)).drop("found")


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per benchmark item: the ten documents that match its words best."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return lexical.rank_texts(documents(spark, tables), benchmark).select("item_id", "rank", "doc_id", "score")


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Per embedding: a code of four bytes, its error and its label's, with the digest of the codebooks."""
    coded, codebooks = vectorcodes.encode_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return vectorcodes.with_label_error(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vectorcodes.digest(codebooks)).alias("codebooks_sha256"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its group of texts that share 0.8 or more of their 5-word shingles, with no link missed."""
    return shinglejoin.join_similar(documents(spark, tables))
