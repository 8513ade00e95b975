"""One job per operation over a folder of tables, returning digests of its results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import (
    byte_bpe,
    contamination,
    language_model,
    lines,
    near_duplicates,
    passages,
    phrases,
    quality_model,
    quality_rules,
    shards,
    substrings,
    web_archives,
)
from runledger.sources.tables import read_table

GOOD = 0.7  # score from which a document counts as good


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.path.abspath(folder or os.environ["TOKENIZER_DIR"]), "byte_bpe_multi_50k.tiktoken")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that also start earlier."""
    return substrings.remove_repeated_substrings(read_table(spark, folder, "documents")).drop("kept")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that five or more documents share."""
    return lines.drop_common_lines(read_table(spark, folder, "documents")).drop("kept_text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and the digests of its ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(spark, vocabulary_path())
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), ranks)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it passes the line-first quality rules."""
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents")).drop("clean_text")


def held_out(folds: int = 4) -> Column:
    """The share of documents, a quarter by default, that no model may learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, from a model fitted without the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality_model.fit_quality_model(docs.where(~held_out()), labels.where(~held_out()))
    scored = quality_model.score_quality(docs, model).select("document.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into eight shards of nearly equal bytes."""
    records, _ = shards.assign_shards(read_table(spark, folder, "documents"), 8)
    return records.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 20-word passages that also start earlier."""
    return passages.remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, of which the first document is kept."""
    return near_duplicates.link_near_duplicates(read_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is by a language model learnt from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    model = language_model.fit_language_model(docs.where(~held_out(7)))
    return language_model.score_texts(docs, model).withColumn("held_out", held_out(7))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return contamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_number(record: str) -> Column:
    """The page that a record's id was made for."""
    return F.nullif(F.regexp_extract(record, "([0-9-]*)$", 1), F.lit("")).cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from the ZIP packages it was archived in."""
    records = web_archives.read_archives(web_archives.write_archives(read_table(spark, folder, "pages")))
    return records.select(
        page_number("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page_number("refers_to").alias("refers_to"),
        "target_uri",
    )
