"""From raw documents to training tokens, in stages that each write and reread their result.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/corpus')"

The folder holds documents.parquet, labels.parquet (trusted quality labels) and benchmark.parquet
(evaluation items to keep out). The vocabulary is found through the variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import byte_bpe, contamination, lines, near_duplicates, quality_model, queries
from runledger.llm.stored import stored
from runledger.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on this corpus, takes for good text."""
    labels = read_table(spark, sf_dir, "labels")
    model = quality_model.fit_quality_model(docs.where(~queries.held_out()), labels.where(~queries.held_out()))
    scored = quality_model.score_quality(docs, model, keep=docs.columns)
    return scored.where(F.col("score") >= queries.GOOD).select("document.*")


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many share; n_chars is the length of what is left."""
    cleaned = lines.drop_common_lines(docs, keep=docs.columns)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cleaned.select([changed[c].alias(c) if c in changed else F.col(f"document.`{c}`") for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all that resemble no other."""
    copies = near_duplicates.link_near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with digests of the ids and of the text they decode to."""
    ranks = byte_bpe.read_ranks(spark, queries.vocabulary_path())
    return byte_bpe.round_trip(docs, ranks, with_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
