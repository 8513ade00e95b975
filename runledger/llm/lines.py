"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.stored import stored
from runledger.operators.joins import salted_join

_SPACES = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines the same: ASCII white space at both ends and A-Z's case don't matter."""
    line = F.btrim(line, F.lit(_SPACES))
    # lower() is much faster than translate(), but would also change other letters
    only_ascii = F.octet_length(line) == F.length(line)
    return F.when(only_ascii, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def drop_common_lines(
    docs: DataFrame, text_col: str = "text", min_chars: int = 40, min_docs: int = 5, keep: list[str] | None = None
) -> DataFrame:
    """Drop lines whose key many documents hold, except in the document with the largest id.

    A key counts if it has at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents. The last document holding it keeps all its lines with that key. Returns doc_id,
    n_lines (before), n_dropped, kept_text (other lines in their order, joined by a line feed)
    and its SHA-256, after the struct ``document`` with the columns named in ``keep``, if any.

    Only two hashes of each line are shuffled, never its text. Copies are first reduced to one
    row per key and document, so that a line found everywhere is counted by many tasks.

    Documents without an id keep all lines and aren't counted; repeated rows of a document count
    as one. Other columns are ignored.
    """
    carried = [F.struct(*keep).alias("document")] if keep else []
    texts = docs.select("doc_id", *carried, split_lines(F.col(text_col)).alias("lines"))
    keys = (
        texts.where("doc_id IS NOT NULL")
        .select("doc_id", F.posexplode("lines").alias("position", "line"))
        .where(F.length(F.btrim("line", F.lit(_SPACES))) >= min_chars)
        .select("doc_id", "position", line_key(F.col("line")).alias("key"))
        .select("doc_id", "position", F.xxhash64("key").alias("key1"), F.xxhash64(F.lit(1), "key").alias("key2"))
    )
    common = (
        keys.select("key1", "key2", "doc_id")
        .distinct()
        .groupBy("key1", "key2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    common = stored(common, "common-lines")
    dropped = (
        salted_join(keys, common, ["key1", "key2"], "doc_id")
        .where(F.col("doc_id") != F.col("last_doc"))
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("dropped"))
    )
    carried = ["document"] if keep else []
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return (
        texts.join(dropped, "doc_id", "left")
        .select("doc_id", *carried, "lines", kept.alias("kept"))
        .select(
            *carried,
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("kept_text"),
        )
        .withColumn("kept_sha256", F.sha2("kept_text", 256))
    )
