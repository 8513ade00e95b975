"""Keyed tables kept by appending batches: run state, ingested lines, collected files.

A store is Parquet partitioned by a hash bucket of ``run_id``. A batch is appended and rewrites
nothing; reading reduces the rows of a key to one with the table's rule. Every rule used here
(run state, first copy of a line, latest file of a run) is associative, commutative and
idempotent, so batches can arrive in any order and size, and a batch written again after a crash
changes nothing. Tables derived from a store have the buckets of each batch replaced; what a crash
takes from them comes back when the batch is replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.runs import STATE_COLUMNS, run_state

BUCKET = "run_bucket"


def bucket_of(run_id, buckets: int):
    return F.pmod(F.xxhash64(run_id), F.lit(buckets)).cast("int")


def existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append(
    batch: DataFrame, path: str, columns: Sequence[str], buckets: int = 64, spread: Sequence[str] = ()
) -> list[int]:
    """Append ``batch`` to the store at ``path``; return the buckets it has rows for.

    ``spread`` names extra columns to distribute the write by, so one very large run does not
    land in one task.
    """
    rows = batch.select(*columns).withColumn(BUCKET, bucket_of(F.col("run_id"), buckets))
    touched = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())
    if touched:
        rows.repartition(BUCKET, *spread).write.mode("append").partitionBy(BUCKET).parquet(path)
    return touched


def merge_reports(reports: DataFrame, path: str, buckets: int = 64) -> list[int]:
    """Add task_runs reports to the run-state store at ``path``."""
    return append(reports, path, STATE_COLUMNS, buckets, spread=("reported_at",))


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The current state of every run in the store."""
    return run_state(spark.read.parquet(path).select(*STATE_COLUMNS)).select(*STATE_COLUMNS)


def read_buckets(spark: SparkSession, path: str, touched: Sequence[int]) -> DataFrame | None:
    """Rows of the given buckets (partition pruning), or None when the table is absent."""
    current = existing(spark, path)
    if current is None:
        return None
    return current.where(F.col(BUCKET).isin(list(touched)))


def replace_buckets(df: DataFrame, path: str, touched: Sequence[int], buckets: int = 64) -> None:
    """Overwrite exactly the ``touched`` buckets of a derived table with ``df``'s rows.

    One marker row (all columns null) per touched bucket guarantees every touched bucket is
    rewritten even when it no longer has any rows; :func:`read_derived` drops the markers.
    """
    spark = df.sparkSession
    markers = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int")
    for field in df.schema.fields:
        markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
    out = df.withColumn(BUCKET, bucket_of(F.col("run_id"), buckets)).unionByName(markers)
    # tables with one row per line spread a bucket's rows over tasks by line number
    spread = ["line_no"] if "line_no" in df.columns else []
    (
        out.repartition(BUCKET, *spread)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def read_derived(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`replace_buckets`, without markers and bucket column."""
    return spark.read.parquet(path).where(F.col("run_id").isNotNull()).drop(BUCKET)
