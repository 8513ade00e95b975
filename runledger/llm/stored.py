"""Intermediate results kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from runledger.session import fresh_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return it read back.

    The result has no lineage and outlives lost executors. Shuffle files of the write are
    removed as soon as it ends, so a job of several steps needs the disk of its largest step.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
