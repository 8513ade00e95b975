"""Writing count snapshots into a control table.

The control table must exist. Its partitioning decides what a write keeps:

* unpartitioned: the write replaces the whole table (only the latest snapshot remains);
* partitioned by ``table_name``: only the partitions of the tables in the snapshot are
  replaced, so the table keeps the latest count of every table ever audited;
* partitioned by ``insert_ts``: each audit adds one partition and the table keeps history.

All three use one positional ``insertInto(..., overwrite=True)``; for partitioned targets
the session's partition overwrite mode is switched to ``dynamic`` around the write.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE_LOCK = threading.Lock()


def utc_instant(as_of: dt.datetime | None = None) -> dt.datetime:
    """A timezone-aware UTC instant; naive values are taken as UTC, None means now."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def stamp(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Add ``insert_ts``: one instant, identical on every row."""
    return df.withColumn("insert_ts", F.lit(utc_instant(as_of)).cast("timestamp"))


def target_columns(spark: SparkSession, target: str) -> list[str]:
    """The control table's columns in its own order (metadata only, no job)."""
    return spark.read.table(target).columns


def partition_columns(spark: SparkSession, target: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(target) if c.isPartition]


def align_to(df: DataFrame, spark: SparkSession, target: str) -> DataFrame:
    """Project ``df`` to the target's column order; an unknown target column raises."""
    cols = target_columns(spark, target)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"control table {target} has columns the snapshot lacks: {missing}")
    return df.select(*cols)


def overwrite_table(df: DataFrame, spark: SparkSession, target: str, single_file: bool = True) -> None:
    """Insert ``df`` (already aligned) into ``target``, replacing what its partitioning says.

    ``single_file`` writes with one task, so each written partition gets one file; use it for
    small snapshots only.
    """
    parts = partition_columns(spark, target)
    out = df.coalesce(1) if single_file else df
    with _WRITE_LOCK:
        if not parts:
            out.write.insertInto(target, overwrite=True)
            return
        # Spark's own formats need the first setting, tables in Hive's formats the second
        wanted = {"spark.sql.sources.partitionOverwriteMode": "dynamic", "hive.exec.dynamic.partition.mode": "nonstrict"}
        before = {key: spark.conf.get(key, None) for key in wanted}
        for key, value in wanted.items():
            spark.conf.set(key, value)
        try:
            out.write.insertInto(target, overwrite=True)
        finally:
            for key, value in before.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)
