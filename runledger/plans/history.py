"""Control-table history jobs over a folder holding ``count_snapshots`` (and friends)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators import lineage, readiness, snapshots
from runledger.session import fresh_path
from runledger.sources.tables import read_table, register_folder


def _snap(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_snapshots")


def latest_audit_time(history: DataFrame) -> dt.datetime:
    """The data's own 'now': the greatest insert_ts (one value)."""
    return history.agg(F.max("insert_ts")).collect()[0][0]


def control_table_latest(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.latest(_snap(spark, folder))


def count_snapshot_dedup(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the history without repeated rows, partitioned by insert_ts, and read it back."""
    path = out_path or fresh_path(spark, "count-history")
    snapshots.write_history(snapshots.distinct_history(_snap(spark, folder)), path)
    return spark.read.schema(snapshots.HISTORY_SCHEMA).parquet(path).select("table_name", "count", "insert_ts")


def count_changes(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.changes(_snap(spark, folder))


def count_anomalies(spark: SparkSession, folder: str, factor: float = 3) -> DataFrame:
    return snapshots.anomalies(_snap(spark, folder), factor)


def count_zero_tables(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.zero_tables(_snap(spark, folder))


def stale_audits(spark: SparkSession, folder: str, as_of: dt.datetime | None = None, max_age_days: float = 7) -> DataFrame:
    """Names not audited for ``max_age_days`` before ``as_of`` (default: the latest audit)."""
    h = _snap(spark, folder)
    return snapshots.stale(h, as_of or latest_audit_time(h), max_age_days)


def count_history_daily(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.history_daily(_snap(spark, folder))


def count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.forecast(_snap(spark, folder))


def count_snapshot_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Latest recorded counts against fresh counts of the folder's tables (as catalog tables)."""
    register_folder(spark, folder)
    return snapshots.reconcile(spark, _snap(spark, folder))


def readiness_from_control_table(spark: SparkSession, folder: str) -> DataFrame:
    checks = read_table(spark, folder, "readiness_checks")
    return readiness.from_control_table(checks, _snap(spark, folder))


def readiness_first_ready(spark: SparkSession, folder: str) -> DataFrame:
    checks = read_table(spark, folder, "readiness_checks")
    return readiness.first_ready(checks, _snap(spark, folder))


def lineage_closure(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.closure(read_table(spark, folder, "task_defs"))


def blocked_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.blocked(read_table(spark, folder, "task_defs"), _snap(spark, folder))
