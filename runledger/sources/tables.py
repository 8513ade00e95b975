"""Sources: Parquet tables in a folder, and their registration in the session catalog."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The audit workload's own tables.
AUDIT_TABLES = (
    "task_defs",
    "task_runs",
    "log_lines",
    "log_files",
    "count_snapshots",
    "count_requests",
    "readiness_checks",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def parquet_names(folder: str, spark: SparkSession | None = None) -> list[str]:
    """Names of the ``<name>.parquet`` tables (files or folders of part files) in ``folder``.

    Local and mounted folders are listed directly; other file systems (HDFS, object stores)
    are listed through Spark's file source, reading no file contents.
    """
    if os.path.isdir(folder) or spark is None:
        return sorted(f[: -len(".parquet")] for f in os.listdir(folder) if f.endswith(".parquet"))
    base = folder.rstrip("/").split("/")[-1]
    paths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.regexp_extract("path", f"/{re.escape(base)}/([^/]+)\\.parquet(/|$)", 1).alias("name"))
        .where(F.col("name") != "")
        .distinct()
        .collect()
    )
    return sorted(r.name for r in paths)


# (session, table name) -> location of the external tables this process registered
_REGISTERED: dict[tuple[int, str], str] = {}


def register_folder(spark: SparkSession, folder: str, names: list[str] | None = None) -> list[str]:
    """Register ``<folder>/<name>.parquet`` as external tables of the current catalog database.

    Registered tables resolve like any catalog table: without regard to case and with or
    without the database qualifier. Registration is metadata only; no data is copied.
    A name already taken by an external table is re-pointed to the folder; a managed table
    of that name is never dropped, and raises instead.
    """
    names = parquet_names(folder, spark) if names is None else list(names)
    path = folder.rstrip("/")
    session_key = id(spark.sparkContext)
    for name in names:
        location = f"{path}/{name}.parquet"
        exists = spark.catalog.tableExists(name)
        if exists and _REGISTERED.get((session_key, name)) == location:
            continue
        if exists:
            table = spark.catalog.getTable(name)
            if table.tableType == "TEMPORARY":
                spark.catalog.dropTempView(name)
            elif table.tableType == "EXTERNAL":
                spark.sql(f"DROP TABLE `{name}`")
            else:
                raise ValueError(f"{name} is already a {table.tableType} table; not replacing it")
        quoted = location.replace("'", "\\'")
        spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{quoted}'")
        _REGISTERED[(session_key, name)] = location
    return names
