"""Table-count jobs: the folder's Parquet tables are registered as catalog tables first, so
names resolve as any catalog name does (case-insensitive, optionally qualified)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators import audit, counts, profiles, snapshots
from runledger.sources.tables import read_table, register_folder


def table_count(spark: SparkSession, folder: str, name: str = "log_lines") -> DataFrame:
    """Exact row count of one table."""
    register_folder(spark, folder)
    return counts.count_table(spark, name)


def table_profile(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> DataFrame:
    """Rows, nulls, distinct values and range of every column (default: of every table of the folder)."""
    registered = register_folder(spark, folder)
    return profiles.profile_tables(spark, list(names) if names is not None else registered)


def count_audit_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What counting every requested table anew would alter in the latest recorded counts."""
    register_folder(spark, folder)
    requests = read_table(spark, folder, "count_requests")
    names = requests.select(F.explode("table_names").alias("name")).where("name IS NOT NULL").distinct()
    return audit.audit_changes(spark, [r.name for r in names.collect()], snapshots.latest(read_table(spark, folder, "count_snapshots")))


def catalog_scan(spark: SparkSession, folder: str, name: str = "nation") -> DataFrame:
    """A table resolved by name through the catalog, as every count reads it."""
    register_folder(spark, folder)
    df, reason = counts.resolve_table(spark, name)
    if df is None:
        raise ValueError(f"{name} cannot be read as a table: {reason}")
    return df


def counts_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """Count records of every table of the folder, turned into a relation with a fixed schema."""
    names = register_folder(spark, folder)
    records = counts.count_records(spark, names)
    return spark.createDataFrame([(n, c) for _, n, c, _ in records], counts.COUNT_SCHEMA)


def multi_table_counts(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> DataFrame:
    """One count record per name (default: every table of the folder)."""
    registered = register_folder(spark, folder)
    return counts.count_tables(spark, list(names) if names is not None else registered)


def multi_table_counts_ordered(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Count records numbered by the position of each name."""
    register_folder(spark, folder)
    return counts.count_tables(spark, names, ordered=True)


def table_counts_with_error(spark: SparkSession, folder: str, names: Sequence[object]) -> DataFrame:
    """Count records with 'not_found' / 'unreadable' telling failures apart from empty tables."""
    register_folder(spark, folder)
    return counts.count_tables(spark, names, with_error=True)


def table_count_or_zero(spark: SparkSession, folder: str, names: Sequence[object]) -> DataFrame:
    """Count records where any failure gives 0."""
    register_folder(spark, folder)
    return counts.count_tables(spark, names)


def count_request_validation(spark: SparkSession, folder: str, rejected_path: str | None = None) -> DataFrame:
    """Validate every submitted request; write the rejected ones to ``rejected_path``."""
    from runledger.session import fresh_path

    report = audit.request_validation(read_table(spark, folder, "count_requests"))
    path = rejected_path or fresh_path(spark, "rejected-requests")
    report.where("NOT accepted").write.mode("errorifexists").parquet(path)
    return report
