"""Exact row counts of catalog tables, many at once.

Each distinct requested name is resolved and counted by its own Spark job; up to
``max_workers`` jobs run concurrently from a driver thread pool, so the cluster works on
several tables at the same time and a table that cannot be read affects only its own record.
A count is a global aggregate (partial counts per task, one final sum), reads no column
data and returns one number to the driver. Names given twice are counted once and reported
twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COUNT_SCHEMA = "table_name string, count bigint"
COUNT_WITH_ERROR_SCHEMA = "table_name string, count bigint, error string"
ORDERED_COUNT_SCHEMA = "position int, table_name string, count bigint"

NOT_FOUND = "not_found"
UNREADABLE = "unreadable"


def usable_name(name: object) -> bool:
    """A name is looked up only when it is a non-empty string without surrounding spaces."""
    return isinstance(name, str) and name != "" and name == name.strip()


def resolve_table(spark: SparkSession, name: object) -> tuple[DataFrame | None, str | None]:
    """Resolve a name as the catalog does; return (DataFrame, None) or (None, reason)."""
    if not usable_name(name):
        return None, NOT_FOUND
    try:
        # other writers may have added or renamed files since the session last listed them
        spark.catalog.refreshTable(name)
        return spark.read.table(name), None
    except ParseException:
        return None, NOT_FOUND
    except AnalysisException as exc:
        cls = exc.getCondition() or ""
        if "NOT_FOUND" in cls or "PARSE" in cls or "INVALID_IDENTIFIER" in cls:
            return None, NOT_FOUND
        return None, UNREADABLE
    except Exception:
        return None, UNREADABLE


def count_or_reason(spark: SparkSession, name: object) -> tuple[int, str | None]:
    """Exact row count of one table, or (0, reason) when it cannot be resolved or read."""
    df, reason = resolve_table(spark, name)
    if df is None:
        return 0, reason
    try:
        return int(df.count()), None
    except Exception:
        return 0, UNREADABLE


def count_table(spark: SparkSession, name: str) -> DataFrame:
    """One row (table_name, count) for one table; errors propagate.

    The count is a global aggregate, so an empty table gives one row with 0.
    """
    spark.catalog.refreshTable(name)
    df = spark.read.table(name)
    return df.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(name).cast("string").alias("table_name"), F.col("count").cast("long")
    )


def _count_all(spark: SparkSession, names: Sequence[object], max_workers: int) -> dict:
    distinct = list(dict.fromkeys(names))
    if not distinct:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(distinct)))) as pool:
        results = list(pool.map(lambda n: count_or_reason(spark, n), distinct))
    return dict(zip(distinct, results))


def count_records(
    spark: SparkSession, names: Sequence[object], max_workers: int = 6
) -> list[tuple[int, object, int, str | None]]:
    """(position, name, count, error) per element of ``names``, computed concurrently."""
    results = _count_all(spark, names, max_workers)
    return [(i, n, *results[n]) for i, n in enumerate(names)]


def count_tables(
    spark: SparkSession,
    names: Sequence[object],
    *,
    ordered: bool = False,
    with_error: bool = False,
    max_workers: int = 6,
) -> DataFrame:
    """Count records for ``names``: one row per element, repeats included.

    ``count`` is the exact row count, or 0 when the name cannot be resolved or read.
    ``ordered`` adds ``position`` (the element's index) and sorts by it; ``with_error`` adds
    ``error``: null when read, 'not_found' or 'unreadable'.
    """
    records = count_records(spark, names, max_workers)
    if ordered:
        rows = [(p, n, c) for p, n, c, _ in records]
        return spark.createDataFrame(rows, ORDERED_COUNT_SCHEMA).orderBy("position")
    if with_error:
        return spark.createDataFrame([(n, c, e) for _, n, c, e in records], COUNT_WITH_ERROR_SCHEMA)
    return spark.createDataFrame([(n, c) for _, n, c, _ in records], COUNT_SCHEMA)


def count_tables_lazy(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """All counts as one lazy union of global aggregates; any unreadable name raises.

    Composes with other DataFrame code and runs as a single job.
    """
    parts = [
        count_table(spark, n).select(F.lit(i).alias("position"), "table_name", "count")
        for i, n in enumerate(names)
    ]
    if not parts:
        return spark.createDataFrame([], ORDERED_COUNT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
