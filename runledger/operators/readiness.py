"""Data readiness: is a table ready for downstream work?

A check names a table, an optional SQL condition and a minimum number of rows. It is ready
when the table reads and at least ``min_rows`` rows meet the condition; not ready with the
reason 'missing_table' or 'too_few_rows'; and an error (ready null, reason 'error') when the
condition does not parse or names an unknown column. One bad check never stops the others.

Checks are configuration: they are read to the driver, and each runs as its own Spark job
from a bounded thread pool. A check stops scanning as soon as ``min_rows`` qualifying rows
are found (a limit under the count).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators import counts, snapshots

RESULT_SCHEMA = "check_name string, table_name string, ready boolean, reason string"


def _blank(condition: object) -> bool:
    return condition is None or str(condition).strip() == ""


def qualifying(df: DataFrame, condition: object) -> DataFrame:
    """Rows meeting the condition; rows where it is null or false do not count."""
    if _blank(condition):
        return df
    return df.where(F.expr(str(condition)))


def evaluate(spark: SparkSession, table_name: object, condition: object, min_rows: int) -> tuple[bool | None, str | None]:
    """(ready, reason) for one check; a table whose files can't be read is a missing one."""
    df, reason = counts.resolve_table(spark, table_name)
    if df is None:
        return False, "missing_table"
    try:
        rows = qualifying(df, condition)
        if min_rows is not None and min_rows > 0:
            return (True, None) if rows.count() >= min_rows else (False, "too_few_rows")
        failed = False
    except Exception:
        failed = True
    # only now is it worth a pass over the table to tell its own faults from the condition's
    try:
        df.count()
    except Exception:
        return False, "missing_table"
    return (None, "error") if failed else (True, None)


def check_all(spark: SparkSession, checks: DataFrame, max_workers: int = 6) -> DataFrame:
    """Evaluate every check once."""
    rows = checks.select("check_name", "table_name", "condition", "min_rows").collect()

    def run(r):
        ready, reason = evaluate(spark, r.table_name, r.condition, r.min_rows)
        return (r.check_name, r.table_name, ready, reason)

    if not rows:
        return spark.createDataFrame([], RESULT_SCHEMA)
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(rows)))) as pool:
        results = list(pool.map(run, rows))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def unconditional(checks: DataFrame) -> DataFrame:
    """Checks whose condition is null, empty or blank."""
    return checks.where(F.col("condition").isNull() | (F.trim("condition") == ""))


def from_control_table(checks: DataFrame, history: DataFrame) -> DataFrame:
    """Readiness of unconditional checks from the latest recorded counts (exact names)."""
    last = snapshots.latest(history).select(
        "table_name", F.col("count").alias("recorded_count"), F.col("insert_ts").alias("recorded_at")
    )
    return unconditional(checks).join(last, "table_name", "left").select(
        "check_name",
        "table_name",
        "recorded_count",
        "recorded_at",
        F.coalesce(F.col("recorded_count") >= F.col("min_rows"), F.lit(False)).alias("ready"),
    )


def first_ready(checks: DataFrame, history: DataFrame) -> DataFrame:
    """When each unconditional check first became satisfied in the history, and whether it is now."""
    c = snapshots.collapsed(history)
    joined = unconditional(checks).select("check_name", "table_name", "min_rows").join(c, "table_name", "left")
    met = F.col("count") >= F.col("min_rows")
    return joined.groupBy("check_name").agg(
        F.min(F.when(met, F.col("insert_ts"))).alias("first_ready_at"),
        F.coalesce(F.max_by(met, F.col("insert_ts")), F.lit(False)).alias("ready_now"),
    )
