"""Frequency and cardinality summaries over very large line tables.

* :func:`top_signatures` ranks error line shapes exactly.
* :func:`heavy_hitters` finds the most frequent values approximately in one pass.
* :func:`distinct_runs_daily` counts distinct runs per group from a per-(run, day)
  pre-aggregate, exactly or with HyperLogLog++.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions import text
from runledger.operators import logs


def top_signatures(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent signatures of lines mentioning 'error' (ties: signature order)."""
    sig = lines.where(text.mentions_error(F.col("line"))).select(
        "run_id", text.error_signature(F.col("line")).alias("signature")
    )
    counted = sig.groupBy("signature").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("run_id").alias("runs")
    )
    top = counted.orderBy(F.col("lines").desc(), F.col("signature").asc()).limit(k)
    w = Window.orderBy(F.col("lines").desc(), F.col("signature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "signature", "lines", "runs")


def heavy_hitters(df: DataFrame, column: str, k: int = 20, tracked: int = 50_000) -> DataFrame:
    """Approximate top-``k`` values of ``column`` as (column, lines_approx).

    One aggregate of mergeable frequent-items sketches. With N rows, each estimate is within
    about 3.5 N / ``tracked`` of the true count; more values are tracked if ``k`` needs them.
    """
    top = df.where(F.col(column).isNotNull()).select(F.expr(f"approx_top_k(`{column}`, {k}, {max(tracked, k)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").alias("lines_approx"))


def distinct_runs_daily(log_lines: DataFrame, task_runs: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per task_key (null when the run has no report) and UTC day of emission: line rows
    (repeats included) and the number of distinct runs.

    Lines are first reduced to one row per (run_id, day) with partial aggregation, so the
    run count per group is a count of those rows: exact, and cheaper than a sketch over the
    lines. Where a group may hold so many runs that even that is too much, ``rsd`` switches
    to a HyperLogLog++ estimate with that relative standard deviation over the reduced rows.
    """
    run_days = logs.per_run_day(log_lines).join(logs.run_tasks(task_runs), "run_id", "left")
    runs = F.count(F.lit(1)) if rsd is None else F.approx_count_distinct("run_id", rsd)
    return run_days.groupBy("task_key", "day").agg(
        F.sum("lines").alias("lines"), runs.cast("long").alias("runs_approx")
    )
