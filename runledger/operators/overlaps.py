"""Runs that read a table while another run was writing it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators import runs

HOUR = 3600


def lasting(task_runs: DataFrame, task_defs: DataFrame, log_lines: DataFrame) -> DataFrame:
    """(run_id, task_key, started_at, until) of runs that did something for a time that is known.

    A run without a reported end lasted until its last line. Skipped runs are left out.
    """
    state = runs.with_status(runs.run_state(task_runs), task_defs).where("status IS NULL OR status != 'skipped'")
    last = log_lines.groupBy("run_id").agg(F.max("emitted_at").alias("last"))
    until = F.coalesce("ended_at", "last")
    return state.join(last, "run_id", "left").select("run_id", "task_key", "started_at", until.alias("until")).where("until > started_at")


def read_write_overlaps(task_runs: DataFrame, task_defs: DataFrame, log_lines: DataFrame) -> DataFrame:
    """(run_id, table_name, writer_run_id, overlap_from, overlap_to) for each run and other run that wrote what it read.

    Runs meet through the table and each hour they last, so no run is compared with those of other times;
    a pair that shares several hours is taken in the first one. A run that starts when the other ends
    doesn't overlap it.
    """
    active = lasting(task_runs, task_defs, log_lines)
    reads = task_defs.select("task_key", F.explode(F.array_distinct("input_tables")).alias("table_name"))
    writes = task_defs.select("task_key", F.col("output_table").alias("table_name"))
    hours = F.explode(F.sequence(F.floor(F.unix_seconds("started_at") / HOUR), F.floor(F.unix_seconds("until") / HOUR))).alias("hour")

    def by_hour(tables: DataFrame, name: str) -> DataFrame:
        rows = active.join(tables, "task_key").select("table_name", F.col("run_id").alias(name), F.col("started_at").alias(f"{name}_from"), F.col("until").alias(f"{name}_to"), hours)
        return rows

    both = by_hour(reads, "reader").join(by_hour(writes, "writer"), ["table_name", "hour"])
    begin, end = F.greatest("reader_from", "writer_from"), F.least("reader_to", "writer_to")
    return both.where((F.col("reader") != F.col("writer")) & (begin < end) & (F.floor(F.unix_seconds(begin) / HOUR) == F.col("hour"))).select(
        F.col("reader").alias("run_id"), "table_name", F.col("writer").alias("writer_run_id"), begin.alias("overlap_from"), end.alias("overlap_to")
    )
