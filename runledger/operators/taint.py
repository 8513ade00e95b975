"""Runs that succeeded on bad data, because a failed run wrote what they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.operators import runs
from runledger.session import shared_root

HOUR = 3600


def latest_writers(state: DataFrame, task_defs: DataFrame) -> DataFrame:
    """(run_id, writer): for each successful run and table it reads, the run that wrote the table last.

    ``state`` has a run's task, times and status. Successful and failed runs write their task's output
    table as they end. What counts is the latest write up to the reader's start, other than its own; of
    several at that moment, the one by the greatest run_id. Tables without such a write give no row.

    Reads and writes are put in order within a table and hour; the last write of earlier hours is carried
    in, so no task handles the whole history of a busy table.
    """
    defs = task_defs.select("task_key", "output_table", F.array_distinct("input_tables").alias("inputs"))
    known = state.join(defs, "task_key")
    nobody = F.lit(None).cast("long")
    writes = known.where("status IN ('success', 'failed') AND ended_at IS NOT NULL").select(
        F.col("output_table").alias("table_name"), F.col("ended_at").alias("at"), F.lit(0).alias("turn"), "run_id", F.col("run_id").alias("writer")
    )
    reads = known.where("status = 'success'").select("run_id", "started_at", "ended_at", "output_table", F.explode("inputs").alias("table_name"))
    at_start = reads.select("table_name", F.col("started_at").alias("at"), F.lit(1).alias("turn"), "run_id", nobody.alias("writer"))
    # a run that reports an end before its start may find its own write, and then needs the one before
    before_own = reads.where("table_name = output_table AND ended_at <= started_at").select(
        "table_name", F.col("ended_at").alias("at"), F.lit(0).alias("turn"), "run_id", nobody.alias("writer")
    )
    events = writes.unionByName(at_start).unionByName(before_own).where("table_name IS NOT NULL")
    events = events.withColumn("hour", F.floor(F.unix_seconds("at") / HOUR))

    hours = events.groupBy("table_name", "hour").agg(
        F.max_by("writer", F.when(F.col("writer").isNotNull(), F.struct("at", "run_id"))).alias("writer")
    )
    earlier = Window.partitionBy("table_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("table_name", "hour", F.last("writer", ignorenulls=True).over(earlier).alias("carried"))
    so_far = (
        Window.partitionBy("table_name", "hour")
        .orderBy("at", "turn", "run_id", F.col("writer").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        events.withColumn("last", F.last("writer", ignorenulls=True).over(so_far))
        .where("writer IS NULL")
        .join(carried, ["table_name", "hour"])
        .select("run_id", "table_name", "turn", F.coalesce("last", "carried").alias("writer"))
        .where("writer != run_id")
    )
    return found.groupBy("run_id", "table_name").agg(F.max_by("writer", "turn").alias("writer")).select("run_id", "writer").distinct()


def tainted_runs(task_runs: DataFrame, task_defs: DataFrame) -> DataFrame:
    """(run_id, task_key, steps, source_run_id) of successful runs whose reads lead back to a failed run.

    Each write replaces the one before, so a later success repairs a table unless it read bad data itself.
    ``steps`` is the smallest number of reads to a failed run, and ``source_run_id`` the smallest run_id
    among those that many reads away. Each round adds the runs that are one read further.
    """
    shared_root(task_runs.sparkSession)
    state = runs.with_status(runs.run_state(task_runs), task_defs).select("run_id", "task_key", "started_at", "ended_at", "status").checkpoint()
    reads = latest_writers(state, task_defs).checkpoint()
    newest = state.where("status = 'failed'").select("run_id", F.col("run_id").alias("source_run_id"))
    found, steps = None, 0
    while True:
        steps += 1
        behind = newest.select(F.col("run_id").alias("writer"), "source_run_id")
        further = reads.join(behind, "writer").groupBy("run_id").agg(F.min("source_run_id").alias("source_run_id"))
        newest = further.select("run_id", F.lit(steps).alias("steps"), "source_run_id").checkpoint()
        found = newest if found is None else found.unionByName(newest)
        if newest.isEmpty():
            return found.join(state.select("run_id", "task_key"), "run_id").select("run_id", "task_key", "steps", "source_run_id")
        reads = reads.join(newest.select("run_id"), "run_id", "left_anti").checkpoint()  # reached runs need no other way
