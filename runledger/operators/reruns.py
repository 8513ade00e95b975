"""What to run again after failures, in an order that works.

A task needs another one if it reads the table that the other writes. Tasks that write the same table
count as one step of the graph, so a table with many writers and readers adds no pairs of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators import graphs, runs


def _steps(task_defs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(task_key, step) of every task, and (step, next) for steps that need another one.

    A step is either a circle of tasks that need each other, or all other tasks that write one table.
    """
    reads = task_defs.select("task_key", "output_table", F.explode("input_tables").alias("input")).where("input IS NOT NULL").distinct()
    circles = graphs.circles(reads.select(F.col("input").alias("a"), F.col("output_table").alias("b")))
    # a task is in a circle if it makes a table of the circle from another one (or from the same)
    inside = (
        reads.join(circles.select(F.col("node").alias("input"), F.col("circle").alias("from")), "input")
        .join(circles.select(F.col("node").alias("output_table"), "circle"), "output_table")
        .where("from = circle")
        .select("task_key", "circle")
        .distinct()
    )
    named = F.struct(F.col("circle").isNotNull().alias("is_circle"), F.coalesce("circle", "output_table").alias("name"))
    steps = task_defs.select("task_key", "output_table").join(inside, "task_key", "left").withColumn("step", named).drop("circle").checkpoint()
    writes = steps.select(F.col("output_table").alias("input"), "step").distinct()
    needs = reads.select("task_key", "input").join(steps.select("task_key", F.col("step").alias("next")), "task_key").select("input", "next").distinct()
    return steps, writes.join(needs, "input").where("step != next").select("step", "next").distinct().checkpoint()


def rerun_plan(task_runs: DataFrame, task_defs: DataFrame) -> DataFrame:
    """(logical_date, task_key, failed, wave): tasks to run again for each hour with a failure.

    A task failed if the last try of its slot did. All tasks that need a planned one are planned too, at
    any distance. Tasks of one wave can run at the same time once those of earlier waves are done. Tasks
    that need each other in a circle share a wave. Failed tasks without a definition are in wave 0.
    """
    slots = runs.slots(task_runs, task_defs)
    failed = slots.where("final_status = 'failed'").select("logical_date", "task_key").checkpoint()
    steps, order = _steps(task_defs)
    of_task = steps.select("task_key", "step")
    # the longest way from a failed task to each step; only what grew goes into the next round
    waves = failed.join(of_task, "task_key").select("logical_date", "step", F.lit(0).alias("wave")).distinct().checkpoint()
    grown = waves
    while not grown.isEmpty():
        later = grown.join(order, "step").groupBy("logical_date", F.col("next").alias("step")).agg((F.max("wave") + 1).alias("later"))
        grown = later.join(waves, ["logical_date", "step"], "left").where("wave IS NULL OR later > wave").select("logical_date", "step", F.col("later").alias("wave")).checkpoint()
        waves = waves.unionByName(grown).groupBy("logical_date", "step").agg(F.max("wave").alias("wave")).checkpoint()

    # tasks of a circle share its wave; others come after the latest step that writes what they read
    planned = waves.where("step.is_circle").join(of_task, "step").select("logical_date", "task_key", "wave")
    reads = task_defs.select("task_key", F.explode("input_tables").alias("output_table")).distinct()
    needed = reads.join(steps.select("output_table", F.col("step").alias("needed")).distinct(), "output_table").select("task_key", "needed").distinct()
    alone = of_task.where("NOT step.is_circle").join(needed, "task_key").select("task_key", F.col("needed").alias("step"))
    after = waves.join(alone, "step").select("logical_date", "task_key", (F.col("wave") + 1).alias("wave"))
    own = failed.withColumn("wave", F.lit(0))
    plan = planned.unionByName(after).unionByName(own).groupBy("logical_date", "task_key").agg(F.max("wave").alias("wave"))
    return plan.join(failed.withColumn("failed", F.lit(True)), ["logical_date", "task_key"], "left").select(
        "logical_date", "task_key", F.coalesce("failed", F.lit(False)).alias("failed"), F.col("wave").cast("int")
    )
