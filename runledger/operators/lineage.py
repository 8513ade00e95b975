"""Table lineage of tasks: every table a task depends on, at any depth.

Breadth-first search expressed as repeated joins: each round extends the frontier of
(task, table) pairs found at depth d by the tables that those tables are made from, and keeps
only pairs never seen before, so the first depth at which a pair appears is its shortest
distance and cycles end by themselves. Every round's new pairs are checkpointed to the
session's checkpoint directory, which keeps plans short and lets a lost executor recompute
only the last round. The number of rounds is the longest shortest path in the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators import snapshots
from runledger.session import shared_root


def closure(task_defs: DataFrame, max_depth: int | None = None) -> DataFrame:
    """(task_key, table_name, depth): tables upstream of each task with the shortest distance."""
    spark = task_defs.sparkSession
    shared_root(spark)
    inputs = (
        task_defs.select("task_key", F.explode("input_tables").alias("table_name"))
        .where(F.col("table_name").isNotNull())
        .distinct()
        .checkpoint()
    )
    writers = task_defs.select(F.col("output_table").alias("table_name"), F.col("task_key").alias("writer"))
    writer_inputs = inputs.select(F.col("task_key").alias("writer"), F.col("table_name").alias("upstream"))
    # many tasks may write a table from the same inputs: each pair of tables counts once
    made_from = writers.join(writer_inputs, "writer").select("table_name", "upstream").distinct().checkpoint()

    reach = inputs.withColumn("depth", F.lit(1)).checkpoint()
    frontier = reach
    depth = 1
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (
            frontier.join(made_from, "table_name")
            .select("task_key", F.col("upstream").alias("table_name"))
            .distinct()
            .join(reach, ["task_key", "table_name"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if step.isEmpty():
            break
        # reach stays a union of checkpointed rounds, so its plan never re-runs earlier joins
        reach = reach.unionByName(step)
        frontier = step
    return reach


def blocked(task_defs: DataFrame, history: DataFrame) -> DataFrame:
    """Tasks with an upstream table whose latest recorded count is 0 or that was never counted."""
    upstream = closure(task_defs)
    last = snapshots.latest(history).select("table_name", F.col("count").alias("_last"))
    unready = upstream.join(last, "table_name", "left").where(
        F.col("_last").isNull() | (F.col("_last") == 0)
    )
    return unready.groupBy("task_key").agg(
        F.count(F.lit(1)).alias("unready"),
        F.min(F.struct("depth", "table_name")).alias("_n"),
    ).select("task_key", "unready", F.col("_n.depth").alias("nearest_depth"), F.col("_n.table_name").alias("first_unready"))
