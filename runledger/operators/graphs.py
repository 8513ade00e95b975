"""Groups in graphs that are stored as tables of links: connected nodes, and nodes in circles.

Every round is a few joins and aggregates over links and is written to the session's checkpoint
directory, so plans stay short and a lost executor costs one round. No node's links are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.session import shared_root


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group): for every node of ``links`` (a, b), the smallest node that it is connected with.

    In each round every node takes the smallest group among its neighbours, and then that group's own
    group, so long chains need few rounds. Links inside a group are dropped on the way.
    """
    shared_root(links.sparkSession)
    links = _both_ways(links.where("a != b")).distinct().checkpoint()
    groups = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("group")).checkpoint()
    while True:
        # links between groups, then the smallest group next to each one
        left, right = (groups.select(F.col("node").alias(side), F.col("group").alias(f"{side}_group")) for side in ("a", "b"))
        links = links.join(left, "a").join(right, "b").where("a_group != b_group").select(
            F.col("a_group").alias("a"), F.col("b_group").alias("b")
        ).distinct().checkpoint()
        next_to = links.groupBy("a").agg(F.min("b").alias("next")).select(F.col("a").alias("group"), F.least("a", "next").alias("next"))
        renamed = groups.join(next_to, "group", "left").select("node", F.coalesce("next", "group").alias("group"))
        further = renamed.select(F.col("node").alias("group"), F.col("group").alias("next"))
        done = links.isEmpty()
        groups = renamed.join(further, "group", "left").select("node", F.coalesce("next", "group").alias("group")).checkpoint()
        if done and groups.join(groups.select(F.col("node").alias("group"), F.col("group").alias("next")), "group").where("next != group").isEmpty():
            return groups


def _cut_back(edges: DataFrame) -> DataFrame:
    """Drop edges until each starts where another one ends, and ends where another one starts."""
    size = edges.count()
    while size:
        edges = (
            edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
            .join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
            .select("a", "b")
            .checkpoint()
        )
        before, size = size, edges.count()
        if size == before:
            break
    return edges


def _smallest_behind(edges: DataFrame) -> DataFrame:
    """(node, least): the smallest node from which each node can be reached, itself included."""
    least = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("least", F.col("node")).checkpoint()
    while True:
        reached = edges.join(least.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "least")
        lower = least.unionByName(reached).groupBy("node").agg(F.min("least").alias("least")).checkpoint()
        if lower.exceptAll(least).isEmpty():
            return lower
        least = lower


def circles(edges: DataFrame) -> DataFrame:
    """(node, circle): nodes of ``edges`` (a, b) that lie on a circle, named by the smallest node that each shares one with.

    Ends of the graph are cut back first, which leaves little of a graph with few circles. A node that the
    same smallest node both reaches and is reached from shares a circle with it; every round finds at
    least one circle and goes on without it. A node linked to itself is a circle.
    """
    shared_root(edges.sparkSession)
    edges = edges.select("a", "b").distinct().checkpoint()
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("circle")).limit(0)
    while True:
        edges = _cut_back(edges)
        if edges.isEmpty():
            return found
        behind = _smallest_behind(edges)
        ahead = _smallest_behind(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        same = behind.join(ahead.withColumnRenamed("least", "ahead"), "node").where("least = ahead").select("node", F.col("least").alias("circle"))
        same = same.checkpoint()
        loops = edges.where("a = b").select(F.col("a").alias("node"))
        several = same.groupBy("circle").agg(F.count("*").alias("n")).where("n > 1").select("circle")
        alone = same.join(several, "circle", "left_anti").join(loops, "node", "left_semi")
        found = found.unionByName(same.join(several, "circle", "left_semi")).unionByName(alone).checkpoint()
        gone = same.select("node")
        edges = (
            edges.join(gone.withColumnRenamed("node", "a"), "a", "left_anti").join(gone.withColumnRenamed("node", "b"), "b", "left_anti").select("a", "b").checkpoint()
        )
