"""Connected components of a link table, without gathering any node's links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.stored import stored
from runledger.operators.joins import salted_join


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has a single root that has none itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles")).where("roles > 1").count() == 0


def connected(links: DataFrame) -> DataFrame:
    """For every node that ``links`` (a, b) joins to a smaller one: node, root (the smallest it reaches).

    Alternately each node hands its larger and its smaller neighbours to the smallest node it
    knows, until all point to their root. Long chains shrink by about half a round. A node's
    least neighbour is an aggregate and is joined back in salted parts, so hubs may be of any size.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            salted_join(both, _nearest(both), ["a"], "b")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        larger = stored(larger, "links")
        smaller = salted_join(larger, _nearest(larger), ["a"], "b").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")
        )
        links = stored(smaller.select("link.a", "link.b").where("a != b").distinct(), "links")
        if _are_stars(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
