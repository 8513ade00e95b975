"""Groups of runs whose output looks alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.text import error_signature
from runledger.operators.graphs import connected_groups


def shapes(lines: DataFrame) -> DataFrame:
    """(run_id, shape): the different signatures of each run's non-empty lines."""
    return lines.where("line != ''").select("run_id", error_signature(F.col("line")).alias("shape")).distinct()


WORDS = 4  # numbers of 64 bits in the sketch of a set


def _sketch() -> list[Column]:
    """256 bits for each set in ``members``, of which every member sets one."""
    one = "if(pmod(m, {n}) = {i}, shiftleft(1L, cast(pmod(m div {n}, 64) as int)), 0L)"
    return [F.expr(f"aggregate(members, 0L, (bits, m) -> bits | {one.format(n=WORDS, i=i)})").alias(f"bits{i}") for i in range(WORDS)]


def _may_be_alike() -> Column:
    """False for sets a and b that can't have half of their members in common, going by sizes and sketches.

    Alike sets differ in at most a third of the sum of their sizes, and each bit that only one sketch has
    is a member that the other set lacks.
    """
    differ = sum((F.bit_count(F.col(f"a_bits{i}").bitwiseXOR(F.col(f"b_bits{i}"))) for i in range(WORDS)), F.lit(0))
    near = (2 * F.col("a_size") >= F.col("b_size")) & (2 * F.col("b_size") >= F.col("a_size"))
    return near & (3 * differ <= F.col("a_size") + F.col("b_size"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of which at least half of all members are common to both."""
    left, right = (sets.select(F.col("set").alias(side), F.col("members").alias(f"{side}_members")) for side in ("a", "b"))
    common = F.size(F.array_intersect("a_members", "b_members"))
    return pairs.join(left, "a").join(right, "b").where(3 * common >= F.size("a_members") + F.size("b_members")).select("a", "b")


def alike(run_shapes: DataFrame) -> DataFrame:
    """(run_id, group): runs linked by chains of runs that share at least half of their shapes.

    Runs with equal shapes stand for each other. Two other sets can only be alike if they share one of
    their rarest shapes: half of a set, rounded up, may be missing from the other. Of the sets that share
    such a shape, each is first compared with the smallest one; pairs that this has already grouped are
    not compared again. Pairs are told apart by short sketches where they meet, so only those that may
    be alike are stored and compared in full.
    """
    # numbers stand for shapes, as Spark intersects lists of numbers by hashing; of a billion shapes, two
    # would share one in about three of a hundred cases
    keyed = run_shapes.select("run_id", F.xxhash64("shape").alias("member"))
    often = keyed.groupBy("member").agg(F.count("*").alias("n"))
    ranked = keyed.join(often, "member").groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("n", "member"))).alias("ranked"))
    members = ranked.select("run_id", F.col("ranked.member").alias("members")).checkpoint()
    of_run = members.select("run_id", F.sha2(F.to_json("members"), 256).alias("digest")).checkpoint()
    first = of_run.groupBy("digest").agg(F.min("run_id").alias("set")).checkpoint()
    sets = members.join(first.withColumnRenamed("set", "run_id"), "run_id", "left_semi").withColumnRenamed("run_id", "set").checkpoint()

    size = F.size("members")
    rare = F.slice("members", F.lit(1), size - F.ceil(size / 2).cast("int") + 1)
    rarest = sets.select("set", size.alias("size"), *_sketch(), F.explode(rare).alias("member")).checkpoint()

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("member", *(F.col(c).alias(name if c == "set" else f"{name}_{c}") for c in df.columns if c != "member"))

    facts = F.struct("set", "size", *(f"bits{i}" for i in range(WORDS)))
    least = rarest.groupBy("member").agg(F.min(facts).alias("least")).select("member", "least.*")
    first_look = side(rarest, "a").join(side(least, "b"), "member").where((F.col("a") != F.col("b")) & _may_be_alike())
    stars = _compared(first_look.select("a", "b").distinct(), sets).checkpoint()
    grouped = connected_groups(stars).withColumnRenamed("node", "set")
    rest = rarest.join(grouped, "set", "left").withColumn("group", F.coalesce("group", "set")).checkpoint()
    second_look = side(rest, "a").join(side(rest, "b"), "member").where((F.col("a_group") < F.col("b_group")) & _may_be_alike())
    others = _compared(second_look.select("a", "b").distinct(), sets)
    groups = connected_groups(stars.unionByName(others)).withColumnRenamed("node", "set")
    return of_run.join(first, "digest").join(groups, "set", "left").select("run_id", F.coalesce("group", "set").alias("group"))


def failure_groups(failed: DataFrame, lines: DataFrame) -> DataFrame:
    """(run_id, group_id, group_runs): every failed run with the smallest run of its group and the group's size.

    ``lines`` is their output. Runs without any non-empty line are groups of their own.
    """
    grouped = failed.select("run_id").distinct().join(alike(shapes(lines)), "run_id", "left")
    grouped = grouped.select("run_id", F.coalesce("group", "run_id").alias("group_id")).checkpoint()
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("group_runs")), "group_id").select("run_id", "group_id", "group_runs")
