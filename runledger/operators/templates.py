"""Log template mining: group lines into message templates with variable parts masked.

1. Every line is split on whitespace and each token holding a digit becomes ``<*>``; lines
   with the same masked tokens share an initial template, counted with partial aggregation.
2. Rounds of generalisation run on the (much smaller) template table: for every template
   and every position, the template with that position masked is a candidate. A candidate
   shared by at least ``min_variants`` distinct templates of the same length replaces them
   (each template takes its most widely shared candidate; ties: smallest candidate).
3. Rounds repeat until no template changes; each masks at least one more word. Each round is
   checkpointed to the session's checkpoint directory.

The result gives every final template with its line and run counts and one example line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.session import shared_root

WILDCARD = "<*>"


def initial_templates(lines: DataFrame) -> DataFrame:
    """(run_id, line, template) with whitespace tokens containing a digit masked."""
    tokens = F.filter(F.split(F.trim(F.col("line")), "\\s+"), lambda t: t != "")
    masked = F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), F.lit(WILDCARD)).otherwise(t))
    return lines.select("run_id", "line", F.array_join(masked, " ").alias("template"))


def _generalise(current: DataFrame, min_variants: int) -> DataFrame:
    """One round: (template, new_template) for every current template."""
    toks = current.select("template", F.split("template", " ").alias("t"))
    cands = toks.select(
        "template",
        F.posexplode("t").alias("pos", "tok"),
        "t",
    ).where((F.col("tok") != WILDCARD) & (F.col("tok") != ""))
    cands = cands.select(
        "template",
        F.array_join(
            F.transform("t", lambda x, i: F.when(i == F.col("pos"), F.lit(WILDCARD)).otherwise(x)), " "
        ).alias("cand"),
    )
    support = cands.groupBy("cand").agg(F.count_distinct("template").alias("variants"))
    chosen = (
        cands.join(support.where(F.col("variants") >= min_variants), "cand")
        .groupBy("template")
        .agg(F.min(F.struct((-F.col("variants")).alias("v"), "cand")).alias("_c"))
        .select("template", F.col("_c.cand").alias("new_template"))
    )
    return current.select("template").join(chosen, "template", "left").select(
        "template", F.coalesce("new_template", "template").alias("new_template")
    )


def mine(lines: DataFrame, min_variants: int = 3) -> DataFrame:
    """Templates of ``lines`` (columns run_id, line) with lines, runs and an example line."""
    shared_root(lines.sparkSession)
    base = initial_templates(lines)
    per_template = (
        base.groupBy("template", "run_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("example"))
        .checkpoint()
    )
    # mapping from initial template to its current template
    mapping = per_template.select("template").distinct().select(
        "template", F.col("template").alias("current")
    ).checkpoint()
    while True:
        current = mapping.select(F.col("current").alias("template")).distinct()
        step = _generalise(current, min_variants).where(F.col("template") != F.col("new_template"))
        if step.isEmpty():
            break
        mapping = (
            mapping.join(step.withColumnRenamed("template", "current"), "current", "left")
            .select("template", F.coalesce("new_template", "current").alias("current"))
            .checkpoint()
        )
    return (
        per_template.join(mapping, "template")
        .groupBy(F.col("current").alias("template"))
        .agg(
            F.sum("n").alias("lines"),
            F.count_distinct("run_id").alias("runs"),
            F.min("example").alias("example"),
        )
    )
