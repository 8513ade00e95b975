"""Predicting whether a run still in progress will fail.

Features per run, all computed with DataFrame aggregates:

* the failure rate of the task's and the host's other finished runs (smoothed towards the overall
  rate, so tasks or hosts with few runs do not get extreme values);
* the try number (retries fail more often);
* the number of distinct lines written so far, the share of them mentioning 'error', and
  whether any did.

A logistic regression (Spark ML, trained on all finished runs, distributed) gives each
unfinished run a failure probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions import text
from runledger.operators import logs, runs

FEATURES = ("task_fail_rate", "host_fail_rate", "try_number", "log_lines", "error_share", "any_error")
PRIOR_WEIGHT = 5.0


def _finished(statuses: DataFrame, key: str, name: str) -> DataFrame:
    """Finished and failed runs for each value of ``key``."""
    done = statuses.where(F.col("label").isNotNull())
    return done.groupBy(key).agg(F.count(F.lit(1)).alias(f"{name}_finished"), F.sum("label").alias(f"{name}_failed"))


def _others_rate(name: str, prior: float) -> Column:
    """Failure rate of the other runs of the same task or host, smoothed towards ``prior``."""
    failed = F.coalesce(f"{name}_failed", F.lit(0.0)) - F.coalesce("label", F.lit(0.0))
    finished = F.coalesce(f"{name}_finished", F.lit(0)) - F.col("label").isNotNull().cast("int")
    return (failed + PRIOR_WEIGHT * prior) / (finished + PRIOR_WEIGHT)


def features(task_runs: DataFrame, task_defs: DataFrame, log_lines: DataFrame) -> DataFrame:
    """One row per run: state columns, ``label`` (1.0 failed, 0.0 success, null otherwise), features."""
    label = F.when(F.col("status") == "failed", 1.0).when(F.col("status") == "success", 0.0)
    s = runs.with_status(runs.run_state(task_runs), task_defs).withColumns(
        {"label": label, "hostname_key": F.coalesce("hostname", F.lit(""))}
    )
    prior = s.agg(F.avg("label")).first()[0] or 0.0
    lines = logs.stream_lines(log_lines, logs.run_info(task_runs, task_defs))
    per_run = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("log_lines"),
        F.count(F.when(text.mentions_error(F.col("line")), 1)).alias("error_lines"),
    )
    out = (
        s.join(_finished(s, "task_key", "task"), "task_key", "left")
        .join(_finished(s, "hostname_key", "host"), "hostname_key", "left")
        .join(per_run, "run_id", "left")
    )
    return out.select(
        "run_id",
        "task_key",
        "hostname",
        "status",
        "label",
        _others_rate("task", prior).alias("task_fail_rate"),
        _others_rate("host", prior).alias("host_fail_rate"),
        F.col("try_number").cast("double").alias("try_number"),
        F.coalesce("log_lines", F.lit(0)).cast("double").alias("log_lines"),
        F.coalesce(F.col("error_lines") / F.col("log_lines"), F.lit(0.0)).alias("error_share"),
        (F.coalesce("error_lines", F.lit(0)) > 0).cast("double").alias("any_error"),
    )


def fit(train: DataFrame):
    """Fit the assembler + logistic regression pipeline on labelled rows."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, model]).fit(train)


def failure_probability(model, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.withColumn("failure_probability", vector_to_array("probability")[1])


def predict_running(task_runs: DataFrame, task_defs: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Every run without an exit code yet, with its predicted failure probability."""
    f = features(task_runs, task_defs, log_lines).cache()
    model = fit(f.where(F.col("label").isNotNull()))
    running = f.where(F.col("status").isNull())
    return failure_probability(model, running).select(
        "run_id",
        "task_key",
        "hostname",
        "log_lines",
        "failure_probability",
        (F.col("failure_probability") >= 0.5).alias("predicted_failure"),
    )
