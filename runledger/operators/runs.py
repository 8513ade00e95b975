"""Run reports: current run state, outcomes, durations, retries and host statistics.

Workers send a start report and a finish report per run; some arrive twice, late, or with a
corrected exit code. The state of a run is its finish report with the greatest reported_at
(ties: larger exit_code), else its latest report. It is one aggregate on run_id with a
struct maximum, so it merges reports in any order and any number of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.operators import logs

STATE_COLUMNS = (
    "run_id",
    "task_key",
    "logical_date",
    "try_number",
    "hostname",
    "started_at",
    "ended_at",
    "exit_code",
    "reported_at",
)

DEFAULT_SKIP_CODES = (99,)


def state_order() -> Column:
    """Preference among a run's reports (see :func:`logs.report_preference`)."""
    return logs.report_preference()


def run_state(task_runs: DataFrame) -> DataFrame:
    """One row per run_id: all columns from its preferred report."""
    best = F.max_by(F.struct(*STATE_COLUMNS[1:]), state_order()).alias("_s")
    return task_runs.groupBy("run_id").agg(best).select(
        "run_id", *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS[1:]]
    )


def status_of(exit_code: Column, skip_codes: Column) -> Column:
    """null without an exit code; 'skipped' when in the skip set (tested first); 'failed'
    when non-zero; else 'success'."""
    skip = F.coalesce(skip_codes, F.array(*[F.lit(c) for c in DEFAULT_SKIP_CODES]))
    return (
        F.when(exit_code.isNull(), F.lit(None).cast("string"))
        .when(F.array_contains(skip, exit_code), "skipped")
        .when(exit_code != 0, "failed")
        .otherwise("success")
    )


def with_status(state: DataFrame, task_defs: DataFrame) -> DataFrame:
    """Run state plus ``status`` from the task's skip codes ({99} when not configured)."""
    defs = task_defs.select("task_key", "skip_exit_codes")
    return state.join(defs, "task_key", "left").withColumn(
        "status", status_of(F.col("exit_code"), F.col("skip_exit_codes"))
    ).drop("skip_exit_codes")


def outcomes(
    task_runs: DataFrame, task_defs: DataFrame, log_lines: DataFrame, log_files: DataFrame
) -> DataFrame:
    """Every run classified, with the last keyword line of successful runs as ``output``."""
    statuses = with_status(run_state(task_runs), task_defs)
    successful = statuses.where("status = 'success'").select("run_id")
    searched = logs.run_info(task_runs, task_defs).where("keyword IS NOT NULL").join(successful, "run_id", "left_semi")
    found = logs.last_match_per_task_keyword(logs.lines_of(log_lines, log_files, searched))
    results = searched.join(found, "run_id", "left").select("run_id", F.coalesce("output", F.lit("")).alias("output"))
    return statuses.join(results, "run_id", "left").select("run_id", "task_key", "exit_code", "status", "output")


def durations(task_runs: DataFrame) -> DataFrame:
    """Finished runs (state with an end) with their duration in seconds."""
    return run_state(task_runs).where(F.col("ended_at").isNotNull()).select(
        "run_id", "task_key", logs.seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_s")
    )


def duration_stats(task_runs: DataFrame) -> DataFrame:
    """Per task: finished runs, mean, and linearly interpolated median and 95th percentile.

    ``percentile`` is exact; it keeps each task's durations in its aggregation buffer, which
    is one number per finished run of the task.
    """
    d = durations(task_runs)
    return d.groupBy("task_key").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("duration_s").alias("mean_s"),
        F.percentile("duration_s", F.lit(0.5)).alias("p50_s"),
        F.percentile("duration_s", F.lit(0.95)).alias("p95_s"),
    )


def duration_quantiles_approx(task_runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per task: exact run count and approximate p50/p90/p99 with bounded rank error.

    ``percentile_approx`` keeps a mergeable quantile summary of fixed size per task; its
    relative rank error is 1/accuracy and every returned value is one of the durations.
    """
    d = durations(task_runs)
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("task_key").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q")).select(
        "task_key",
        "runs",
        F.col("_q")[0].alias("p50_s"),
        F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"),
    )


def success_rates(task_runs: DataFrame, task_defs: DataFrame) -> DataFrame:
    """Per task and UTC day of logical_date: outcome counts and success rate."""
    s = with_status(run_state(task_runs), task_defs)

    def counted(value: str) -> Column:
        return F.count(F.when(F.col("status") == value, 1))

    out = s.groupBy("task_key", logs.utc_day(F.col("logical_date")).alias("day")).agg(
        counted("success").alias("success"),
        counted("skipped").alias("skipped"),
        counted("failed").alias("failed"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("unfinished"),
    )
    denom = F.col("success") + F.col("failed")
    return out.withColumn("success_rate", F.when(denom > 0, F.col("success") / denom))


def stuck(task_runs: DataFrame, as_of, max_hours: float = 24) -> DataFrame:
    """Runs whose state has no end and that started more than ``max_hours`` before ``as_of``."""
    now = F.lit(as_of).cast("timestamp")
    hours = (F.unix_micros(now) - F.unix_micros(F.col("started_at"))) / F.lit(3_600_000_000.0)
    return (
        run_state(task_runs)
        .where(F.col("ended_at").isNull())
        .select("run_id", "task_key", "hostname", "started_at", hours.alias("hours_running"))
        .where(F.col("hours_running") > max_hours)
    )


def slots(task_runs: DataFrame, task_defs: DataFrame) -> DataFrame:
    """Per (task_key, logical_date): tries, final run and status, and whether a retry recovered it."""
    s = with_status(run_state(task_runs), task_defs)
    final = F.max_by(F.struct("run_id", "status"), F.struct("try_number", "run_id")).alias("_final")
    out = s.groupBy("task_key", "logical_date").agg(
        F.count(F.lit(1)).alias("tries"),
        final,
        F.max((F.col("status") == "failed").cast("int")).alias("_any_failed"),
    )
    # the final run itself cannot be the failed one when its status is 'success'
    recovered = (F.col("_final.status") == "success") & (F.col("_any_failed") == 1)
    return out.select(
        "task_key",
        "logical_date",
        "tries",
        F.col("_final.run_id").alias("final_run_id"),
        F.col("_final.status").alias("final_status"),
        F.coalesce(recovered, F.lit(False)).alias("recovered"),
    )


def flaky(task_runs: DataFrame, task_defs: DataFrame) -> DataFrame:
    """Tasks with at least one recovered slot, with their recovered share of slots."""
    out = slots(task_runs, task_defs).groupBy("task_key").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count(F.when(F.col("recovered"), 1)).alias("recovered_slots"),
    )
    return out.where(F.col("recovered_slots") > 0).withColumn(
        "flaky_ratio", F.col("recovered_slots") / F.col("slots")
    )


def host_failures(task_runs: DataFrame, task_defs: DataFrame) -> DataFrame:
    """Per hostname (null is its own row): finished runs, failed runs, failure rate."""
    s = with_status(run_state(task_runs), task_defs).where(F.col("status").isNotNull())
    out = s.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
    )
    return out.withColumn("failure_rate", F.col("failed") / F.col("finished"))


def exit_codes(task_runs: DataFrame) -> DataFrame:
    """Runs per task and exit code over states with an exit code."""
    return (
        run_state(task_runs)
        .where(F.col("exit_code").isNotNull())
        .groupBy("task_key", "exit_code")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


def concurrency_peak(task_runs: DataFrame) -> DataFrame:
    """Per host: the most runs covering one instant, and the earliest instant it happens.

    A sweep over start (+1) and end (-1) events; at one instant all deltas are summed first,
    which makes intervals half-open (a run ending when another starts does not overlap it).
    The running level is computed per (host, UTC day) plus the level carried in from the
    host's earlier days, so even a host with a large share of all runs is spread over one
    task per day instead of one task in all.
    """
    s = run_state(task_runs).where(
        F.col("hostname").isNotNull() & (F.col("ended_at") > F.col("started_at"))
    )
    events = s.select("hostname", F.col("started_at").alias("at"), F.lit(1).alias("delta")).unionByName(
        s.select("hostname", F.col("ended_at").alias("at"), F.lit(-1).alias("delta"))
    )
    per_instant = events.groupBy("hostname", "at").agg(F.sum("delta").alias("delta")).withColumn(
        "day", logs.utc_day(F.col("at"))
    )
    by_day = Window.partitionBy("hostname").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        per_instant.groupBy("hostname", "day")
        .agg(F.sum("delta").alias("_d"))
        .select("hostname", "day", F.coalesce(F.sum("_d").over(by_day), F.lit(0)).alias("carry"))
    )
    within = Window.partitionBy("hostname", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = per_instant.join(carry, ["hostname", "day"]).withColumn(
        "level", F.col("carry") + F.sum("delta").over(within)
    )
    return running.groupBy("hostname").agg(
        F.max("level").alias("peak"),
        F.min_by("at", F.struct((-F.col("level")).alias("l"), "at")).alias("peak_at"),
    ).select("hostname", F.col("peak").cast("long"), "peak_at")


def report_problems(task_runs: DataFrame, task_defs: DataFrame) -> DataFrame:
    """Every report breaking a rule, with the first broken rule as ``problem``.

    Rules in order: unknown_task, end_before_start, end_without_code, bad_try. Reports
    breaking none give no row. All report columns are kept, so the result can be written
    to a quarantine table unchanged.
    """
    known = task_defs.select("task_key", F.lit(True).alias("_known")).distinct()
    r = task_runs.join(known, "task_key", "left")
    problem = (
        F.when(F.col("_known").isNull(), "unknown_task")
        .when(F.col("ended_at") < F.col("started_at"), "end_before_start")
        .when(F.col("ended_at").isNull() != F.col("exit_code").isNull(), "end_without_code")
        .when(F.col("try_number") < 1, "bad_try")
    )
    return r.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        *task_runs.columns, "problem"
    )


def table_freshness(task_runs: DataFrame, task_defs: DataFrame) -> DataFrame:
    """Per output table: number of writing tasks and their latest successful run."""
    s = with_status(run_state(task_runs), task_defs).where(
        (F.col("status") == "success") & F.col("ended_at").isNotNull()
    )
    writers = task_defs.groupBy("output_table").agg(F.count(F.lit(1)).alias("writers"))
    last = (
        s.join(task_defs.select("task_key", "output_table"), "task_key")
        .groupBy("output_table")
        .agg(F.max(F.struct("ended_at", "run_id")).alias("_l"))
    )
    return writers.join(last, "output_table", "left").select(
        "output_table",
        "writers",
        F.col("_l.ended_at").alias("last_success_at"),
        F.col("_l.run_id").alias("last_success_run"),
    )
