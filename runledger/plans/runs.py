"""Run-report jobs over a folder of Parquet tables (``task_runs``, ``task_defs``, logs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators import logs, overlaps, prediction, printed, readiness, reruns, runs, similar_failures, snapshots, taint, upserts
from runledger.plans import logs as log_jobs
from runledger.session import fresh_path
from runledger.sources.tables import read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def latest_report_time(task_runs: DataFrame) -> dt.datetime:
    """The data's own 'now': the greatest reported_at (one value)."""
    return task_runs.agg(F.max("reported_at")).collect()[0][0]


def run_outcomes(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Classify every run and attach the last keyword line of successful runs; write the table."""
    r, d, lines, files = _t(spark, folder, "task_runs", "task_defs", "log_lines", "log_files")
    path = out_path or fresh_path(spark, "run-outcomes")
    runs.outcomes(r, d, lines, files).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_outcomes_report(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Every run's outcome with its task's names and, if it failed, its last ``n`` lines, for alerts."""
    (defs,) = _t(spark, folder, "task_defs")
    tails = (
        log_jobs.log_tail(spark, folder, n)
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("tail"))
        .select("run_id", F.col("tail.line").alias("lines"))
    )
    last_lines = F.when(F.col("status") == "failed", F.coalesce("lines", F.array().cast("array<string>")))
    return (
        run_outcomes(spark, folder)
        .join(defs.select("task_key", "dag_id", "task_id"), "task_key", "left")
        .join(tails, "run_id", "left")
        .select("run_id", "task_key", "dag_id", "task_id", "exit_code", "status", "output", last_lines.alias("last_lines"))
    )


def run_state_upsert(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Merge all run reports into a current-state run table (created when absent)."""
    (r,) = _t(spark, folder, "task_runs")
    path = table_path or fresh_path(spark, "run-state")
    upserts.merge_reports(r, path)
    return upserts.read_state(spark, path)


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _t(spark, folder, "task_runs")
    return runs.duration_stats(r)


def run_duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _t(spark, folder, "task_runs")
    return runs.duration_quantiles_approx(r)


def task_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    r, d = _t(spark, folder, "task_runs", "task_defs")
    return runs.success_rates(r, d)


def stuck_runs(spark: SparkSession, folder: str, as_of: dt.datetime | None = None, max_hours: float = 24) -> DataFrame:
    """Runs with no end that started more than ``max_hours`` before ``as_of``
    (default: the latest report time in the data)."""
    (r,) = _t(spark, folder, "task_runs")
    return runs.stuck(r, as_of or latest_report_time(r), max_hours)


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    r, d = _t(spark, folder, "task_runs", "task_defs")
    return runs.slots(r, d)


def flaky_tasks(spark: SparkSession, folder: str) -> DataFrame:
    r, d = _t(spark, folder, "task_runs", "task_defs")
    return runs.flaky(r, d)


def host_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    r, d = _t(spark, folder, "task_runs", "task_defs")
    return runs.host_failures(r, d)


def exit_code_histogram(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _t(spark, folder, "task_runs")
    return runs.exit_codes(r)


def concurrent_runs_peak(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _t(spark, folder, "task_runs")
    return runs.concurrency_peak(r)


def run_report_validation(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Reports breaking a rule; the broken reports are written unchanged to a quarantine table."""
    r, d = _t(spark, folder, "task_runs", "task_defs")
    path = quarantine_path or fresh_path(spark, "run-report-quarantine")
    bad = runs.report_problems(r, d)
    bad.drop("problem").write.mode("errorifexists").parquet(path)
    return bad.select("run_id", "reported_at", "problem")


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    r, d = _t(spark, folder, "task_runs", "task_defs")
    return runs.table_freshness(r, d)


def read_write_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that read a table while another run was rewriting it, with the time they had in common."""
    r, d, lines = _t(spark, folder, "task_runs", "task_defs", "log_lines")
    return overlaps.read_write_overlaps(r, d, lines)


def tainted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that succeeded on what a failed run left in a table, directly or through other runs."""
    r, d = _t(spark, folder, "task_runs", "task_defs")
    return taint.tainted_runs(r, d)


def rerun_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks to run again for each scheduled hour with a failure, those downstream included, in waves."""
    r, d = _t(spark, folder, "task_runs", "task_defs")
    return reruns.rerun_plan(r, d)


def failure_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs in groups whose output looks alike, so that one cause raises one alert."""
    lines, files = _t(spark, folder, "log_lines", "log_files")
    failed = log_jobs.failed_runs(spark, folder)
    return similar_failures.failure_groups(failed, logs.lines_of(lines, files, failed))


def written_rows_reconcile(spark: SparkSession, folder: str, unplaced_path: str | None = None) -> DataFrame:
    """Rows that runs say they wrote to each table between two audits, against its growth.

    Reports that no two audits enclose are written to a table of their own.
    """
    history, lines, files, r, d = _t(spark, folder, "count_snapshots", "log_lines", "log_files", "task_runs", "task_defs")
    reports = printed.write_reports(printed.lines_with(lines, files, logs.run_info(r, d), "rows_written="))
    stored = fresh_path(spark, "write-reports")
    reports.write.parquet(stored)
    result, unplaced = printed.reconcile_written(spark.read.parquet(stored), snapshots.changes(history))
    unplaced.write.mode("errorifexists").parquet(unplaced_path or fresh_path(spark, "unplaced-write-reports"))
    return result


def task_result_records(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Results that runs print as JSON, as a typed table; broken ones go to a quarantine table.

    The tables are written as ``results`` and ``quarantine`` under ``out_path``.
    """
    lines, files, r, d = _t(spark, folder, "log_lines", "log_files", "task_runs", "task_defs")
    base = out_path or fresh_path(spark, "task-results")
    found = printed.task_results(printed.lines_with(lines, files, logs.run_info(r, d), printed.RESULT))
    found.write.mode("errorifexists").partitionBy("sound").parquet(f"{base}/all")
    found = spark.read.schema(found.schema).parquet(f"{base}/all")
    found.where("sound").select("run_id", "line_no", "status", "rows", "batch").write.parquet(f"{base}/results")
    found.where("NOT sound").select("run_id", "line_no", "line").write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/results")


def run_failure_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probability of every unfinished run, from a model trained on finished runs."""
    r, d, lines = _t(spark, folder, "task_runs", "task_defs", "log_lines")
    return prediction.predict_running(r, d, lines)


def readiness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every readiness check of the folder against the folder's tables."""
    from runledger.sources.tables import register_folder

    register_folder(spark, folder)
    (checks,) = _t(spark, folder, "readiness_checks")
    return readiness.check_all(spark, checks)
