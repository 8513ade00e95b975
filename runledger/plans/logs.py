"""Log-analysis jobs over a folder of Parquet tables (``log_lines``, ``log_files``,
``task_runs``, ``task_defs``). Each job takes the session and the folder and returns a DataFrame;
jobs that produce a table also write it under a path they are given or under the session's
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions import text
from runledger.operators import logs, sketches, templates
from runledger.operators.joins import salted_join
from runledger.session import fresh_path
from runledger.sources.tables import read_table

DEFAULT_KEYWORD = "task_result"


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _info(spark: SparkSession, folder: str) -> DataFrame:
    runs, defs = _t(spark, folder, "task_runs", "task_defs")
    return logs.run_info(runs, defs)


def _stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "log_lines")
    return logs.stream_lines(lines, _info(spark, folder))


def log_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored line (repeats kept) decoded with its task's encoding, bad bytes as \\xNN."""
    (lines,) = _t(spark, folder, "log_lines")
    out = logs.decoded(lines, _info(spark, folder), strip=False, column="text")
    return out.select("run_id", "line_no", "received_at", "text")


def log_rstrip(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored line (repeats kept) decoded and right-stripped."""
    (lines,) = _t(spark, folder, "log_lines")
    return logs.decoded(lines, _info(spark, folder)).select("run_id", "line_no", "received_at", "line")


def log_keyword_filter(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """De-duplicated lines containing ``keyword`` after decoding and stripping."""
    lines, runs, defs = _t(spark, folder, "log_lines", "task_runs", "task_defs")
    found = logs.matching_lines(
        logs.first_copies(lines),
        logs.run_info(runs, defs),
        lambda line: text.contains_literal(line, keyword),
        logs.known_families(defs),
    )
    return found.select("run_id", "line_no", "line")


def log_last_match_lines(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per streamed run: the last line containing ``keyword`` ('' when none)."""
    lines, runs, defs = _t(spark, folder, "log_lines", "task_runs", "task_defs")
    return logs.last_match_lines(lines, runs, defs, keyword)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's chosen collected file split into decoded lines (not stripped), numbered from 0."""
    (files,) = _t(spark, folder, "log_files")
    return logs.split_lines(logs.chosen_files(files), _info(spark, folder), strip=False).select(
        "run_id", "line_no", F.col("line").alias("text")
    )


def log_files_to_lines(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Split each run's chosen collected file into lines and write the line table (Parquet)."""
    (files,) = _t(spark, folder, "log_files")
    lines = logs.file_lines(files, _info(spark, folder)).select("run_id", "line_no", "line")
    path = out_path or fresh_path(spark, "log-lines-from-files")
    lines.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def log_last_match(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per run in ``log_files``: the last line of its chosen file containing ``keyword``."""
    (files,) = _t(spark, folder, "log_files")
    found = logs.last_match(logs.file_lines(files, _info(spark, folder)), keyword)
    return (
        files.select("run_id")
        .distinct()
        .join(found, "run_id", "left")
        .select("run_id", F.coalesce("output", F.lit("")).alias("output"))
    )


def log_last_match_by_task(spark: SparkSession, folder: str) -> DataFrame:
    """Per reported run: its task's keyword and the last line containing it."""
    runs, defs, lines, files = _t(spark, folder, "task_runs", "task_defs", "log_lines", "log_files")
    return logs.last_match_by_task(runs, defs, lines, files)


def log_line_dedup(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """One row per (run_id, line_no) with copies and conflict flag; conflicting keys' rows
    are written to ``<out>/quarantine`` and the de-duplicated table to ``<out>/lines``."""
    (lines,) = _t(spark, folder, "log_lines")
    base = out_path or fresh_path(spark, "log-line-dedup")
    dedup = logs.dedup_with_conflicts(lines)
    dedup.write.mode("errorifexists").parquet(f"{base}/lines")
    written = spark.read.parquet(f"{base}/lines")
    logs.conflicting_rows(lines, written).write.mode("errorifexists").parquet(f"{base}/quarantine")
    return written


def log_match_counts(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per run: lines, matching lines, first and last matching line_no."""
    lines, runs, defs = _t(spark, folder, "log_lines", "task_runs", "task_defs")
    return logs.match_counts_lines(lines, runs, defs, keyword)


def log_invalid_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with bytes invalid in their task's encoding, with affected lines and bytes."""
    (lines,) = _t(spark, folder, "log_lines")
    return logs.invalid_bytes(lines, _info(spark, folder))


def log_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, bytes and runs per task and UTC day of emission."""
    lines, runs = _t(spark, folder, "log_lines", "task_runs")
    return logs.volume_daily(lines, runs)


def log_late_lines(spark: SparkSession, folder: str, max_delay_s: float = 3600) -> DataFrame:
    """Lines stored more than ``max_delay_s`` seconds after they were written."""
    (lines,) = _t(spark, folder, "log_lines")
    return logs.late_lines(lines, max_delay_s)


def log_line_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with missing line numbers."""
    (lines,) = _t(spark, folder, "log_lines")
    return logs.line_gaps(lines)


def orphan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log output of runs that have no run report."""
    runs, lines, files = _t(spark, folder, "task_runs", "log_lines", "log_files")
    return logs.orphans(runs, lines, files)


def failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What is needed to read the output of every failed run (see :func:`logs.run_info`)."""
    from runledger.operators import runs as runs_ops

    runs, defs = _t(spark, folder, "task_runs", "task_defs")
    failed = runs_ops.with_status(runs_ops.run_state(runs), defs).where(F.col("status") == "failed")
    return logs.run_info(runs, defs).join(failed.select("run_id"), "run_id", "left_semi")


def _failed_run_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines, files = _t(spark, folder, "log_lines", "log_files")
    return logs.lines_of(lines, files, failed_runs(spark, folder))


def log_tail(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The last ``n`` lines of every failed run."""
    return logs.tail(_failed_run_lines(spark, folder), n)


def log_error_signatures(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent error line shapes in the streamed output of failed runs."""
    lines, defs = _t(spark, folder, "log_lines", "task_defs")
    failed = failed_runs(spark, folder)
    own = salted_join(lines, failed.select("run_id"), ["run_id"], "line_no", "left_semi")
    errors = logs.matching_lines(logs.first_copies(own), failed, text.mentions_error, logs.known_families(defs))
    return sketches.top_signatures(errors, k)


def log_error_signatures_approx(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Approximate top-``k`` error signatures over all stored lines, in bounded memory."""
    lines, runs, defs = _t(spark, folder, "log_lines", "task_runs", "task_defs")
    errors = logs.matching_lines(
        lines, logs.run_info(runs, defs), text.mentions_error, logs.known_families(defs)
    ).select(text.error_signature(F.col("line")).alias("signature"))
    return sketches.heavy_hitters(errors, "signature", k)


def log_distinct_runs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per task and UTC day: exact line rows and an approximate count of distinct runs."""
    lines, runs = _t(spark, folder, "log_lines", "task_runs")
    return sketches.distinct_runs_daily(lines, runs)


def log_template_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Message templates of all de-duplicated log lines, with how many lines each covers."""
    return templates.mine(_stream_lines(spark, folder))
