-- Current state per run: finish report with the greatest reported_at (ties: larger exit code), else the latest report.
SELECT DISTINCT ON (run_id) run_id, task_key, logical_date, try_number, hostname, started_at, ended_at, exit_code, reported_at
FROM task_runs
ORDER BY run_id, (ended_at IS NOT NULL) DESC, reported_at DESC, exit_code DESC NULLS LAST,
         ended_at DESC NULLS LAST, started_at DESC, try_number DESC, logical_date DESC, task_key DESC, hostname DESC NULLS LAST
