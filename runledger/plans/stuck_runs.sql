-- Runs without an end whose start is more than 24 hours before the newest run report.
WITH state AS (
  SELECT DISTINCT ON (run_id) run_id, task_key, logical_date, try_number, hostname, started_at, ended_at, exit_code, reported_at
  FROM task_runs
  ORDER BY run_id, (ended_at IS NOT NULL) DESC, reported_at DESC, exit_code DESC NULLS LAST,
           ended_at DESC NULLS LAST, started_at DESC, try_number DESC, logical_date DESC, task_key DESC, hostname DESC NULLS LAST),
n AS (SELECT max(reported_at) AS as_of FROM task_runs)
SELECT s.run_id, s.task_key, s.hostname, s.started_at,
       (epoch_us(n.as_of) - epoch_us(s.started_at)) / 3600000000.0 AS hours_running
FROM state s, n
WHERE s.ended_at IS NULL AND (epoch_us(n.as_of) - epoch_us(s.started_at)) / 3600000000.0 > 24
