-- Finished runs per task and exit code.
WITH state AS (
  SELECT DISTINCT ON (run_id) run_id, task_key, logical_date, try_number, hostname, started_at, ended_at, exit_code, reported_at
  FROM task_runs
  ORDER BY run_id, (ended_at IS NOT NULL) DESC, reported_at DESC, exit_code DESC NULLS LAST,
           ended_at DESC NULLS LAST, started_at DESC, try_number DESC, logical_date DESC, task_key DESC, hostname DESC NULLS LAST),
status AS (
  SELECT s.*, CASE WHEN s.exit_code IS NULL THEN NULL
                   WHEN list_contains(coalesce(d.skip_exit_codes, [99]), s.exit_code) THEN 'skipped'
                   WHEN s.exit_code <> 0 THEN 'failed' ELSE 'success' END AS status
  FROM state s LEFT JOIN task_defs d USING (task_key))
SELECT task_key, exit_code, count(*) AS runs FROM state WHERE exit_code IS NOT NULL GROUP BY 1, 2
