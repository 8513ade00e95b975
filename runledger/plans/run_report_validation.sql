-- Reports breaking a rule, with the first broken rule.
SELECT run_id, reported_at, problem FROM (
  SELECT r.run_id, r.reported_at,
         CASE WHEN d.task_key IS NULL THEN 'unknown_task'
              WHEN r.ended_at < r.started_at THEN 'end_before_start'
              WHEN (r.ended_at IS NULL) <> (r.exit_code IS NULL) THEN 'end_without_code'
              WHEN r.try_number < 1 THEN 'bad_try' END AS problem
  FROM task_runs r LEFT JOIN task_defs d ON d.task_key = r.task_key)
WHERE problem IS NOT NULL
