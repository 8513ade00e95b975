-- Lines, bytes and runs per task and UTC day of emission.
WITH first AS (
  SELECT run_id, line_no, arg_min(raw, (received_at, raw)) AS raw,
         arg_min(emitted_at, (received_at, raw)) AS emitted_at, min(received_at) AS received_at
  FROM log_lines GROUP BY 1, 2),
rt AS (SELECT run_id, arg_max(task_key, ((ended_at IS NOT NULL), reported_at, exit_code, ended_at, started_at, try_number, logical_date, task_key, hostname)) AS task_key FROM task_runs GROUP BY 1)
SELECT rt.task_key, CAST(timezone('UTC', f.emitted_at) AS DATE) AS day, count(*) AS lines,
       sum(octet_length(f.raw)) AS bytes, count(DISTINCT f.run_id) AS runs
FROM first f LEFT JOIN rt USING (run_id) GROUP BY 1, 2
