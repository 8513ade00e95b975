-- Runs with log output but no run report.
WITH l AS (SELECT run_id, count(*) AS line_rows FROM log_lines GROUP BY 1),
f AS (SELECT run_id, count(*) AS file_rows FROM log_files GROUP BY 1)
SELECT run_id, coalesce(line_rows, 0) AS line_rows, coalesce(file_rows, 0) AS file_rows
FROM l FULL JOIN f USING (run_id)
WHERE run_id NOT IN (SELECT run_id FROM task_runs WHERE run_id IS NOT NULL)
