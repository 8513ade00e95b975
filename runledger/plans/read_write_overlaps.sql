-- Runs that read a table while another run was writing it.
WITH state AS (
  SELECT DISTINCT ON (run_id) *
  FROM task_runs
  ORDER BY run_id, (ended_at IS NOT NULL) DESC, reported_at DESC, exit_code DESC NULLS LAST,
           ended_at DESC NULLS LAST, started_at DESC, try_number DESC, logical_date DESC, task_key DESC, hostname DESC NULLS LAST),
active AS (
  SELECT s.run_id, s.task_key, started_at AS a, coalesce(ended_at, l.last) AS b, d.input_tables, d.output_table
  FROM state s JOIN task_defs d USING (task_key)
  LEFT JOIN (SELECT run_id, max(emitted_at) AS last FROM log_lines GROUP BY 1) l USING (run_id)
  WHERE exit_code IS NULL OR NOT list_contains(coalesce(skip_exit_codes, [99]), exit_code)),
lasting AS (SELECT * FROM active WHERE b > a),
reads AS (SELECT DISTINCT run_id, a, b, unnest(input_tables) AS table_name FROM lasting)
SELECT r.run_id, r.table_name, w.run_id AS writer_run_id, greatest(r.a, w.a) AS overlap_from, least(r.b, w.b) AS overlap_to
FROM reads r JOIN lasting w ON w.output_table = r.table_name AND w.run_id <> r.run_id AND r.a < w.b AND w.a < r.b
